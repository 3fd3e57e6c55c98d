-- uses: customer_usage_daily
-- Daily active customers, calls and data usage.
SELECT "date", count(DISTINCT phone_number) AS active_customers, sum(total_calls) AS daily_calls_count,
       CAST(sum(CAST(total_data_usage_mb AS DECIMAL(18,2))) AS DOUBLE) AS daily_data_usage
FROM customer_usage_daily GROUP BY 1
