-- uses: silver_payments
-- Payments per day and method: volume, exact-status outcomes, successful amounts and success rate.
WITH v AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS payment_date, *
  FROM silver_payments WHERE NOT is_rejected
)
SELECT payment_date, md5(strftime(payment_date, '%Y-%m-%d')) AS date_sk, payment_method,
       count(*) AS transaction_count,
       count(*) FILTER (WHERE status = 'success') AS successful_transactions,
       count(*) FILTER (WHERE status = 'failed') AS failed_transactions,
       CAST(sum(CAST(payment_amount AS DECIMAL(18,2))) FILTER (WHERE status = 'success') AS DOUBLE) AS total_amount,
       avg(payment_amount) FILTER (WHERE status = 'success') AS avg_transaction_amount,
       round(100.0 * count(*) FILTER (WHERE status = 'success') / count(*), 2) AS success_rate
FROM v GROUP BY payment_date, payment_method
