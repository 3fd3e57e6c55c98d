-- uses: customer_daily_metrics customer_360
-- Customers, events and amounts per behaviour profile, region and day.
SELECT c.behavior_profile, c.region, d.day, count(DISTINCT d.customer_id) AS customers, sum(d.events) AS events,
       CAST(sum(CAST(d.finance_amount AS DECIMAL(18,2))) AS DOUBLE) AS finance_amount,
       CAST(sum(CAST(d.usage_amount AS DECIMAL(18,2))) AS DOUBLE) AS usage_amount
FROM customer_daily_metrics d LEFT JOIN customer_360 c ON c.phone_number = d.customer_id
GROUP BY 1, 2, 3
