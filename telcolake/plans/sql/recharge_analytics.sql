-- uses: silver_recharges
-- Recharges per day and method: volume, exact-status outcomes, successful amounts and success rate.
WITH v AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS recharge_date, *
  FROM silver_recharges WHERE NOT is_rejected
)
SELECT recharge_date, md5(strftime(recharge_date, '%Y-%m-%d')) AS date_sk, payment_method,
       count(*) AS transaction_count,
       count(*) FILTER (WHERE status = 'success') AS successful_transactions,
       count(*) FILTER (WHERE status = 'failed') AS failed_transactions,
       count(*) FILTER (WHERE status = 'processing') AS processing_transactions,
       count(*) FILTER (WHERE status = 'pending') AS pending_transactions,
       CAST(sum(CAST(recharge_amount AS DECIMAL(18,2))) FILTER (WHERE status = 'success') AS DOUBLE) AS total_amount,
       avg(recharge_amount) FILTER (WHERE status = 'success') AS avg_transaction_amount,
       round(100.0 * count(*) FILTER (WHERE status = 'success') / count(*), 2) AS success_rate
FROM v GROUP BY recharge_date, payment_method
