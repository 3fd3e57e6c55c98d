-- uses: daily_revenue customer_360 fraud_monitoring payment_analytics
-- Standard period answers as of 2026-03-31: today, last calendar month, this week from Monday.
SELECT DATE '2026-03-31' AS as_of,
  (SELECT CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(18,2))), 0) AS DOUBLE) FROM daily_revenue
   WHERE "date" = DATE '2026-03-31') AS revenue_today,
  (SELECT CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(18,2))), 0) AS DOUBLE) FROM daily_revenue
   WHERE "date" BETWEEN DATE '2026-02-01' AND DATE '2026-02-28') AS revenue_last_month,
  (SELECT CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(DISTINCT phone_number), 0)
   FROM customer_360 WHERE CAST(last_activity_date AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-02-28')
   AS arpu_last_month,
  (SELECT CAST(coalesce(sum(CAST(total_roaming_charges AS DECIMAL(18,2))), 0) AS DOUBLE) FROM daily_revenue
   WHERE "date" BETWEEN DATE '2026-02-01' AND DATE '2026-02-28') AS roaming_revenue_last_month,
  (SELECT CAST(coalesce(sum(fraud_events), 0) AS BIGINT) FROM fraud_monitoring
   WHERE fraud_date BETWEEN DATE '2026-03-30' AND DATE '2026-03-31') AS fraud_events_this_week,
  (SELECT 100.0 * sum(successful_transactions) / nullif(sum(transaction_count), 0) FROM payment_analytics
   WHERE payment_date BETWEEN DATE '2026-03-30' AND DATE '2026-03-31') AS payment_success_rate_this_week
