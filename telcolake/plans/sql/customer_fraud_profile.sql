-- uses: customer_360 fraud_monitoring
-- Each customer profile with its fraud days, events and maximum risk.
SELECT c.phone_number, c.customer_segment, c.total_revenue, coalesce(f.days, 0) AS fraud_days,
       coalesce(f.ev, 0) AS fraud_events, coalesce(f.mx, 0) AS max_risk_score
FROM customer_360 c LEFT JOIN (
  SELECT customer_id, count(*) AS days, sum(fraud_events) AS ev, max(max_risk_score) AS mx
  FROM fraud_monitoring GROUP BY customer_id) f ON f.customer_id = c.phone_number
