-- uses: customer_360 customer_usage_daily daily_revenue fraud_monitoring network_performance payment_analytics recharge_analytics roaming_analytics support_analytics
-- Whether each declared relationship between Gold tables holds, by joining its two sides.
WITH dim_date AS (SELECT CAST(d AS DATE) AS "date" FROM generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d))
SELECT 'customer_to_fraud' AS relationship, 'one_to_many' AS declared_type, (SELECT count(*) FROM customer_360) AS left_rows, (SELECT count(*) FROM fraud_monitoring) AS right_rows,
  (SELECT count(*) FROM customer_360 a WHERE NOT EXISTS (FROM fraud_monitoring b WHERE b."customer_id" = a."phone_number")) AS left_unmatched,
  (SELECT count(*) FROM fraud_monitoring b WHERE NOT EXISTS (FROM customer_360 a WHERE b."customer_id" = a."phone_number")) AS right_unmatched,
  (SELECT count(*) FROM customer_360 a JOIN fraud_monitoring b ON b."customer_id" = a."phone_number") AS joined_rows,
  (SELECT count("phone_number") = count(DISTINCT "phone_number") FROM customer_360) AS holds
UNION ALL
SELECT 'city_to_customer' AS relationship, 'one_to_many' AS declared_type, (SELECT count(*) FROM customer_360) AS left_rows, (SELECT count(*) FROM network_performance) AS right_rows,
  (SELECT count(*) FROM customer_360 a WHERE NOT EXISTS (FROM network_performance b WHERE b."city" = a."city")) AS left_unmatched,
  (SELECT count(*) FROM network_performance b WHERE NOT EXISTS (FROM customer_360 a WHERE b."city" = a."city")) AS right_unmatched,
  (SELECT count(*) FROM customer_360 a JOIN network_performance b ON b."city" = a."city") AS joined_rows,
  (SELECT count("city") = count(DISTINCT "city") FROM customer_360) AS holds
UNION ALL
SELECT 'date_to_daily_revenue' AS relationship, 'one_to_one' AS declared_type, (SELECT count(*) FROM dim_date) AS left_rows, (SELECT count(*) FROM daily_revenue) AS right_rows,
  (SELECT count(*) FROM dim_date a WHERE NOT EXISTS (FROM daily_revenue b WHERE b."date" = a."date")) AS left_unmatched,
  (SELECT count(*) FROM daily_revenue b WHERE NOT EXISTS (FROM dim_date a WHERE b."date" = a."date")) AS right_unmatched,
  (SELECT count(*) FROM dim_date a JOIN daily_revenue b ON b."date" = a."date") AS joined_rows,
  (SELECT count("date") = count(DISTINCT "date") FROM dim_date) AND (SELECT count("date") = count(DISTINCT "date") FROM daily_revenue) AS holds
UNION ALL
SELECT 'date_to_payments' AS relationship, 'one_to_many' AS declared_type, (SELECT count(*) FROM dim_date) AS left_rows, (SELECT count(*) FROM payment_analytics) AS right_rows,
  (SELECT count(*) FROM dim_date a WHERE NOT EXISTS (FROM payment_analytics b WHERE b."payment_date" = a."date")) AS left_unmatched,
  (SELECT count(*) FROM payment_analytics b WHERE NOT EXISTS (FROM dim_date a WHERE b."payment_date" = a."date")) AS right_unmatched,
  (SELECT count(*) FROM dim_date a JOIN payment_analytics b ON b."payment_date" = a."date") AS joined_rows,
  (SELECT count("date") = count(DISTINCT "date") FROM dim_date) AS holds
UNION ALL
SELECT 'date_to_recharges' AS relationship, 'one_to_many' AS declared_type, (SELECT count(*) FROM dim_date) AS left_rows, (SELECT count(*) FROM recharge_analytics) AS right_rows,
  (SELECT count(*) FROM dim_date a WHERE NOT EXISTS (FROM recharge_analytics b WHERE b."recharge_date" = a."date")) AS left_unmatched,
  (SELECT count(*) FROM recharge_analytics b WHERE NOT EXISTS (FROM dim_date a WHERE b."recharge_date" = a."date")) AS right_unmatched,
  (SELECT count(*) FROM dim_date a JOIN recharge_analytics b ON b."recharge_date" = a."date") AS joined_rows,
  (SELECT count("date") = count(DISTINCT "date") FROM dim_date) AS holds
UNION ALL
SELECT 'date_to_roaming' AS relationship, 'one_to_many' AS declared_type, (SELECT count(*) FROM dim_date) AS left_rows, (SELECT count(*) FROM roaming_analytics) AS right_rows,
  (SELECT count(*) FROM dim_date a WHERE NOT EXISTS (FROM roaming_analytics b WHERE b."roaming_date" = a."date")) AS left_unmatched,
  (SELECT count(*) FROM roaming_analytics b WHERE NOT EXISTS (FROM dim_date a WHERE b."roaming_date" = a."date")) AS right_unmatched,
  (SELECT count(*) FROM dim_date a JOIN roaming_analytics b ON b."roaming_date" = a."date") AS joined_rows,
  (SELECT count("date") = count(DISTINCT "date") FROM dim_date) AS holds
UNION ALL
SELECT 'date_to_support' AS relationship, 'one_to_one' AS declared_type, (SELECT count(*) FROM dim_date) AS left_rows, (SELECT count(*) FROM support_analytics) AS right_rows,
  (SELECT count(*) FROM dim_date a WHERE NOT EXISTS (FROM support_analytics b WHERE b."support_date" = a."date")) AS left_unmatched,
  (SELECT count(*) FROM support_analytics b WHERE NOT EXISTS (FROM dim_date a WHERE b."support_date" = a."date")) AS right_unmatched,
  (SELECT count(*) FROM dim_date a JOIN support_analytics b ON b."support_date" = a."date") AS joined_rows,
  (SELECT count("date") = count(DISTINCT "date") FROM dim_date) AND (SELECT count("support_date") = count(DISTINCT "support_date") FROM support_analytics) AS holds
UNION ALL
SELECT 'date_to_network' AS relationship, 'one_to_many' AS declared_type, (SELECT count(*) FROM dim_date) AS left_rows, (SELECT count(*) FROM network_performance) AS right_rows,
  (SELECT count(*) FROM dim_date a WHERE NOT EXISTS (FROM network_performance b WHERE b."performance_date" = a."date")) AS left_unmatched,
  (SELECT count(*) FROM network_performance b WHERE NOT EXISTS (FROM dim_date a WHERE b."performance_date" = a."date")) AS right_unmatched,
  (SELECT count(*) FROM dim_date a JOIN network_performance b ON b."performance_date" = a."date") AS joined_rows,
  (SELECT count("date") = count(DISTINCT "date") FROM dim_date) AS holds
UNION ALL
SELECT 'date_to_usage' AS relationship, 'one_to_many' AS declared_type, (SELECT count(*) FROM dim_date) AS left_rows, (SELECT count(*) FROM customer_usage_daily) AS right_rows,
  (SELECT count(*) FROM dim_date a WHERE NOT EXISTS (FROM customer_usage_daily b WHERE b."date" = a."date")) AS left_unmatched,
  (SELECT count(*) FROM customer_usage_daily b WHERE NOT EXISTS (FROM dim_date a WHERE b."date" = a."date")) AS right_unmatched,
  (SELECT count(*) FROM dim_date a JOIN customer_usage_daily b ON b."date" = a."date") AS joined_rows,
  (SELECT count("date") = count(DISTINCT "date") FROM dim_date) AS holds
UNION ALL
SELECT 'date_to_fraud' AS relationship, 'one_to_many' AS declared_type, (SELECT count(*) FROM dim_date) AS left_rows, (SELECT count(*) FROM fraud_monitoring) AS right_rows,
  (SELECT count(*) FROM dim_date a WHERE NOT EXISTS (FROM fraud_monitoring b WHERE b."fraud_date" = a."date")) AS left_unmatched,
  (SELECT count(*) FROM fraud_monitoring b WHERE NOT EXISTS (FROM dim_date a WHERE b."fraud_date" = a."date")) AS right_unmatched,
  (SELECT count(*) FROM dim_date a JOIN fraud_monitoring b ON b."fraud_date" = a."date") AS joined_rows,
  (SELECT count("date") = count(DISTINCT "date") FROM dim_date) AS holds
