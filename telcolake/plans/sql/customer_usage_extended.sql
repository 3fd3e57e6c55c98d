-- uses: customer_usage_daily silver_data_usage
-- Number and mean duration of each phone's data sessions per active day.
SELECT u.phone_number, u."date", coalesce(s.n, 0) AS session_count, coalesce(s.d, 0.0) AS avg_session_duration_seconds
FROM customer_usage_daily u
LEFT JOIN (SELECT phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS n, avg(session_duration_seconds) AS d
           FROM silver_data_usage WHERE NOT is_rejected GROUP BY 1, 2) s
  ON s.phone_number IS NOT DISTINCT FROM u.phone_number AND s.day IS NOT DISTINCT FROM u."date"
