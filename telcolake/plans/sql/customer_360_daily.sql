-- uses: fact_usage_daily fact_revenue_daily
-- Daily facts per customer with rolling 30-day measures and churn flag.
WITH sup AS (
  SELECT CASE WHEN starts_with(trim(phone_number), '+20') THEN '0' || substring(trim(phone_number), 4)
              ELSE trim(phone_number) END AS customer_id,
         CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         count(*) FILTER (WHERE event_type = 'ticket_created') AS cases
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM support_events)
  WHERE try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2
), keys AS (
  SELECT customer_id, day FROM fact_usage_daily UNION SELECT customer_id, day FROM fact_revenue_daily
  UNION SELECT customer_id, day FROM sup
  WHERE regexp_full_match(customer_id, '01[0-9]{9}') AND customer_id <> '01000000000'
), d AS (
  SELECT k.customer_id, k.day, coalesce(r.net_revenue, 0) AS net_revenue, coalesce(r.usage_amount, 0) AS usage_amount,
         coalesce(s.cases, 0) AS cases
  FROM keys k LEFT JOIN fact_revenue_daily r ON r.customer_id = k.customer_id AND r.day = k.day
  LEFT JOIN sup s ON s.customer_id = k.customer_id AND s.day = k.day
), w AS (
  SELECT *, sum(CAST(net_revenue AS DECIMAL(18,2))) OVER r30 AS rev30, count(*) OVER r30 AS act30,
         sum(cases) OVER r30 AS cases30,
         CAST(day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS INT) AS days_since_previous
  FROM d WINDOW r30 AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
)
SELECT customer_id, day, net_revenue, usage_amount, cases, CAST(rev30 AS DOUBLE) AS total_revenue_30d,
       act30 AS active_days_30d, cases30 AS cases_30d, days_since_previous,
       CASE WHEN act30 < 10 AND rev30 < 50 AND cases30 > 3 THEN 'High'
            WHEN act30 > 25 AND rev30 > 200 THEN 'Low' ELSE 'Medium' END AS churn_flag
FROM w
