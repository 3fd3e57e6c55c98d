-- Type-2 user history from all snapshots in date order; keys numbered in load order.
WITH snap AS (
  SELECT DISTINCT snapshot_date, user_sk, msisdn, customer_type, gender, age_group, city, activation_date, status
  FROM user_snapshots
), cmp AS (
  SELECT *, lag(snapshot_date) OVER w AS prev_date,
         lag(customer_type) OVER w AS p1, lag(gender) OVER w AS p2, lag(age_group) OVER w AS p3,
         lag(city) OVER w AS p4, lag(activation_date) OVER w AS p5, lag(status) OVER w AS p6
  FROM snap WINDOW w AS (PARTITION BY msisdn ORDER BY snapshot_date)
), starts AS (
  SELECT *, CASE WHEN prev_date IS NULL THEN 1 ELSE 0 END AS kind FROM cmp
  WHERE prev_date IS NULL OR customer_type IS DISTINCT FROM p1 OR gender IS DISTINCT FROM p2
     OR age_group IS DISTINCT FROM p3 OR city IS DISTINCT FROM p4 OR activation_date IS DISTINCT FROM p5
     OR status IS DISTINCT FROM p6
)
SELECT row_number() OVER (ORDER BY snapshot_date, kind, msisdn) AS version_sk, user_sk, msisdn, customer_type,
       gender, age_group, city, activation_date, status, snapshot_date AS effective_from,
       coalesce(lead(snapshot_date) OVER (PARTITION BY msisdn ORDER BY snapshot_date), DATE '9999-12-31')
         AS effective_to,
       lead(snapshot_date) OVER (PARTITION BY msisdn ORDER BY snapshot_date) IS NULL AS is_current,
       md5(concat_ws('|', coalesce(customer_type, ''), coalesce(gender, ''), coalesce(age_group, ''),
                     coalesce(city, ''), coalesce(activation_date, ''), coalesce(status, ''))) AS row_hash
FROM starts
