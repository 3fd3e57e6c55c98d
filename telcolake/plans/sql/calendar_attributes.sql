-- Calendar over every year with a parseable call day (fixed-date holidays, current month March 2026),
-- and the 1,440 minutes of the day with their part of day.
WITH b AS (
  SELECT min(d) AS lo, max(d) AS hi
  FROM (SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM call_records)
), c AS (
  SELECT CAST(unnest(generate_series(date_trunc('year', lo), date_trunc('year', hi) + INTERVAL 1 YEAR - INTERVAL 1 DAY,
                                     INTERVAL 1 DAY)) AS DATE) AS full_date
  FROM b
), m AS (
  SELECT CAST(range AS INT) AS time_key, range // 60 AS h FROM range(1440)
)
SELECT 'date' AS kind, md5(strftime(full_date, '%Y-%m-%d')) AS date_sk, full_date, strftime(full_date, '%A') AS day_name,
       weekofyear(full_date) AS week_of_year, strftime(full_date, '%B') AS month_name, quarter(full_date) AS quarter,
       dayofweek(full_date) IN (0, 6) AS is_weekend,
       strftime(full_date, '%m-%d') IN ('01-07', '01-25', '04-25', '05-01', '06-30', '07-23', '10-06') AS is_holiday,
       date_trunc('month', full_date) = DATE '2026-03-01' AS is_current_month
FROM c
UNION ALL BY NAME
SELECT 'time' AS kind, time_key, printf('%02d:%02d', h, time_key % 60) AS hhmm,
       CASE WHEN h BETWEEN 6 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS part_of_day
FROM m
