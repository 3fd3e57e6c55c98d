-- Days whose new-ticket volume exceeds twice the mean of the seven calendar days before.
WITH t AS (
  SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM support_events WHERE event_type = 'ticket_created'
), v AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS volume
  FROM t WHERE try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM v
), full_series AS (
  SELECT d.day, coalesce(v.volume, 0) AS volume FROM days d LEFT JOIN v ON v.day = d.day
), b AS (
  SELECT day, volume, coalesce(sum(volume) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 7.0
         AS baseline FROM full_series
)
SELECT day, volume, baseline FROM b WHERE volume > 2 * baseline AND baseline > 0
