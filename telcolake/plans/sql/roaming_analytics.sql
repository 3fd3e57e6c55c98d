-- uses: silver_roaming
-- Roaming per day, country, operator and type.
WITH v AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS roaming_date, *
  FROM silver_roaming WHERE NOT is_rejected
)
SELECT roaming_date, md5(strftime(roaming_date, '%Y-%m-%d')) AS date_sk, roaming_country, roaming_operator,
       roaming_type, count(*) AS roaming_events, count(DISTINCT phone_number) AS unique_customers,
       CAST(sum(duration_seconds) AS BIGINT) AS total_duration_seconds,
       CAST(sum(CAST(data_used_mb AS DECIMAL(18,2))) AS DOUBLE) AS total_data_used_mb,
       CAST(sum(CAST(roaming_charges AS DECIMAL(18,2))) AS DOUBLE) AS total_roaming_charges
FROM v GROUP BY ALL
