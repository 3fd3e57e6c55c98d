-- One clean row per trimmed TAC, the smallest device_sk winning, with defaults.
WITH d AS (
  SELECT *, trim(tac) AS t, row_number() OVER (PARTITION BY trim(tac) ORDER BY device_sk) AS rn
  FROM devices WHERE trim(tac) <> ''
)
SELECT t AS tac, device_sk, t || '0000000' AS imei,
       CASE WHEN brand IS NULL OR trim(brand) = '' THEN 'Unknown' ELSE brand END AS brand,
       CASE WHEN model IS NULL OR trim(model) = '' THEN 'Generic' ELSE model END AS model,
       CASE WHEN os IS NULL OR trim(os) = '' THEN 'Unknown' ELSE os END AS os,
       coalesce(is_smartphone, true) AS is_smartphone
FROM d WHERE rn = 1
