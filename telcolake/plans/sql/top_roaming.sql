-- uses: roaming_analytics customer_360
-- Top five destination countries and home regions by roaming charges.
WITH c AS (
  SELECT roaming_country AS name, CAST(sum(CAST(total_roaming_charges AS DECIMAL(18,2))) AS DOUBLE) AS ch,
         sum(roaming_events) AS ev FROM roaming_analytics GROUP BY 1
), r AS (
  SELECT region AS name, CAST(sum(CAST(total_roaming_charges AS DECIMAL(18,2))) AS DOUBLE) AS ch,
         sum(total_roaming_events) AS ev FROM customer_360 GROUP BY 1
)
SELECT 'country' AS kind, CAST(rk AS INT) AS rank, name, ch AS total_roaming_charges, ev AS roaming_events FROM (
  SELECT *, row_number() OVER (ORDER BY ch DESC NULLS LAST, name NULLS LAST) AS rk FROM c) WHERE rk <= 5
UNION ALL
SELECT 'region', CAST(rk AS INT), name, ch, ev FROM (
  SELECT *, row_number() OVER (ORDER BY ch DESC NULLS LAST, name NULLS LAST) AS rk FROM r) WHERE rk <= 5
