-- uses: silver_network_metrics
-- Cell-days with handover failures above 10% or low MOS in over half the samples.
WITH g AS (
  SELECT cell_site_id, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS samples,
         count(*) FILTER (WHERE NOT handover_success) / nullif(count(handover_success), 0) AS handover_failure_rate,
         count(*) FILTER (WHERE mos_score < 2.0) / nullif(count(mos_score), 0) AS low_mos_share
  FROM silver_network_metrics WHERE NOT is_rejected GROUP BY ALL
)
SELECT * FROM g WHERE handover_failure_rate > 0.10 OR low_mos_share > 0.5
