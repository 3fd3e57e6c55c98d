-- uses: silver_network_metrics silver_network_qos_reports
-- Cell load and QoS per day and cell, matched null-safely on the five keys, with the health score.
WITH m AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS performance_date, cell_site_id, city,
         region, network_type, avg(active_subscribers) AS avg_active_subscribers,
         avg(cpu_utilization_pct) AS avg_cpu_utilization_pct,
         avg(memory_utilization_pct) AS avg_memory_utilization_pct, avg(total_throughput_mbps) AS tm, 1 AS has_m
  FROM silver_network_metrics WHERE NOT is_rejected GROUP BY ALL
), q AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS performance_date, cell_site_id, city,
         region, network_type, avg(mos_score_avg) AS avg_mos_score, avg(jitter_ms_avg) AS avg_jitter_ms,
         avg(packet_loss_pct_avg) AS avg_packet_loss_pct, avg(latency_ms_avg) AS avg_latency_ms,
         avg(throughput_mbps_avg) AS tq
  FROM silver_network_qos_reports WHERE NOT is_rejected GROUP BY ALL
), j AS (
  SELECT coalesce(m.performance_date, q.performance_date) AS performance_date,
         coalesce(m.cell_site_id, q.cell_site_id) AS cell_site_id, coalesce(m.city, q.city) AS city,
         coalesce(m.region, q.region) AS region, coalesce(m.network_type, q.network_type) AS network_type,
         avg_active_subscribers, avg_cpu_utilization_pct, avg_memory_utilization_pct,
         avg_mos_score, avg_jitter_ms, avg_packet_loss_pct, avg_latency_ms,
         CASE WHEN m.has_m = 1 THEN m.tm ELSE q.tq END AS avg_throughput_mbps
  FROM m FULL OUTER JOIN q
    ON m.performance_date IS NOT DISTINCT FROM q.performance_date
   AND m.cell_site_id IS NOT DISTINCT FROM q.cell_site_id AND m.city IS NOT DISTINCT FROM q.city
   AND m.region IS NOT DISTINCT FROM q.region AND m.network_type IS NOT DISTINCT FROM q.network_type
)
SELECT *, coalesce(avg_mos_score, 0) / 5 * 100 - coalesce(avg_packet_loss_pct, 0)
          - 0.1 * coalesce(avg_cpu_utilization_pct, 0) AS network_health_score
FROM j
