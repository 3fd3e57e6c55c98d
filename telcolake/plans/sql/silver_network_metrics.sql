-- Cell load samples routed out of the network feed and validated; the lifted metrics struct has no rule.
WITH prepared AS (
  SELECT event_type, sid, "timestamp", cell_site_id, city, region, network_type,
         metrics.signal_strength_dbm AS signal_strength_dbm, metrics.latency_ms AS latency_ms,
         metrics.packet_loss_percent AS packet_loss_percent, metrics.cell_congestion AS cell_congestion,
         metrics.handover_success AS handover_success, metrics.mos_score AS mos_score,
         metrics.jitter_ms AS jitter_ms, metrics.throughput_mbps AS throughput_mbps,
         active_subscribers, total_throughput_mbps, cpu_utilization_pct, memory_utilization_pct,
         source_file, landed_at,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS event_date,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS event_hour
  FROM network_events WHERE event_type = 'network_metric'
), judged AS (
  SELECT *, nullif(concat_ws('',
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN cell_site_id IS NULL THEN 'cell_site_id come with null value, ' END,
      CASE WHEN city IS NULL THEN 'city come with null value, ' END,
      CASE WHEN region IS NULL THEN 'region come with null value, ' END,
      CASE WHEN network_type IS NULL THEN 'network_type come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN active_subscribers IS NULL THEN 'active_subscribers come with null value, ' END,
      CASE WHEN total_throughput_mbps IS NULL THEN 'total_throughput_mbps come with null value, ' END,
      CASE WHEN cpu_utilization_pct IS NULL THEN 'cpu_utilization_pct come with null value, ' END,
      CASE WHEN memory_utilization_pct IS NULL THEN 'memory_utilization_pct come with null value, ' END,
      CASE WHEN active_subscribers IS NULL THEN 'active_subscribers must be numeric, ' END,
      CASE WHEN total_throughput_mbps IS NULL THEN 'total_throughput_mbps must be numeric, ' END,
      CASE WHEN cpu_utilization_pct IS NULL THEN 'cpu_utilization_pct must be numeric, ' END,
      CASE WHEN memory_utilization_pct IS NULL THEN 'memory_utilization_pct must be numeric, ' END,
      CASE WHEN active_subscribers <= 0 THEN 'active_subscribers must be positive, ' END,
      CASE WHEN total_throughput_mbps <= 0 THEN 'total_throughput_mbps must be positive, ' END,
      CASE WHEN cpu_utilization_pct < 0 OR cpu_utilization_pct > 100
           THEN 'cpu_utilization_pct must be between 0 and 100, ' END,
      CASE WHEN memory_utilization_pct < 0 OR memory_utilization_pct > 100
           THEN 'memory_utilization_pct must be between 0 and 100, ' END), '') AS rejection_reason
  FROM prepared
)
SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM judged
