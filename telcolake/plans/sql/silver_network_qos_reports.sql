-- QoS reports routed out of the network feed and validated.
WITH prepared AS (
  SELECT event_type, sid, "timestamp", cell_site_id, city, region, network_type, mos_score_avg, jitter_ms_avg,
         packet_loss_pct_avg, latency_ms_avg, throughput_mbps_avg, rtt_ms_avg, sample_size, source_file, landed_at,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS event_date,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS event_hour
  FROM network_events WHERE event_type = 'qos_report'
), judged AS (
  SELECT *, nullif(concat_ws('',
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN cell_site_id IS NULL THEN 'cell_site_id come with null value, ' END,
      CASE WHEN city IS NULL THEN 'city come with null value, ' END,
      CASE WHEN region IS NULL THEN 'region come with null value, ' END,
      CASE WHEN network_type IS NULL THEN 'network_type come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN mos_score_avg IS NULL THEN 'mos_score_avg come with null value, ' END,
      CASE WHEN jitter_ms_avg IS NULL THEN 'jitter_ms_avg come with null value, ' END,
      CASE WHEN packet_loss_pct_avg IS NULL THEN 'packet_loss_pct_avg come with null value, ' END,
      CASE WHEN latency_ms_avg IS NULL THEN 'latency_ms_avg come with null value, ' END,
      CASE WHEN throughput_mbps_avg IS NULL THEN 'throughput_mbps_avg come with null value, ' END,
      CASE WHEN sample_size IS NULL THEN 'sample_size come with null value, ' END,
      CASE WHEN mos_score_avg IS NULL THEN 'mos_score_avg must be numeric, ' END,
      CASE WHEN jitter_ms_avg IS NULL THEN 'jitter_ms_avg must be numeric, ' END,
      CASE WHEN packet_loss_pct_avg IS NULL THEN 'packet_loss_pct_avg must be numeric, ' END,
      CASE WHEN latency_ms_avg IS NULL THEN 'latency_ms_avg must be numeric, ' END,
      CASE WHEN throughput_mbps_avg IS NULL THEN 'throughput_mbps_avg must be numeric, ' END,
      CASE WHEN sample_size IS NULL THEN 'sample_size must be numeric, ' END,
      CASE WHEN latency_ms_avg <= 0 THEN 'latency_ms_avg must be positive, ' END,
      CASE WHEN throughput_mbps_avg <= 0 THEN 'throughput_mbps_avg must be positive, ' END,
      CASE WHEN sample_size <= 0 THEN 'sample_size must be positive, ' END,
      CASE WHEN mos_score_avg < 1.0 OR mos_score_avg > 5.0 THEN 'mos_score_avg must be between 1.0 and 5.0, ' END,
      CASE WHEN packet_loss_pct_avg < 0 OR packet_loss_pct_avg > 100
           THEN 'packet_loss_pct_avg must be between 0 and 100, ' END), '') AS rejection_reason
  FROM prepared
)
SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM judged
