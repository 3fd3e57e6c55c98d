-- uses: network_performance
-- Network metrics per region.
SELECT region, avg(network_health_score) AS network_health_score, avg(avg_throughput_mbps) AS avg_throughput,
       avg(avg_latency_ms) AS avg_latency
FROM network_performance GROUP BY region
