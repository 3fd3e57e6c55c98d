-- uses: network_performance
-- Cell-days whose mean CPU lies more than three population standard deviations above the cell's mean.
WITH p AS (SELECT * FROM network_performance WHERE avg_cpu_utilization_pct IS NOT NULL),
n AS (SELECT cell_site_id, avg(avg_cpu_utilization_pct) AS m, stddev_pop(avg_cpu_utilization_pct) AS s
      FROM p GROUP BY cell_site_id)
SELECT p.cell_site_id, performance_date, network_type, avg_cpu_utilization_pct, m AS cell_mean, s AS cell_stddev,
       (avg_cpu_utilization_pct - m) / s AS z
FROM p JOIN n ON p.cell_site_id IS NOT DISTINCT FROM n.cell_site_id
WHERE s > 0 AND avg_cpu_utilization_pct > m + 3 * s
