-- uses: network_performance
-- Regions ranked by mean health score.
SELECT CAST(row_number() OVER (ORDER BY s DESC, region NULLS LAST) AS INT) AS rank, region,
       s AS average_network_health_score
FROM (SELECT region, avg(network_health_score) AS s FROM network_performance GROUP BY region)
