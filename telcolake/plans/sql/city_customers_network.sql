-- uses: customer_360 network_performance
-- Customers and network quality per city, each side aggregated first.
WITH c AS (
  SELECT city, count(*) AS customers, sum(CAST(total_revenue AS DECIMAL(18,2))) AS rev FROM customer_360
  WHERE city IS NOT NULL GROUP BY city
), n AS (
  SELECT city, count(DISTINCT cell_site_id) AS cells, avg(network_health_score) AS h FROM network_performance
  WHERE city IS NOT NULL GROUP BY city
)
SELECT coalesce(c.city, n.city) AS city, coalesce(c.customers, 0) AS customers,
       CAST(coalesce(c.rev, 0) AS DOUBLE) AS total_revenue, coalesce(n.cells, 0) AS cell_sites,
       n.h AS avg_network_health_score
FROM c FULL OUTER JOIN n ON c.city = n.city
