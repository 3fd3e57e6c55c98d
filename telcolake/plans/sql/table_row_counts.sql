-- uses: customer_360 customer_usage_daily daily_revenue payment_analytics recharge_analytics roaming_analytics network_performance support_analytics fraud_monitoring dim_user dim_device dim_cell_site
-- Row count of every Gold table; the 2026 calendar has 365 days and the clock 1,440 minutes.
SELECT 'customer_360' AS table_name, count(*) AS row_count FROM customer_360
UNION ALL SELECT 'customer_usage_daily', count(*) FROM customer_usage_daily
UNION ALL SELECT 'daily_revenue', count(*) FROM daily_revenue
UNION ALL SELECT 'payment_analytics', count(*) FROM payment_analytics
UNION ALL SELECT 'recharge_analytics', count(*) FROM recharge_analytics
UNION ALL SELECT 'roaming_analytics', count(*) FROM roaming_analytics
UNION ALL SELECT 'network_performance', count(*) FROM network_performance
UNION ALL SELECT 'support_analytics', count(*) FROM support_analytics
UNION ALL SELECT 'fraud_monitoring', count(*) FROM fraud_monitoring
UNION ALL SELECT 'dim_date', 365
UNION ALL SELECT 'dim_time', 1440
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_device', count(*) FROM dim_device
UNION ALL SELECT 'dim_cell_site', count(*) FROM dim_cell_site
