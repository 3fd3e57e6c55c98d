-- uses: silver_calls silver_sms silver_data_usage silver_payments silver_recharges silver_roaming silver_crm_registrations silver_network_metrics silver_network_qos_reports silver_support_tickets
-- Raw, valid and rejected rows per Silver table, plus unknown types of the mixed feeds.
WITH j AS (
  SELECT 'silver_calls' AS t, is_rejected FROM silver_calls
  UNION ALL SELECT 'silver_sms', is_rejected FROM silver_sms
  UNION ALL SELECT 'silver_data_usage', is_rejected FROM silver_data_usage
  UNION ALL SELECT 'silver_payments', is_rejected FROM silver_payments
  UNION ALL SELECT 'silver_recharges', is_rejected FROM silver_recharges
  UNION ALL SELECT 'silver_roaming', is_rejected FROM silver_roaming
  UNION ALL SELECT 'silver_crm_registrations', is_rejected FROM silver_crm_registrations
  UNION ALL SELECT 'silver_crm_profile_updates',
    sid IS NULL OR customer IS NULL OR phone_number IS NULL OR updated_fields IS NULL OR "timestamp" IS NULL
    OR seasonal_multiplier IS NULL OR seasonal_multiplier <= 0 OR seasonal_multiplier > 2.0
    FROM crm_events WHERE event_type = 'customer_profile_update'
  UNION ALL SELECT 'unknown_crm', true FROM crm_events
    WHERE event_type NOT IN ('customer_registration', 'customer_profile_update')
  UNION ALL SELECT 'silver_network_metrics', is_rejected FROM silver_network_metrics
  UNION ALL SELECT 'silver_network_qos_reports', is_rejected FROM silver_network_qos_reports
  UNION ALL SELECT 'unknown_network', true FROM network_events WHERE event_type NOT IN ('network_metric', 'qos_report')
  UNION ALL SELECT 'silver_support_tickets', is_rejected FROM silver_support_tickets
)
SELECT t AS silver_table, count(*) AS raw_rows, count(*) FILTER (WHERE NOT is_rejected) AS valid_rows,
       count(*) FILTER (WHERE is_rejected) AS rejected_rows
FROM j GROUP BY t
