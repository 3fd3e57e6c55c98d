-- uses: silver_calls silver_sms silver_data_usage silver_payments silver_recharges silver_roaming silver_support_tickets
-- Status of each landing batch (folder hour, else reprocess) over the seven customer feeds.
WITH j AS (
  SELECT 'calls' AS domain, source_file, landed_at, is_rejected FROM silver_calls
  UNION ALL SELECT 'sms', source_file, landed_at, is_rejected FROM silver_sms
  UNION ALL SELECT 'data_usage', source_file, landed_at, is_rejected FROM silver_data_usage
  UNION ALL SELECT 'Payments', source_file, landed_at, is_rejected FROM silver_payments
  UNION ALL SELECT 'Recharge', source_file, landed_at, is_rejected FROM silver_recharges
  UNION ALL SELECT 'Roaming', source_file, landed_at, is_rejected FROM silver_roaming
  UNION ALL SELECT 'Support', source_file, landed_at, is_rejected FROM silver_support_tickets
), b AS (
  SELECT coalesce(nullif(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/', 1), ''),
                  'reprocess') AS batch_id, *
  FROM j
), agg AS (
  SELECT batch_id, min(landed_at) AS started_at, max(landed_at) AS finished_at,
         list_sort(list_distinct(list(domain))) AS domains_done,
         count(*) AS records_read,
         count(*) FILTER (WHERE NOT is_rejected) AS records_written,
         count(*) FILTER (WHERE is_rejected) AS records_quarantined
  FROM b GROUP BY batch_id
)
SELECT 'bronze_to_silver' AS run_path, batch_id,
       CASE WHEN len(domains_done) = 7 AND records_quarantined = 0 THEN 'success'
            WHEN records_written > 0 THEN 'partial' ELSE 'failed' END AS status,
       started_at, finished_at, domains_done, len(domains_done) AS domains_done_count,
       7 AS domains_expected, records_read, records_written, records_quarantined,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM agg
