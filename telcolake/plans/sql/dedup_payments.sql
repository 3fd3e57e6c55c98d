-- One payment per transaction id (earliest arrival, then file, then sid); NULL ids all kept.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY landed_at, source_file, sid NULLS LAST) AS rn
  FROM payment_events WHERE transaction_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT * FROM payment_events WHERE transaction_id IS NULL
