-- Support agents with the history of their master data and their resolutions (repeats and redeliveries once).
WITH once AS (
  SELECT * EXCLUDE (source_file, landed_at), min(landed_at) AS landed_at FROM support_events GROUP BY ALL
), a AS (
  SELECT agent_id, min(CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE)) AS first_resolution_date,
         max(CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE)) AS last_resolution_date,
         count(*) AS resolutions, min(CAST(landed_at AS DATE)) AS first_seen
  FROM once WHERE event_type = 'ticket_resolved' AND agent_id IS NOT NULL GROUP BY agent_id
), s AS (
  SELECT *, {'n': name, 'd': department, 'c': city, 's': status} AS v FROM agent_snapshots
  QUALIFY row_number() OVER (PARTITION BY agent_id, snapshot_date ORDER BY record_sk DESC) = 1
), starts AS (
  SELECT * FROM s WINDOW w AS (PARTITION BY agent_id ORDER BY snapshot_date) QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w
), versions AS (
  SELECT agent_id, name, department, city, status, snapshot_date AS effective_from,
         coalesce(lead(snapshot_date) OVER (PARTITION BY agent_id ORDER BY snapshot_date), DATE '9999-12-31') AS effective_to FROM starts
)
SELECT md5(agent_id || '|' || CAST(coalesce(effective_from, first_seen) AS VARCHAR)) AS agent_sk, agent_id, name, department, city, status,
       first_resolution_date, last_resolution_date, coalesce(resolutions, 0) AS resolutions, coalesce(effective_from, first_seen) AS effective_from,
       coalesce(effective_to, DATE '9999-12-31') AS effective_to, coalesce(effective_to, DATE '9999-12-31') = DATE '9999-12-31' AS is_current
FROM versions FULL JOIN a USING (agent_id)
