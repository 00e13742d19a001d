WITH s AS (
  SELECT sv.server_key, sv.status,
         (SELECT count(*) FROM asset_alerts a WHERE a.entity_type = 'server' AND a.entity_id = sv.server_id
            AND a.status <> 'resolved') AS open_alerts,
         sv.last_seen_at, sv.monitoring_status, sv.warranty_expiry
  FROM dc_servers sv)
SELECT server_key, status, open_alerts,
       list_filter([CASE WHEN status <> 'active' THEN 'not_active' END,
                    CASE WHEN last_seen_at IS NULL OR last_seen_at < TIMESTAMPTZ '2026-06-30 23:30:00+00' THEN 'stale' END,
                    CASE WHEN monitoring_status <> 'monitored' THEN 'unmonitored' END,
                    CASE WHEN warranty_expiry <= DATE '2027-07-01' THEN 'warranty' END,
                    CASE WHEN open_alerts > 0 THEN 'alerting' END], lambda x: x IS NOT NULL) AS reasons
FROM s
WHERE status <> 'active' OR last_seen_at IS NULL OR last_seen_at < TIMESTAMPTZ '2026-06-30 23:30:00+00'
   OR monitoring_status <> 'monitored' OR warranty_expiry <= DATE '2027-07-01' OR open_alerts > 0
