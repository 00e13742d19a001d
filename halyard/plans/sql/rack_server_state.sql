WITH latest AS {{latest_samples}},
     cls AS (SELECT sv.rack_id,
               CASE WHEN sv.status = 'failed' OR sv.health_status = 'critical' OR l.available = false THEN 'down'
                    WHEN sv.status = 'maintenance' OR sv.health_status IN ('warning', 'degraded') THEN 'warning'
                    ELSE 'up' END AS c
             FROM dc_servers sv LEFT JOIN latest l ON l.server_key = sv.server_key
             WHERE sv.rack_id IS NOT NULL
               AND sv.server_id IN (SELECT server_id FROM net_links WHERE scope = 'server_access'))
SELECT rack_id, count(*) FILTER (WHERE c = 'down') AS down, count(*) FILTER (WHERE c = 'warning') AS warning,
       count(*) FILTER (WHERE c = 'up') AS up,
       CASE WHEN count(*) FILTER (WHERE c = 'down') > 0 THEN 'down'
            WHEN count(*) FILTER (WHERE c = 'warning') > 0 THEN 'warning' ELSE 'up' END AS rack_state
FROM cls GROUP BY rack_id
