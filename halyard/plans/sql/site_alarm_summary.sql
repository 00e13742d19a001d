WITH att AS (SELECT DISTINCT site_key, server_id FROM net_links
             WHERE scope = 'server_access' AND server_id IS NOT NULL)
SELECT att.site_key,
       count(*) FILTER (WHERE sv.health_status = 'critical') AS critical_servers,
       count(*) FILTER (WHERE sv.health_status = 'warning') AS warning_servers,
       coalesce(sum((SELECT count(*) FROM asset_alerts a WHERE a.entity_type = 'server'
                     AND a.entity_id = sv.server_id AND a.status <> 'resolved')), 0) AS open_alerts
FROM att JOIN dc_servers sv ON sv.server_id = att.server_id GROUP BY att.site_key
