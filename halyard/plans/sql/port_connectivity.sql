SELECT l.link_key, l.site_key, sv.server_key, l.bandwidth_bps / 1e9 AS speed_gbps, l.utilization_pct, l.rx_errors,
       coalesce(l.oper_status, l.admin_status, l.status) AS port_status, sv.health_status AS server_health
FROM net_links l LEFT JOIN dc_servers sv ON sv.server_id = l.server_id
WHERE l.scope = 'server_access'
