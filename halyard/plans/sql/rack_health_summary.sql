WITH pod_host AS (SELECT p.pod_id, p.node_name, coalesce(p.node_server_id, v.server_id) AS host_id
                  FROM k8s_pods p LEFT JOIN dc_vms v ON v.vm_id = p.node_vm_id),
     srv AS (SELECT * FROM dc_servers WHERE rack_id IS NOT NULL),
     per AS (SELECT r.rack_id,
       (SELECT count(DISTINCT l.source_device_key) FROM net_links l JOIN srv ON srv.server_id = l.server_id
         WHERE l.scope = 'server_access' AND srv.rack_id = r.rack_id) AS access_switches,
       (SELECT count(*) FROM srv WHERE srv.rack_id = r.rack_id) AS servers,
       (SELECT count(*) FROM dc_vms v JOIN srv ON srv.server_id = v.server_id WHERE srv.rack_id = r.rack_id) AS vms,
       (SELECT count(DISTINCT ph.node_name) FROM pod_host ph JOIN srv ON srv.server_id = ph.host_id
         WHERE srv.rack_id = r.rack_id) AS nodes,
       (SELECT count(*) FROM pod_host ph JOIN srv ON srv.server_id = ph.host_id WHERE srv.rack_id = r.rack_id) AS pods,
       (SELECT count(*) FROM srv WHERE srv.rack_id = r.rack_id AND status = 'active' AND health_status = 'healthy') AS servers_up,
       (SELECT count(*) FROM srv WHERE srv.rack_id = r.rack_id
          AND (status = 'maintenance' OR health_status IN ('warning', 'degraded'))) AS servers_warning,
       (SELECT count(*) FROM srv WHERE srv.rack_id = r.rack_id
          AND (status = 'failed' OR health_status = 'critical')) AS servers_down
     FROM dc_racks r)
SELECT *, CASE WHEN servers = 0 THEN NULL ELSE round(servers_up * 100.0 / servers, 1) END AS health_pct FROM per
