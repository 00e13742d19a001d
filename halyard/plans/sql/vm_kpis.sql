WITH vo AS (SELECT v.* FROM dc_vms v JOIN dc_servers sv ON sv.server_id = v.server_id
            JOIN dc_racks r ON r.rack_id = sv.rack_id)
SELECT count(*) AS vms, count(*) FILTER (WHERE status = 'running') AS running,
       avg(cpu_utilization_pct) AS mean_cpu, avg(memory_utilization_pct) AS mean_memory,
       (SELECT count(*) FROM asset_alerts a WHERE a.entity_type = 'vm' AND a.status <> 'resolved'
          AND a.entity_id IN (SELECT vm_id FROM vo)) AS open_alerts,
       count(*) FILTER (WHERE backup_status IS DISTINCT FROM 'protected') AS unprotected
FROM vo
