SELECT v.vm_key, s.site_key, r.rack_key, sv.server_key, v.name, v.status, v.vcpu_count, v.memory_bytes,
       v.cpu_utilization_pct, v.memory_utilization_pct, v.storage_utilization_pct, v.backup_status,
       (SELECT count(*) FROM asset_alerts a WHERE a.entity_type = 'vm' AND a.entity_id = v.vm_id
          AND a.status <> 'resolved') AS open_alerts
FROM dc_vms v JOIN dc_servers sv ON sv.server_id = v.server_id JOIN dc_racks r ON r.rack_id = sv.rack_id
LEFT JOIN dc_sites s ON s.site_id = r.site_id
