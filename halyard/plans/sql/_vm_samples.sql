SELECT asset_id AS vm_key, observed_at, message_id, cpu_utilization_percent, memory_utilization_percent,
       storage_utilization_percent, uptime_percent, available
FROM {{vm_envelopes}} v WHERE reason IS NULL
