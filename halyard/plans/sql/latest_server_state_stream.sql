SELECT server_key, observed_at, event_id, cpu_utilization_percent FROM {{latest_samples}} l
