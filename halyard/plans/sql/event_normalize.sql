SELECT raw_id, error_code, source_type, source_system, topic, event_type, asset_id, site_id, observed_at, is_simulated
FROM {{normalized}} n
