SELECT alert_key, entity_type, entity_id, severity, status, title, metric_name, metric_value, threshold_value, opened_at
FROM asset_alerts WHERE status <> 'resolved'
