SELECT raw_id, 'ingestion.errors' AS topic, 'ingestion.event_rejected' AS event_type, source_type,
       coalesce(body_source_system, 'unknown-' || source_type) AS source_system, error_code, body AS original_body
FROM {{normalized}} n WHERE error_code IS NOT NULL
