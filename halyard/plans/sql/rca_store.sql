SELECT message_id AS event_id, observed_at AS generated_at, f_incident AS incident_key, f_cause AS probable_cause,
       try_cast(json_extract_string(payload, '$.confidence') AS DOUBLE) AS confidence,
       coalesce(CASE WHEN json_type(payload, '$.evidence') = 'ARRAY' THEN json_extract_string(payload, '$.evidence[*]') END,
                CAST([] AS VARCHAR[])) AS evidence
FROM {{findings}} f
WHERE event_type = 'rca.completed' AND trim(coalesce(f_incident, '')) <> '' AND trim(coalesce(f_cause, '')) <> ''
