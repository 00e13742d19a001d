SELECT message_id AS event_id, observed_at AS generated_at, asset_id, f_metric AS metric_name,
       coalesce(try_cast(json_extract_string(payload, '$.horizon_hours') AS INTEGER), 24) AS horizon_hours,
       try_cast(json_extract_string(payload, '$.predicted_value') AS DOUBLE) AS predicted_value,
       try_cast(json_extract_string(payload, '$.threshold_value') AS DOUBLE) AS threshold_value,
       CASE WHEN regexp_full_match(replace(json_extract_string(payload, '$.predicted_breach_at'), 'Z', '+00:00'),
              '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d{1,6})?)?)?([+-]\d{2}(:?\d{2}(:\d{2}(\.\d{1,6})?)?)?)?)?')
            THEN try_cast(replace(replace(json_extract_string(payload, '$.predicted_breach_at'), 'Z', '+00:00'), ',', '.')
                          AS TIMESTAMPTZ) END AS predicted_breach_at,
       try_cast(json_extract_string(payload, '$.confidence') AS DOUBLE) AS confidence
FROM {{findings}} f WHERE event_type = 'forecast.prediction' AND trim(coalesce(f_metric, '')) <> ''
