SELECT message_id AS id, observed_at AS at, asset_id, f_metric AS summary,
       round(try_cast(json_extract_string(payload, '$.confidence') AS DOUBLE) * 100, 1) AS confidence_pct,
       CAST(NULL AS VARCHAR) AS details
FROM {{findings}} f WHERE event_type = 'forecast.prediction' AND trim(coalesce(f_metric, '')) <> ''
