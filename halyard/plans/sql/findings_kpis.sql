SELECT (SELECT count(*) FROM {{findings}} f WHERE event_type = 'anomaly.detected' AND trim(coalesce(f_metric, '')) <> '')
         AS anomalies,
       (SELECT count(*) FROM {{findings}} f WHERE event_type = 'forecast.prediction' AND trim(coalesce(f_metric, '')) <> ''
          AND try_cast(json_extract_string(payload, '$.predicted_value') AS DOUBLE)
              >= try_cast(json_extract_string(payload, '$.threshold_value') AS DOUBLE)) AS forecasts_breaching,
       (SELECT count(*) FROM {{incidents}} i WHERE status = 'open') AS open_incidents,
       (SELECT count(*) FROM {{findings}} f WHERE event_type = 'rca.completed' AND trim(coalesce(f_incident, '')) <> ''
          AND trim(coalesce(f_cause, '')) <> '') AS rca_findings
