WITH f AS (SELECT fs.*, a.raw_id FROM {{forecast_store}} fs JOIN {{audit}} a ON a.message_id = fs.event_id),
readings AS (UNPIVOT (SELECT server_key, observed_at, COLUMNS(lambda c: c LIKE '%_percent' OR c LIKE '%_bytes' OR c LIKE '%_iops' OR c LIKE '%_ms'
                             OR c LIKE '%_bps' OR c IN ('load_1m', 'temperature_celsius', 'airflow_cfm', 'pue', 'power_consumption_watts',
                                                        'uptime_seconds', 'error_rate_per_minute'))::DOUBLE FROM {{stored_samples}} s)
             ON COLUMNS(* EXCLUDE (server_key, observed_at)) INTO NAME reading VALUE v),
m AS (SELECT f.raw_id, count(v) AS samples, max(v) AS actual_peak
      FROM f LEFT JOIN readings r ON r.server_key = f.asset_id AND r.reading = f.metric_name AND r.observed_at > f.generated_at
                                  AND r.observed_at <= f.generated_at + f.horizon_hours * INTERVAL 1 HOUR
      GROUP BY f.raw_id)
SELECT raw_id, asset_id, metric_name, generated_at, predicted_value, threshold_value, samples, actual_peak,
       CASE WHEN samples = 0 OR predicted_value IS NULL OR threshold_value IS NULL THEN 'unverified'
            WHEN predicted_value >= threshold_value THEN CASE WHEN actual_peak >= threshold_value THEN 'hit' ELSE 'false_alarm' END
            WHEN actual_peak >= threshold_value THEN 'missed' ELSE 'clear' END AS verdict
FROM f JOIN m USING (raw_id)
