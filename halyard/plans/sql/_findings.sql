-- Published events with finding helpers: text of required fields.
SELECT *, json_extract_string(payload, '$.metric_name') AS f_metric,
       json_extract_string(payload, '$.incident_key') AS f_incident,
       json_extract_string(payload, '$.probable_cause') AS f_cause
FROM {{audit}} a WHERE status = 'published'
