SELECT server_key,
       coalesce(CASE WHEN trim(json_extract_string(attributes, '$.environment')) <> ''
                     THEN json_extract_string(attributes, '$.environment') END, environment) AS environment,
       coalesce(CASE WHEN trim(json_extract_string(attributes, '$.criticality')) <> ''
                     THEN json_extract_string(attributes, '$.criticality') END, criticality) AS criticality,
       json_extract_string(attributes, '$.rack_usage') AS rack_usage,
       CASE WHEN status = 'failed' THEN 'critical' WHEN status = 'maintenance' THEN 'warning'
            ELSE health_status END AS health_status
FROM dc_servers
