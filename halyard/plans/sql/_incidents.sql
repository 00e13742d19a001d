-- incident.correlated events folded per incident key: first event opens, latest updates.
WITH ev AS (SELECT *, f_incident AS incident_key FROM {{findings}} f
            WHERE event_type = 'incident.correlated' AND trim(coalesce(f_incident, '')) <> ''),
     o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_key ORDER BY observed_at, message_id) AS rn
                          FROM ev) t WHERE rn = 1),
     c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_key ORDER BY observed_at DESC,
                                                       message_id DESC) AS rn FROM ev) t WHERE rn = 1)
SELECT o.incident_key, o.observed_at AS started_at,
       CASE WHEN trim(coalesce(json_extract_string(o.payload, '$.severity'), '')) = '' THEN 'critical'
            ELSE json_extract_string(o.payload, '$.severity') END AS severity,
       CASE WHEN trim(coalesce(json_extract_string(c.payload, '$.status'), '')) = '' THEN 'open'
            ELSE json_extract_string(c.payload, '$.status') END AS status,
       json_extract_string(o.payload, '$.root_asset_id') AS root_asset_id,
       coalesce(try_cast(json_extract_string(c.payload, '$.correlated_event_count') AS INTEGER), 1) AS correlated_event_count,
       coalesce(CASE WHEN json_type(o.payload, '$.impacted_services') = 'ARRAY'
                     THEN json_extract_string(o.payload, '$.impacted_services[*]') END, CAST([] AS VARCHAR[])) AS impacted_services,
       try_cast(json_extract_string(o.payload, '$.correlation_confidence') AS DOUBLE) AS correlation_confidence
FROM o JOIN c ON c.incident_key = o.incident_key
