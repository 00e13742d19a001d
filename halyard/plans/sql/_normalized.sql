-- Every raw body with its error code (NULL when accepted), envelope and readable body fields.
WITH b AS (
  SELECT raw_id, received_at, source_type, body, strlen(body) AS size,
         strlen(body) BETWEEN 1 AND 1048576 AND coalesce(try(json_valid(body)), false) AS is_json
  FROM raw_events),
o AS (SELECT *, is_json AND regexp_matches(body, '^\s*\{') AS is_obj FROM b),
k AS (SELECT * FROM (VALUES ('source_system'), ('topic'), ('event_type'), ('message_id'), ('observed_at'),
                            ('asset_id'), ('site_id'), ('is_simulated'), ('payload'), ('data')) v(key)),
f AS (SELECT o.raw_id, k.key, try(json_type(o.body, '$."' || k.key || '"')) AS t,
             try(json_extract_string(o.body, '$."' || k.key || '"')) AS v
      FROM o CROSS JOIN k WHERE o.is_obj),
p AS (SELECT raw_id,
        max(CASE WHEN t IS NULL OR t = 'NULL' OR (t = 'VARCHAR' AND v = '')
                      OR (t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND try_cast(v AS DOUBLE) = 0)
                      OR (t = 'BOOLEAN' AND v = 'false') OR (t = 'ARRAY' AND v = '[]') OR (t = 'OBJECT' AND v = '{}')
                 THEN NULL ELSE v END) FILTER (WHERE key = 'source_system') AS ss,
        max(CASE WHEN t IS NULL OR t = 'NULL' OR (t = 'VARCHAR' AND v = '') THEN NULL ELSE v END)
          FILTER (WHERE key = 'topic') AS topic_raw,
        max(CASE WHEN t IS NULL OR t = 'NULL' OR (t = 'VARCHAR' AND v = '') THEN NULL ELSE v END)
          FILTER (WHERE key = 'event_type') AS event_type_raw,
        max(CASE WHEN t IS NULL OR t = 'NULL' OR (t = 'VARCHAR' AND v = '') THEN NULL ELSE v END)
          FILTER (WHERE key = 'message_id') AS mid_raw,
        max(CASE WHEN t IS NULL OR t = 'NULL' OR (t = 'VARCHAR' AND v = '') THEN NULL ELSE v END)
          FILTER (WHERE key = 'observed_at') AS obs_raw,
        max(v) FILTER (WHERE key = 'asset_id' AND t <> 'NULL') AS asset_raw,
        max(v) FILTER (WHERE key = 'site_id' AND t <> 'NULL') AS site_raw,
        max(t = 'BOOLEAN' AND v = 'true') FILTER (WHERE key = 'is_simulated') AS sim,
        max(t) FILTER (WHERE key = 'payload') AS payload_t, max(t) FILTER (WHERE key = 'data') AS data_t
      FROM f GROUP BY raw_id),
x AS (
  SELECT o.raw_id, o.received_at, o.source_type, o.body, o.size, o.is_json, o.is_obj,
         regexp_replace(coalesce(p.ss, ''), '^\s+|\s+$', '', 'g') AS source_system,
         regexp_replace(coalesce(p.topic_raw, CASE o.source_type WHEN 'api' THEN 'application.metrics'
              WHEN 'telemetry' THEN 'server.metrics' WHEN 'snmp' THEN 'network.metrics' WHEN 'log' THEN 'logs.system'
              WHEN 'csv' THEN 'inventory.events' WHEN 'json' THEN 'inventory.events' END), '^\s+|\s+$', '', 'g') AS topic,
         regexp_replace(coalesce(p.event_type_raw, o.source_type || '.event'), '^\s+|\s+$', '', 'g') AS event_type,
         coalesce(p.payload_t, p.data_t, 'OBJECT') AS payload_type,
         CASE WHEN p.payload_t IS NOT NULL THEN 'payload' WHEN p.data_t IS NOT NULL THEN 'data' END AS payload_type_key,
         p.mid_raw,
         lower(replace(regexp_replace(replace(replace(p.mid_raw, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', ''))
           AS mid_hex,
         p.obs_raw,
         CASE WHEN regexp_full_match(replace(p.obs_raw, 'Z', '+00:00'),
                '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d{1,6})?)?)?([+-]\d{2}(:?\d{2}(:\d{2}(\.\d{1,6})?)?)?)?)?')
              THEN try_cast(replace(replace(p.obs_raw, 'Z', '+00:00'), ',', '.') AS TIMESTAMPTZ) END AS obs,
         nullif(regexp_replace(p.asset_raw, '^\s+|\s+$', '', 'g'), '') AS asset_id,
         nullif(regexp_replace(p.site_raw, '^\s+|\s+$', '', 'g'), '') AS site_id,
         coalesce(p.sim, false) AS is_simulated
  FROM o LEFT JOIN p ON p.raw_id = o.raw_id),
e AS (
  SELECT *,
    CASE WHEN NOT (size BETWEEN 1 AND 1048576) THEN 'INVALID_SIZE'
         WHEN NOT is_json THEN 'INVALID_JSON'
         WHEN source_type NOT IN ('api', 'telemetry', 'snmp', 'log', 'csv', 'json') THEN 'INVALID_SOURCE_TYPE'
         WHEN NOT is_obj THEN 'INVALID_PAYLOAD'
         WHEN source_system = '' THEN 'MISSING_SOURCE_SYSTEM'
         WHEN topic NOT IN ('server.metrics', 'vm.metrics', 'network.metrics', 'kubernetes.metrics',
                            'application.metrics', 'inventory.events', 'topology.events', 'alerts.events',
                            'anomalies.events', 'ai.findings', 'rca.events', 'logs.system', 'logs.application',
                            'logs.network', 'logs.security', 'ingestion.errors') THEN 'TOPIC_NOT_ALLOWED'
         WHEN payload_type <> 'OBJECT' THEN 'INVALID_PAYLOAD'
         WHEN mid_raw IS NOT NULL AND NOT regexp_full_match(coalesce(mid_hex, ''), '[0-9a-f]{32}') THEN 'INVALID_MESSAGE_ID'
         WHEN obs_raw IS NOT NULL AND obs IS NULL THEN 'INVALID_TIMESTAMP' END AS error_code
  FROM x)
SELECT raw_id, received_at, source_type, body, error_code,
       CASE WHEN regexp_full_match(coalesce(mid_hex, ''), '[0-9a-f]{32}')
            THEN substr(mid_hex, 1, 8) || '-' || substr(mid_hex, 9, 4) || '-' || substr(mid_hex, 13, 4) || '-'
                 || substr(mid_hex, 17, 4) || '-' || substr(mid_hex, 21, 12)
            ELSE substr(md5('raw-event:' || raw_id), 1, 8) || '-' || substr(md5('raw-event:' || raw_id), 9, 4) || '-'
                 || substr(md5('raw-event:' || raw_id), 13, 4) || '-' || substr(md5('raw-event:' || raw_id), 17, 4) || '-'
                 || substr(md5('raw-event:' || raw_id), 21, 12) END AS message_id,
       CASE WHEN error_code IS NULL THEN source_system END AS source_system,
       CASE WHEN error_code IS NULL THEN topic END AS topic,
       CASE WHEN error_code IS NULL THEN event_type END AS event_type,
       CASE WHEN error_code IS NULL THEN asset_id END AS asset_id,
       CASE WHEN error_code IS NULL THEN site_id END AS site_id,
       CASE WHEN error_code IS NULL THEN coalesce(obs, received_at) END AS observed_at,
       CASE WHEN error_code IS NULL THEN is_simulated END AS is_simulated,
       CASE WHEN error_code IS NULL THEN CAST(CASE WHEN payload_type_key = 'payload' THEN json_extract(body, '$.payload')
                                                   WHEN payload_type_key = 'data' THEN json_extract(body, '$.data')
                                                   ELSE '{}' END AS VARCHAR) END AS payload,
       CASE WHEN is_obj THEN nullif(source_system, '') END AS body_source_system,
       CASE WHEN is_obj AND source_type IN ('api', 'telemetry', 'snmp', 'log', 'csv', 'json') THEN topic END AS body_topic,
       CASE WHEN is_obj THEN asset_id END AS body_asset_id
FROM e
