-- Published server.metrics events with their readings and why they cannot be stored (NULL = storable).
WITH ev AS (SELECT * FROM {{audit}} a WHERE status = 'published' AND topic = 'server.metrics'),
r AS (
  SELECT message_id, received_at, observed_at, topic, asset_id,
    CASE WHEN json_type(payload, '$.cpu_utilization_percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.cpu_utilization_percent') AS DOUBLE) END AS cpu_utilization_percent,
    CASE WHEN json_type(payload, '$.memory_utilization_percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.memory_utilization_percent') AS DOUBLE) END AS memory_utilization_percent,
    CASE WHEN json_type(payload, '$.disk_utilization_percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.disk_utilization_percent') AS DOUBLE) END AS disk_utilization_percent,
    CASE WHEN json_type(payload, '$.temperature_celsius') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.temperature_celsius') AS DOUBLE) END AS temperature_celsius,
    coalesce(CASE WHEN json_type(payload, '$.packet_loss_percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.packet_loss_percent') AS DOUBLE) END, 0.0) AS packet_loss_percent,
    json_type(payload, '$.available') IS NULL OR CAST(json_extract(payload, '$.available') AS VARCHAR) = 'true' AS available
  FROM ev)
SELECT *, CASE WHEN asset_id IS NULL OR asset_id NOT IN (SELECT server_key FROM dc_servers) THEN 'UNKNOWN_ASSET'
               WHEN cpu_utilization_percent IS NULL OR memory_utilization_percent IS NULL
                 OR disk_utilization_percent IS NULL OR temperature_celsius IS NULL THEN 'MISSING_READING' END AS reason
FROM r
