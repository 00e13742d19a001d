-- Published vm.metrics events with their readings and why they cannot be stored (NULL = storable).
WITH ev AS (SELECT * FROM {{audit}} a WHERE status = 'published' AND topic = 'vm.metrics'),
r AS (
  SELECT message_id, received_at, observed_at, topic, asset_id,
    CASE WHEN json_type(payload, '$.cpu_utilization_percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.cpu_utilization_percent') AS DOUBLE) END AS cpu_utilization_percent,
    CASE WHEN json_type(payload, '$.memory_utilization_percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.memory_utilization_percent') AS DOUBLE) END AS memory_utilization_percent,
    CASE WHEN json_type(payload, '$.storage_utilization_percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.storage_utilization_percent') AS DOUBLE) END AS storage_utilization_percent,
    coalesce(CASE WHEN json_type(payload, '$.uptime_percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(payload, '$.uptime_percent') AS DOUBLE) END, 99.99) AS uptime_percent,
    json_type(payload, '$.available') IS NULL OR CAST(json_extract(payload, '$.available') AS VARCHAR) = 'true' AS available
  FROM ev)
SELECT *, CASE WHEN asset_id IS NULL OR asset_id NOT IN (SELECT vm_key FROM dc_vms) THEN 'UNKNOWN_ASSET'
               WHEN cpu_utilization_percent IS NULL OR memory_utilization_percent IS NULL
                 OR storage_utilization_percent IS NULL THEN 'MISSING_READING' END AS reason
FROM r
