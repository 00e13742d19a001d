WITH f AS (
  SELECT file_id, path, received_at, sha256(content) AS sha256,
         lower(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '^(.+)\.[^.]*$', '\1')) AS stem
  FROM landed_files WHERE starts_with(path, 'inventory/')),
e AS (
  SELECT *, CASE
    WHEN stem = 'network_interfaces' OR starts_with(stem, 'network_interfaces_') THEN 'network_interfaces'
    WHEN stem = 'virtual_machines' OR starts_with(stem, 'virtual_machines_') THEN 'virtual_machines'
    WHEN stem = 'network_devices' OR starts_with(stem, 'network_devices_') THEN 'network_devices'
    WHEN stem = 'server_storage' OR starts_with(stem, 'server_storage_') THEN 'server_storage'
    WHEN stem = 'server_memory' OR starts_with(stem, 'server_memory_') THEN 'server_memory'
    WHEN stem = 'hypervisors' OR starts_with(stem, 'hypervisors_') THEN 'hypervisors'
    WHEN stem = 'server_cpus' OR starts_with(stem, 'server_cpus_') THEN 'server_cpus'
    WHEN stem = 'server_gpus' OR starts_with(stem, 'server_gpus_') THEN 'server_gpus'
    WHEN stem = 'servers' OR starts_with(stem, 'servers_') THEN 'servers'
    WHEN stem = 'owners' OR starts_with(stem, 'owners_') THEN 'owners'
    WHEN stem = 'racks' OR starts_with(stem, 'racks_') THEN 'racks'
    WHEN stem = 'rooms' OR starts_with(stem, 'rooms_') THEN 'rooms'
    WHEN stem = 'sites' OR starts_with(stem, 'sites_') THEN 'sites'
    WHEN stem = 'rows' OR starts_with(stem, 'rows_') THEN 'rows' END AS entity_type
  FROM f)
SELECT file_id, entity_type, sha256,
       first_value(file_id) OVER w <> file_id AS is_duplicate, first_value(file_id) OVER w AS first_file_id
FROM e WHERE entity_type IS NOT NULL
WINDOW w AS (PARTITION BY entity_type, sha256 ORDER BY received_at, path ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
