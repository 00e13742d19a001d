SELECT sv.server_id, sv.server_key,
       coalesce(p.sockets, 0) AS sockets, coalesce(p.physical_cores, 0) AS physical_cores,
       coalesce(p.logical_processors, 0) AS logical_processors, coalesce(p.ram_bytes, 0) AS ram_bytes,
       coalesce(p.gpu_count, 0) AS gpu_count, coalesce(p.vram_bytes, 0) AS vram_bytes,
       coalesce(p.local_storage_bytes, 0) AS local_storage_bytes
FROM dc_servers sv LEFT JOIN (
  SELECT server_id,
         count(*) FILTER (WHERE part_kind = 'cpu') AS sockets,
         sum(coalesce(physical_cores, 0)) FILTER (WHERE part_kind = 'cpu') AS physical_cores,
         sum(coalesce(logical_processors, 0)) FILTER (WHERE part_kind = 'cpu') AS logical_processors,
         sum(coalesce(capacity_bytes, 0)) FILTER (WHERE part_kind = 'memory') AS ram_bytes,
         count(*) FILTER (WHERE part_kind = 'gpu') AS gpu_count,
         sum(coalesce(capacity_bytes, 0)) FILTER (WHERE part_kind = 'gpu') AS vram_bytes,
         sum(coalesce(capacity_bytes, 0)) FILTER (WHERE part_kind = 'storage') AS local_storage_bytes
  FROM server_parts GROUP BY server_id) p ON p.server_id = sv.server_id
