SELECT count(*) FILTER (WHERE status = 'published') AS published, count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(DISTINCT source_system) FILTER (WHERE status = 'published') AS source_systems
FROM {{audit}} a
