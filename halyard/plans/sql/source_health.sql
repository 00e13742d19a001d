SELECT source_type, coalesce(source_system, 'unknown-' || source_type) AS source_system,
       count(*) FILTER (WHERE status = 'published') AS published, count(*) FILTER (WHERE status = 'rejected') AS rejected,
       max(received_at) AS last_received_at, max(published_at) AS last_published_at,
       arg_max(error_code, (received_at, message_id)) FILTER (WHERE status = 'rejected') AS latest_error
FROM {{audit}} a GROUP BY 1, 2
