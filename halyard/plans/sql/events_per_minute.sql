SELECT date_trunc('minute', received_at) AS minute, source_type, count(DISTINCT message_id) AS events
FROM {{audit}} a WHERE status = 'published' GROUP BY 1, 2
