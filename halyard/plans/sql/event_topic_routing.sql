SELECT topic, count(*) AS event_count, count(DISTINCT coalesce(asset_id, message_id)) AS distinct_keys
FROM {{audit}} a WHERE status = 'published' GROUP BY topic
