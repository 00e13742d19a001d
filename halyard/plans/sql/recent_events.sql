SELECT message_id, received_at, source_type, topic, status, error_code
FROM {{audit}} a ORDER BY received_at DESC, message_id DESC LIMIT 200
