SELECT message_id, raw_id, status, error_code, topic, received_at, published_at FROM {{audit}} a
