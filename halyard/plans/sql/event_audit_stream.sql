SELECT message_id, status, error_code,
       CASE error_code WHEN 'INVALID_SIZE' THEN 'the body is empty or longer than 1,048,576 bytes'
            WHEN 'INVALID_JSON' THEN 'the body does not parse as JSON'
            WHEN 'INVALID_SOURCE_TYPE' THEN 'no endpoint has this source type'
            WHEN 'INVALID_PAYLOAD' THEN 'the body and its payload have to be objects'
            WHEN 'MISSING_SOURCE_SYSTEM' THEN 'the sending system is not named'
            WHEN 'TOPIC_NOT_ALLOWED' THEN 'events of this topic are not accepted'
            WHEN 'INVALID_MESSAGE_ID' THEN 'the message id is no UUID in any known spelling'
            WHEN 'INVALID_TIMESTAMP' THEN 'the time of observation is no ISO-8601 date or time' END AS error_message,
       received_at
FROM {{audit}} a
