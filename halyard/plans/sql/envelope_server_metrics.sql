SELECT asset_id AS server_key, observed_at, message_id, cpu_utilization_percent, memory_utilization_percent,
       disk_utilization_percent, temperature_celsius, packet_loss_percent, available
FROM (SELECT *, row_number() OVER (PARTITION BY asset_id, observed_at ORDER BY received_at, message_id) AS rn
      FROM {{server_envelopes}} s WHERE reason IS NULL) t
WHERE rn = 1
