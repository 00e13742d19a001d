SELECT * FROM {{server_capacity}} c
