-- Stored samples with the time until which their readings hold.
SELECT *, least(lead(observed_at) OVER (PARTITION BY server_key ORDER BY observed_at), observed_at + INTERVAL 30 MINUTE) AS held_until
FROM {{stored_samples}} s
