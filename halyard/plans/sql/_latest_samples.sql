-- Newest stored sample per server (ties: greatest event_id).
SELECT * EXCLUDE (rn) FROM (
  SELECT st.*, row_number() OVER (PARTITION BY server_key ORDER BY observed_at DESC, event_id DESC) AS rn
  FROM {{stored_samples}} st) t WHERE rn = 1
