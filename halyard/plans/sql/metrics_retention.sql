SELECT * FROM {{stored_samples}} st WHERE observed_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
