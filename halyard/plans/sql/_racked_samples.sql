-- Stored samples of racked servers with their site.
SELECT st.*, ss.site_key, ss.rack_id FROM {{stored_samples}} st JOIN {{server_site}} ss ON ss.server_id = st.server_id
