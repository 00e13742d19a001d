SELECT link_key, site_key, upstream_core_01, upstream_core_02, switch_key, server_key, vlan_id, redundancy_role
FROM {{attachments}} a
