SELECT link_key, server_key, hostname, site_key, rack_key, server_interface, mac_address, ip_addresses,
       switch_key, vlan_id, status, redundancy_role, upstream_core_01, upstream_router
FROM {{attachments}} a
