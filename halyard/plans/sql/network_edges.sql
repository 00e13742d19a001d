SELECT * FROM {{network_edges}} e
