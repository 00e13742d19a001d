SELECT relationship_type, source_key, target_key, status FROM {{workload_edges}} e
