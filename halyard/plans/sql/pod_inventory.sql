SELECT p.pod_uid, c.container_key, p.cluster_site_key, p.cluster_key, p.namespace, p.name, p.phase,
       p.workload_name, p.desired_replicas, p.node_name, c.image, c.status AS container_status
FROM k8s_pods p LEFT JOIN LATERAL (SELECT unnest(p.containers, recursive := true)) c ON true
