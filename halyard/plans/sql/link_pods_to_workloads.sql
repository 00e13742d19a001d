SELECT cluster_key, namespace, workload_name, max(desired_replicas) AS desired_replicas,
       count(*) FILTER (WHERE phase = 'Running') AS available_replicas, count(*) AS pod_count
FROM k8s_pods WHERE workload_name IS NOT NULL GROUP BY ALL
