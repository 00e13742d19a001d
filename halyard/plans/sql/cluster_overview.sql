WITH per AS (
  SELECT cluster_key, count(DISTINCT node_name) AS nodes, count(DISTINCT namespace) AS namespaces,
         count(DISTINCT CASE WHEN workload_name IS NOT NULL THEN namespace || chr(0) || workload_name END) AS workloads,
         count(*) AS pods, count(*) FILTER (WHERE phase IS DISTINCT FROM 'Running') AS not_running_pods
  FROM k8s_pods GROUP BY cluster_key)
SELECT * FROM per
UNION ALL SELECT 'TOTAL', coalesce(sum(nodes), 0), coalesce(sum(namespaces), 0), coalesce(sum(workloads), 0),
                 coalesce(sum(pods), 0), coalesce(sum(not_running_pods), 0) FROM per
