SELECT coalesce(nullif(trim(phase), ''), 'Unknown') AS phase, count(*) AS pods,
       coalesce(nullif(trim(phase), ''), 'Unknown') NOT IN ('Running', 'Succeeded') AS unhealthy
FROM k8s_pods GROUP BY 1
