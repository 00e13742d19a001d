-- Shortest directed hop count from every edge source to every node within 8 hops.
WITH RECURSIVE e AS (SELECT DISTINCT source_key AS s, target_key AS t
                     FROM (SELECT * FROM {{network_edges}} n UNION ALL SELECT * FROM {{workload_edges}} w) x
                     WHERE source_key IS NOT NULL AND target_key IS NOT NULL),
     r(origin, node, hops) AS (SELECT s, t, 1 FROM e
                               UNION SELECT r.origin, e.t, r.hops + 1 FROM r JOIN e ON e.s = r.node WHERE r.hops < 8)
SELECT origin, node, min(hops) AS hops FROM r GROUP BY origin, node
