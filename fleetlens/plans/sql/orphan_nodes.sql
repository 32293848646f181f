SELECT node_id, 'unregistered' AS side, count(*) AS rows FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM assets a WHERE a.node_id = r.node_id) GROUP BY node_id
UNION ALL
SELECT node_id, 'silent' AS side, 0 AS rows FROM assets a
WHERE status = 'active' AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.node_id = a.node_id)
