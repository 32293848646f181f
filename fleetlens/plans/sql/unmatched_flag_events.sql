SELECT e.node_id, e.ts, e.flags, count(*) AS copies
FROM flag_events e
WHERE NOT EXISTS (SELECT 1 FROM metric_history m WHERE m.node_id = e.node_id AND m.ts = e.ts)
GROUP BY e.node_id, e.ts, e.flags
