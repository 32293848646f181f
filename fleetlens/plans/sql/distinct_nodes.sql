SELECT node_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows FROM readings GROUP BY node_id
