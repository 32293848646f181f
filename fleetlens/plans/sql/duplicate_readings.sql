WITH r AS (SELECT seq, ts, node_id, register, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM readings)
SELECT node_id, register, ts, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
  (array_agg(value ORDER BY seq))[1] AS first_value, (array_agg(value ORDER BY seq DESC))[1] AS last_value,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM r GROUP BY node_id, register, ts HAVING count(*) > 1
