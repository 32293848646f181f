WITH s AS (
  SELECT DISTINCT ON (snap_id) * FROM poll_snapshots
), n AS (
  SELECT snap_id, ts, unnest(nodes) AS n FROM s
), r AS (
  SELECT snap_id, ts, n.node_id AS node_id, unnest(n.registers) AS r FROM n
)
SELECT DISTINCT ON (snap_id, node_id, register) snap_id, ts, node_id, r.register AS register,
  CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value, 0 AS quality
FROM r
