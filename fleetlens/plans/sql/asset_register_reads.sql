WITH latest AS (
  SELECT node_id, register, max(ts) AS ts,
    (array_agg(CASE WHEN isnan(value) THEN NULL ELSE value END ORDER BY ts DESC, update_id DESC))[1] AS value,
    count(DISTINCT update_id) AS updates
  FROM register_updates GROUP BY node_id, register
), nodes AS (
  SELECT node_id, CAST(regexp_extract(node_id, '_([0-9]+)$', 1) AS BIGINT) AS num FROM assets
  WHERE status = 'active' AND regexp_matches(node_id, '_[0-9]+$')
), regs AS (
  SELECT node_id, CAST(unnest(CASE WHEN starts_with(node_id, 'wind') THEN [0, 1, 2, 3, 4] ELSE [10, 11, 12, 13, 14] END) + 100 * (num - 1) AS INTEGER) AS register
  FROM nodes
)
SELECT r.node_id, r.register, CASE WHEN l.node_id IS NULL THEN 0.0 ELSE l.value END AS value, l.node_id IS NOT NULL AS written
FROM regs r LEFT JOIN latest l ON l.node_id = r.node_id AND l.register = r.register
