WITH n AS (SELECT DISTINCT node_id FROM readings), c AS (
  SELECT n.node_id, coalesce(CASE WHEN lower(trim(a.kind)) IN ('wind', 'solar') THEN lower(trim(a.kind)) END, CASE WHEN starts_with(n.node_id, 'wind') THEN 'wind' ELSE 'solar' END) AS kind,
    a.rated_kw AS ar, a.node_id IS NOT NULL AS registered
  FROM n LEFT JOIN assets a ON a.node_id = n.node_id
)
SELECT node_id, kind, CASE WHEN ar > 0 THEN ar WHEN kind = 'wind' THEN 2000.0 ELSE 1500.0 END AS rated_kw, registered FROM c
