WITH r AS (
  SELECT seq, ts, node_id, register, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, quality,
    row_number() OVER (PARTITION BY node_id, register, ts ORDER BY seq) AS copy_no
  FROM readings
), d AS (
  SELECT * EXCLUDE (copy_no) FROM r WHERE copy_no = 1
), b AS (
  SELECT *, row_number() OVER (PARTITION BY node_id, register ORDER BY ts) AS pos FROM d
), nb AS (
  SELECT *,
    max(CASE WHEN value IS NOT NULL THEN pos END) OVER (PARTITION BY node_id, register ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    min(CASE WHEN value IS NOT NULL THEN pos END) OVER (PARTITION BY node_id, register ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q
  FROM b
), nv AS (
  SELECT nb.*, bp.value AS vp, bq.value AS vq FROM nb
  LEFT JOIN b AS bp ON bp.node_id = nb.node_id AND bp.register = nb.register AND bp.pos = nb.p
  LEFT JOIN b AS bq ON bq.node_id = nb.node_id AND bq.register = nb.register AND bq.pos = nb.q
), f AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN value
    WHEN p IS NULL OR pos - p > 5 THEN NULL
    WHEN q IS NULL THEN vp
    ELSE vp + (vq - vp) * CAST(pos - p AS DOUBLE) / CAST(q - p AS DOUBLE) END AS v
  FROM nv
)
SELECT seq, node_id, register, ts, v AS value, value IS NULL AND v IS NOT NULL AS filled FROM f
