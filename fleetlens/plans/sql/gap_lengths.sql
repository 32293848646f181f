WITH r AS (
  SELECT seq, ts, node_id, register, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, quality,
    row_number() OVER (PARTITION BY node_id, register, ts ORDER BY seq) AS copy_no
  FROM readings
), d AS (
  SELECT * EXCLUDE (copy_no) FROM r WHERE copy_no = 1
), p AS (
  SELECT *, max(CASE WHEN value IS NOT NULL THEN pos END) OVER (PARTITION BY node_id, register ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_pos
  FROM (SELECT *, row_number() OVER (PARTITION BY node_id, register ORDER BY ts) AS pos FROM d)
), g AS (
  SELECT *, count(*) OVER (PARTITION BY node_id, register, coalesce(prev_pos, 0)) AS gap_length,
    min(ts) OVER (PARTITION BY node_id, register, coalesce(prev_pos, 0)) AS gap_start
  FROM p WHERE value IS NULL
)
SELECT seq, node_id, register, ts, gap_length, gap_start FROM g
