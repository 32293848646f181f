WITH r AS (
  SELECT seq, ts, node_id, register, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, quality,
    row_number() OVER (PARTITION BY node_id, register, ts ORDER BY seq) AS copy_no
  FROM readings
), d AS (
  SELECT * EXCLUDE (copy_no) FROM r WHERE copy_no = 1
), s AS (
  SELECT *, count(value) OVER w AS n, avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd
  FROM d WINDOW w AS (PARTITION BY node_id, register)
), z AS (
  SELECT *, CASE WHEN value IS NOT NULL AND n >= 3 AND sd > 0 THEN abs(value - m) / sd END AS z FROM s
)
SELECT seq, node_id, register, ts, value, z, coalesce(z > 3.0, false) AS outlier FROM z
