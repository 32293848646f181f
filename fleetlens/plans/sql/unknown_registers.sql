WITH r AS (
  SELECT node_id, register, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM readings GROUP BY node_id, register
), c AS (
  SELECT *, (((register) % 100 + 100) % 100) AS b, CAST(floor(register / 100) + 1 AS BIGINT) AS slot,
    TRY_CAST(regexp_extract(node_id, '_([0-9]+)$', 1) AS BIGINT) AS num,
    starts_with(node_id, 'wind') AS wind
  FROM r
), f AS (
  SELECT *, NOT CASE WHEN wind THEN b BETWEEN 0 AND 4 ELSE b BETWEEN 10 AND 14 END AS bad_base FROM c
)
SELECT node_id, register, rows, first_ts, last_ts, CASE WHEN bad_base THEN 'base' ELSE 'slot' END AS reason
FROM f WHERE bad_base OR num IS NULL OR slot <> num
