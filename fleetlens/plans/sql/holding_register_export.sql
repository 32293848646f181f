WITH latest AS (
  SELECT node_id, register, max(ts) AS ts,
    (array_agg(CASE WHEN isnan(value) THEN NULL ELSE value END ORDER BY ts DESC, update_id DESC))[1] AS value,
    count(DISTINCT update_id) AS updates
  FROM register_updates GROUP BY node_id, register
)
SELECT node_id, register, register + 1 AS address, CAST(trunc(value * 10.0) AS BIGINT) AS word,
  coalesce(register + 1 BETWEEN 1 AND 500 AND CAST(trunc(value * 10.0) AS BIGINT) BETWEEN 0 AND 65535, false) AS in_range
FROM latest
