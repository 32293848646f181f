WITH latest AS (
  SELECT node_id, register, max(ts) AS ts,
    (array_agg(CASE WHEN isnan(value) THEN NULL ELSE value END ORDER BY ts DESC, update_id DESC))[1] AS value,
    count(DISTINCT update_id) AS updates
  FROM register_updates GROUP BY node_id, register
)
SELECT * FROM latest
