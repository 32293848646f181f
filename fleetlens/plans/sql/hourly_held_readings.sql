SELECT node_id, register, ts, value FROM (WITH pts AS (SELECT node_id, register, ts, (array_agg(CASE WHEN isnan(value) THEN NULL ELSE value END ORDER BY seq))[1] AS value FROM readings GROUP BY node_id, register, ts), nxt AS (
  SELECT *, lead(ts) OVER (PARTITION BY node_id, register ORDER BY ts) AS next_ts FROM pts
), e AS (
  SELECT to_timestamp((epoch_us(max(ts)) // 3600000000) * 3600) AS end_tick FROM pts
), spans AS (
  SELECT node_id, register, value,
    to_timestamp(((epoch_us(ts) + 3599999999) // 3600000000) * 3600) AS lo,
    CASE WHEN next_ts IS NULL THEN (SELECT end_tick FROM e)
      ELSE least((SELECT end_tick FROM e), to_timestamp(((epoch_us(next_ts) - 1) // 3600000000) * 3600)) END AS hi
  FROM nxt
)
SELECT unnest(generate_series(lo, hi, INTERVAL 3600 SECOND)) AS ts, node_id, register, value
FROM spans WHERE lo <= hi)
