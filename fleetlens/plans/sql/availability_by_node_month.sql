WITH r AS (
  SELECT seq, ts, node_id, register, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, quality,
    row_number() OVER (PARTITION BY node_id, register, ts ORDER BY seq) AS copy_no
  FROM readings
), d AS (
  SELECT * EXCLUDE (copy_no) FROM r WHERE copy_no = 1
), c AS (
  SELECT *,
    (((register) % 100 + 100) % 100) IN (2, 12) AND value < 0 AS clamped,
    CASE WHEN (((register) % 100 + 100) % 100) IN (2, 12) AND value < 0 THEN 0.0 ELSE value END AS v1,
    value IS NULL AS null_input
  FROM d
), s AS (
  SELECT *,
    count(v1) OVER (PARTITION BY node_id, register) AS n,
    avg(v1) OVER (PARTITION BY node_id, register) AS m,
    stddev_samp(v1) OVER (PARTITION BY node_id, register) AS sd,
    row_number() OVER (PARTITION BY node_id, register ORDER BY ts) AS pos
  FROM c
), o AS (
  SELECT *, coalesce(v1 IS NOT NULL AND n >= 3 AND sd > 0 AND abs(v1 - m) / sd > 3.0, false) AS outlier
  FROM s
), b AS (
  SELECT *, CASE WHEN outlier THEN NULL ELSE v1 END AS v2 FROM o
), nb AS (
  SELECT *,
    max(CASE WHEN v2 IS NOT NULL THEN pos END) OVER up AS p,
    min(CASE WHEN v2 IS NOT NULL THEN pos END) OVER down AS q
  FROM b
  WINDOW up AS (PARTITION BY node_id, register ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY node_id, register ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), nv AS (
  SELECT nb.*, bp.v2 AS vp, bq.v2 AS vq
  FROM nb
  LEFT JOIN b AS bp ON bp.node_id = nb.node_id AND bp.register = nb.register AND bp.pos = nb.p
  LEFT JOIN b AS bq ON bq.node_id = nb.node_id AND bq.register = nb.register AND bq.pos = nb.q
), filled AS (
  SELECT *,
    CASE WHEN v2 IS NOT NULL THEN v2
         WHEN p IS NULL OR pos - p > 5 THEN NULL
         WHEN q IS NULL THEN vp
         ELSE vp + (vq - vp) * CAST(pos - p AS DOUBLE) / CAST(q - p AS DOUBLE) END AS v3
  FROM nv
), annotated AS (
  SELECT *, v2 IS NULL AND v3 IS NOT NULL AS was_filled, v3 IS NOT NULL AS kept,
    CASE WHEN clamped OR outlier THEN 1 ELSE 0 END AS scrubbed
  FROM filled
), clean AS (
  SELECT ts, node_id, register, v3 AS value, quality, scrubbed FROM annotated WHERE kept
), polls AS (
  SELECT node_id, ts, min(CASE WHEN register % 100 = CASE WHEN starts_with(node_id, 'wind') THEN 2 ELSE 12 END THEN value END) AS power
  FROM (SELECT node_id, ts, register, value FROM clean UNION ALL SELECT node_id, ts, register, value FROM scrubbed_history)
  GROUP BY node_id, ts
), spans AS (
  SELECT node_id, ts::TIMESTAMP AS t, coalesce(power > 0, false) AS operating,
    coalesce(lead(ts) OVER (PARTITION BY node_id ORDER BY ts), ts)::TIMESTAMP AS next_t
  FROM polls
), months AS (
  SELECT *, unnest(generate_series(date_trunc('month', t), greatest(t, next_t - INTERVAL 1 MICROSECOND), INTERVAL 1 MONTH)) AS month FROM spans
), parts AS (
  SELECT *, (epoch_us(least(next_t, month + INTERVAL 1 MONTH)) - epoch_us(greatest(t, month))) / 3.6e9 AS hours FROM months
)
SELECT node_id, month::DATE AS month, count(*) FILTER (date_trunc('month', t) = month) AS polls,
  coalesce(sum(hours) FILTER (operating), 0) AS operating_hours, sum(hours) AS observed_hours,
  CASE WHEN sum(hours) > 0 THEN coalesce(sum(hours) FILTER (operating), 0) / sum(hours) END AS availability
FROM parts GROUP BY node_id, parts.month
