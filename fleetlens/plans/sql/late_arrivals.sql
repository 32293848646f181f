WITH m AS (
  SELECT *, max(ts) OVER (PARTITION BY node_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM readings
)
SELECT seq, node_id, register, ts, (epoch_us(seen) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM m WHERE seen IS NOT NULL AND (epoch_us(seen) - epoch_us(ts)) / 1e6 > 3600
