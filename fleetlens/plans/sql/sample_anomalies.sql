WITH dist AS (SELECT DISTINCT * FROM metric_history), f AS (
  SELECT ts, node_id, anomaly_flags FROM dist WHERE len(CASE WHEN regexp_full_match(anomaly_flags, '^\s*\[\s*(?:"(?:[^"\\]|\\.)*"\s*(?:,\s*"(?:[^"\\]|\\.)*"\s*)*)?\]\s*$') THEN from_json(anomaly_flags, '["VARCHAR"]') END) > 0
)
SELECT CAST(row_number() OVER (ORDER BY ts, node_id, anomaly_flags) AS INTEGER) AS pos, ts, node_id, anomaly_flags
FROM f ORDER BY pos LIMIT 5
