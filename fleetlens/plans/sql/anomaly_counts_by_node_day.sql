WITH m AS (SELECT * REPLACE (CASE WHEN regexp_full_match(anomaly_flags, '^\s*\[\s*(?:"(?:[^"\\]|\\.)*"\s*(?:,\s*"(?:[^"\\]|\\.)*"\s*)*)?\]\s*$') THEN from_json(anomaly_flags, '["VARCHAR"]') END AS anomaly_flags) FROM metric_history), s AS (
  SELECT node_id, ts, max(CASE WHEN len(anomaly_flags) > 0 THEN 1 ELSE 0 END) AS flagged FROM m GROUP BY node_id, ts
)
SELECT node_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS snapshots, sum(flagged) AS flagged, sum(flagged) / count(*) AS flagged_share
FROM s GROUP BY node_id, day
