WITH m AS (SELECT * REPLACE (CASE WHEN regexp_full_match(anomaly_flags, '^\s*\[\s*(?:"(?:[^"\\]|\\.)*"\s*(?:,\s*"(?:[^"\\]|\\.)*"\s*)*)?\]\s*$') THEN from_json(anomaly_flags, '["VARCHAR"]') END AS anomaly_flags) FROM metric_history)
SELECT * FROM m WHERE len(anomaly_flags) > 0
