WITH m AS (SELECT * REPLACE (CASE WHEN regexp_full_match(anomaly_flags, '^\s*\[\s*(?:"(?:[^"\\]|\\.)*"\s*(?:,\s*"(?:[^"\\]|\\.)*"\s*)*)?\]\s*$') THEN from_json(anomaly_flags, '["VARCHAR"]') END AS anomaly_flags) FROM metric_history)
SELECT strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S.%f') || '+00:00' AS ts_text, node_id, window_minutes,
  performance_ratio, capacity_factor, availability,
  CASE WHEN anomaly_flags IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(anomaly_flags, lambda x: to_json(x)::VARCHAR), ', ') || ']' END AS anomaly_flags
FROM m
