WITH m AS (SELECT * REPLACE (CASE WHEN regexp_full_match(anomaly_flags, '^\s*\[\s*(?:"(?:[^"\\]|\\.)*"\s*(?:,\s*"(?:[^"\\]|\\.)*"\s*)*)?\]\s*$') THEN from_json(anomaly_flags, '["VARCHAR"]') END AS anomaly_flags) FROM metric_history), ev AS (
  SELECT node_id, ts, list_sort(list(DISTINCT flags)) AS new FROM flag_events GROUP BY node_id, ts
)
SELECT m.ts, m.node_id, m.window_minutes, m.performance_ratio, m.capacity_factor, m.availability,
  CASE WHEN ev.new IS NULL THEN m.anomaly_flags
    ELSE list_concat(coalesce(m.anomaly_flags, []::VARCHAR[]),
      list_filter(ev.new, lambda x: NOT list_contains(coalesce(m.anomaly_flags, []::VARCHAR[]), x))) END AS anomaly_flags
FROM m LEFT JOIN ev ON ev.node_id = m.node_id AND ev.ts = m.ts
