WITH dist AS (SELECT DISTINCT * FROM metric_history), e AS (
  SELECT unnest(CASE WHEN regexp_full_match(anomaly_flags, '^\s*\[\s*(?:"(?:[^"\\]|\\.)*"\s*(?:,\s*"(?:[^"\\]|\\.)*"\s*)*)?\]\s*$') THEN from_json(anomaly_flags, '["VARCHAR"]') END) AS entry FROM dist
), p AS (SELECT unnest(string_split(entry, ';')) AS flag FROM e)
SELECT flag, count(*) AS occurrences FROM p WHERE flag <> '' GROUP BY flag
