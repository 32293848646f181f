SELECT seq, ts, node_id, register,
  CASE WHEN (((register) % 100 + 100) % 100) IN (2, 12) AND value < 0 THEN 0.0 ELSE CASE WHEN isnan(value) THEN NULL ELSE value END END AS value,
  CASE WHEN (((register) % 100 + 100) % 100) IN (2, 12) AND value < 0 THEN 1 ELSE 0 END AS scrubbed
FROM readings
