WITH p AS (
  SELECT row_id,
    CASE WHEN regexp_full_match(timestamp, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(\+00:00|\+0000)$') AND CAST(regexp_extract(timestamp, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(\+00:00|\+0000)$', 6) AS INTEGER) < 60
      THEN TRY_CAST(replace(regexp_replace(timestamp, '(\+00:00|\+0000)$', ''), 'T', ' ') || '+00:00' AS TIMESTAMPTZ) END AS t,
    trim(node_id, ' ') AS n,
    CASE WHEN regexp_full_match(register, '[0-9]+') THEN TRY_CAST(register AS INTEGER) END AS reg,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) END AS v,
    CASE WHEN quality IS NULL OR quality = '' THEN 0 WHEN regexp_full_match(quality, '[0-9]+') THEN TRY_CAST(quality AS INTEGER) END AS q
  FROM telemetry_export
), r AS (
  SELECT *, CASE WHEN t IS NULL THEN 'timestamp' WHEN n IS NULL OR n = '' THEN 'node_id' WHEN reg IS NULL THEN 'register'
    WHEN v IS NULL THEN 'value' WHEN q IS NULL THEN 'quality' END AS reason FROM p
)
SELECT row_id, CASE WHEN reason IS NULL THEN t END AS ts, CASE WHEN reason IS NULL THEN n END AS node_id,
  CASE WHEN reason IS NULL THEN reg END AS register, CASE WHEN reason IS NULL THEN v END AS value,
  CASE WHEN reason IS NULL THEN q END AS quality, reason IS NULL AS valid, reason
FROM r
