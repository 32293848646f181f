WITH frames AS (
  SELECT node_id, ts,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 0 THEN value END) AS wind_speed,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 1 THEN value END) AS rotor_rpm,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 2 THEN value END) AS wind_power,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 3 THEN value END) AS nacelle_temp,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 4 THEN value END) AS grid_voltage,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 10 THEN value END) AS irradiance,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 11 THEN value END) AS cell_temp,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 12 THEN value END) AS solar_power,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 13 THEN value END) AS dc_voltage,
    min(CASE WHEN (((register) % 100 + 100) % 100) = 14 THEN value END) AS string_current
  FROM scrubbed_history
  GROUP BY node_id, ts
), kf AS (
  SELECT *,
    CASE WHEN starts_with(node_id, 'wind') THEN 'wind' ELSE 'solar' END AS kind,
    CASE WHEN starts_with(node_id, 'wind') THEN 2000.0 ELSE 1500.0 END AS rated_kw,
    CASE WHEN starts_with(node_id, 'wind') THEN wind_power ELSE solar_power END AS power,
    CASE WHEN starts_with(node_id, 'wind')
      THEN CASE WHEN 1385.442360233099::DOUBLE * (wind_speed * wind_speed * wind_speed) / 1000.0 > 2000.0
                THEN 2000.0 ELSE 1385.442360233099::DOUBLE * (wind_speed * wind_speed * wind_speed) / 1000.0 END
      ELSE irradiance * 1500.0 / 1000.0 END AS expected_power
  FROM frames
), kpi AS (
  SELECT *,
    CASE WHEN expected_power > 0
      THEN CASE WHEN power / expected_power > 1.5 THEN 1.5 ELSE power / expected_power END
      ELSE 0.0 END AS performance_ratio,
    CASE WHEN expected_power > 0 THEN power / expected_power ELSE 1.0 END AS power_ratio,
    power / rated_kw AS capacity_factor,
    CASE WHEN power > 0 THEN 1.0 ELSE 0.0 END AS availability
  FROM kf
), numbered AS (
  SELECT node_id, kind, power_ratio, row_number() OVER (PARTITION BY node_id ORDER BY ts) AS frame FROM kpi
), seen AS (
  SELECT node_id, kind, frame, rolling_window, CASE rolling_window
    WHEN 10 THEN avg(power_ratio) OVER (PARTITION BY node_id, rolling_window ORDER BY frame ROWS 9 PRECEDING)
    WHEN 20 THEN avg(power_ratio) OVER (PARTITION BY node_id, rolling_window ORDER BY frame ROWS 19 PRECEDING)
    ELSE avg(power_ratio) OVER (PARTITION BY node_id, rolling_window ORDER BY frame ROWS 39 PRECEDING) END AS ratio
  FROM numbered, (VALUES (10), (20), (40)) w(rolling_window)
), tried AS (
  SELECT node_id, kind, frame, rolling_window, threshold, coalesce(floor(ratio * 1e9 + 0.5) / 1e9 < threshold, false) AS alarm
  FROM seen, (VALUES (0.5::DOUBLE), (0.6::DOUBLE), (0.7::DOUBLE)) t(threshold)
), marked AS (
  SELECT *, alarm AND NOT coalesce(lag(alarm) OVER (PARTITION BY node_id, rolling_window, threshold ORDER BY frame), false) AS first
  FROM tried
)
SELECT kind, rolling_window, threshold, count(*) AS frames, count(*) FILTER (alarm) AS alarm_frames,
  count(DISTINCT node_id) FILTER (alarm) AS alarm_nodes, count(*) FILTER (first) AS incidents
FROM marked GROUP BY kind, rolling_window, threshold
