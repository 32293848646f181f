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
), m AS (
  SELECT *, 25.0 + 0.03 * irradiance AS t FROM frames WHERE NOT starts_with(node_id, 'wind')
), l AS (
  SELECT *, 1.0 - 0.004 * (t - 25.0) AS loss FROM m
), p AS (
  SELECT *, irradiance * 1500.0 * loss / 1000.0 AS raw_power, 600.0 * loss AS v FROM l
), q AS (
  SELECT *, CASE WHEN raw_power < 0 THEN 0.0 WHEN raw_power > 1500.0 THEN 1500.0 ELSE raw_power END AS pw FROM p
), r AS (
  SELECT *, CASE WHEN v IS NULL THEN NULL WHEN v > 0 THEN 1000.0 * pw / v ELSE 0.0 END AS cur FROM q
)
SELECT node_id, ts, t AS model_cell_temp, pw AS model_power, v AS model_voltage, cur AS model_current,
  cell_temp - t AS cell_temp_residual, solar_power - pw AS power_residual, dc_voltage - v AS voltage_residual,
  string_current - cur AS current_residual
FROM r
