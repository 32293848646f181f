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
  SELECT node_id, ts, rotor_rpm, wind_power, nacelle_temp,
    CASE WHEN wind_speed IS NULL THEN NULL WHEN wind_speed < 3 OR wind_speed > 25 THEN 0.0
      ELSE 18.0 * CASE WHEN (wind_speed - 3.0) / 9.0 > 1.0 THEN 1.0 ELSE (wind_speed - 3.0) / 9.0 END END AS model_rpm,
    CASE WHEN wind_speed IS NULL THEN NULL WHEN wind_speed < 3 OR wind_speed > 25 THEN 0.0
      ELSE CASE WHEN 1385.442360233099::DOUBLE * (wind_speed * wind_speed * wind_speed) / 1000.0 > 2000.0 THEN 2000.0 ELSE 1385.442360233099::DOUBLE * (wind_speed * wind_speed * wind_speed) / 1000.0 END END AS model_power
  FROM frames WHERE starts_with(node_id, 'wind')
)
SELECT node_id, ts, model_rpm, model_power, 20.0 + 15.0 * model_power / 2000.0 AS model_nacelle_temp,
  rotor_rpm - model_rpm AS rpm_residual, wind_power - model_power AS power_residual,
  nacelle_temp - (20.0 + 15.0 * model_power / 2000.0) AS nacelle_temp_residual
FROM m
