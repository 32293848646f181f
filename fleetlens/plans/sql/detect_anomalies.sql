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
), rolled AS (
  SELECT *,
    avg(power_ratio) OVER w AS rolling_ratio,
    count(rotor_rpm) OVER w AS rpm_n,
    avg(rotor_rpm) OVER w AS rpm_mean,
    stddev_samp(rotor_rpm) OVER w AS rpm_sd
  FROM kpi
  WINDOW w AS (PARTITION BY node_id ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), flagged AS (
  SELECT *, concat_ws(';',
    CASE WHEN floor(rolling_ratio * 1e9 + 0.5) / 1e9 < 0.6 THEN 'LOW_POWER_RATIO' END,
    CASE WHEN kind = 'wind' AND wind_speed > 6 AND rotor_rpm < 3 AND power > 0 THEN 'LOW_RPM_UNDER_LOAD' END,
    CASE WHEN kind = 'wind' AND nacelle_temp > 50 THEN 'HIGH_NACELLE_TEMP' END,
    CASE WHEN kind = 'wind' AND (grid_voltage < 470 OR grid_voltage > 490) THEN 'VOLTAGE_SWING' END,
    CASE WHEN kind = 'solar' AND cell_temp > 65 THEN 'HIGH_CELL_TEMP' END,
    CASE WHEN kind = 'solar' AND irradiance < 200 AND cell_temp > 50 THEN 'THERMAL_MISMATCH' END,
    CASE WHEN kind = 'solar' AND irradiance > 100 AND string_current < 0.1 THEN 'STRING_FAILURE' END
  ) AS flags
  FROM rolled
)
SELECT node_id, ts, flags FROM flagged WHERE flags <> ''
