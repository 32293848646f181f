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
), classed AS (
  SELECT f.*, coalesce(CASE WHEN lower(trim(a.kind)) IN ('wind', 'solar') THEN lower(trim(a.kind)) END, CASE WHEN starts_with(f.node_id, 'wind') THEN 'wind' ELSE 'solar' END) AS kind0,
    a.rated_kw AS asset_rated
  FROM frames f LEFT JOIN assets a ON a.node_id = f.node_id
), rated AS (
  SELECT * EXCLUDE (asset_rated), CASE WHEN asset_rated > 0 THEN asset_rated WHEN kind0 = 'wind' THEN 2000.0 ELSE 1500.0 END AS rk FROM classed
), kf AS (
  SELECT *,
    CASE WHEN kind0 = 'wind' THEN wind_power ELSE solar_power END AS power,
    CASE WHEN kind0 = 'wind'
      THEN CASE WHEN 1385.442360233099::DOUBLE * (wind_speed * wind_speed * wind_speed) / 1000.0 > rk THEN rk ELSE 1385.442360233099::DOUBLE * (wind_speed * wind_speed * wind_speed) / 1000.0 END
      ELSE irradiance * rk / 1000.0 END AS e
  FROM rated
)
SELECT node_id, ts, kind0 AS kind, rk AS rated_kw,
  CASE WHEN e > 0 THEN CASE WHEN power / e > 1.5 THEN 1.5 ELSE power / e END ELSE 0.0 END AS performance_ratio,
  power / rk AS capacity_factor,
  CASE WHEN power > 0 THEN 1.0 ELSE 0.0 END AS availability
FROM kf
