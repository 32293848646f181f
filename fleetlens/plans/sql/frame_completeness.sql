WITH frames AS (
  SELECT node_id, ts,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 0 AND value IS NOT NULL) AS wind_speed,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 1 AND value IS NOT NULL) AS rotor_rpm,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 2 AND value IS NOT NULL) AS wind_power,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 3 AND value IS NOT NULL) AS nacelle_temp,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 4 AND value IS NOT NULL) AS grid_voltage,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 10 AND value IS NOT NULL) AS irradiance,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 11 AND value IS NOT NULL) AS cell_temp,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 12 AND value IS NOT NULL) AS solar_power,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 13 AND value IS NOT NULL) AS dc_voltage,
    arg_min(value, seq) FILTER (WHERE (((register) % 100 + 100) % 100) = 14 AND value IS NOT NULL) AS string_current
  FROM (SELECT seq, ts, node_id, register, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM readings)
  GROUP BY node_id, ts
)
SELECT node_id, CASE WHEN starts_with(node_id, 'wind') THEN 'wind' ELSE 'solar' END AS kind,
  count(*) AS frames,
  count(*) FILTER (WHERE CASE WHEN starts_with(node_id, 'wind')
    THEN wind_speed IS NOT NULL AND rotor_rpm IS NOT NULL AND wind_power IS NOT NULL AND nacelle_temp IS NOT NULL AND grid_voltage IS NOT NULL
    ELSE irradiance IS NOT NULL AND cell_temp IS NOT NULL AND solar_power IS NOT NULL AND dc_voltage IS NOT NULL AND string_current IS NOT NULL END) AS complete_frames,
  count(*) FILTER (WHERE CASE WHEN starts_with(node_id, 'wind')
    THEN wind_speed IS NOT NULL AND rotor_rpm IS NOT NULL AND wind_power IS NOT NULL AND nacelle_temp IS NOT NULL AND grid_voltage IS NOT NULL
    ELSE irradiance IS NOT NULL AND cell_temp IS NOT NULL AND solar_power IS NOT NULL AND dc_voltage IS NOT NULL AND string_current IS NOT NULL END) / count(*) AS completeness,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM frames GROUP BY node_id
