WITH r AS (
  SELECT seq, ts, node_id, register, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, quality,
    row_number() OVER (PARTITION BY node_id, register, ts ORDER BY seq) AS copy_no
  FROM readings
), d AS (
  SELECT * EXCLUDE (copy_no) FROM r WHERE copy_no = 1
), c AS (
  SELECT *,
    (((register) % 100 + 100) % 100) IN (2, 12) AND value < 0 AS clamped,
    CASE WHEN (((register) % 100 + 100) % 100) IN (2, 12) AND value < 0 THEN 0.0 ELSE value END AS v1,
    value IS NULL AS null_input
  FROM d
), s AS (
  SELECT *,
    count(v1) OVER (PARTITION BY node_id, register) AS n,
    avg(v1) OVER (PARTITION BY node_id, register) AS m,
    stddev_samp(v1) OVER (PARTITION BY node_id, register) AS sd,
    row_number() OVER (PARTITION BY node_id, register ORDER BY ts) AS pos
  FROM c
), o AS (
  SELECT *, coalesce(v1 IS NOT NULL AND n >= 3 AND sd > 0 AND abs(v1 - m) / sd > 3.0, false) AS outlier
  FROM s
), b AS (
  SELECT *, CASE WHEN outlier THEN NULL ELSE v1 END AS v2 FROM o
), nb AS (
  SELECT *,
    max(CASE WHEN v2 IS NOT NULL THEN pos END) OVER up AS p,
    min(CASE WHEN v2 IS NOT NULL THEN pos END) OVER down AS q
  FROM b
  WINDOW up AS (PARTITION BY node_id, register ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY node_id, register ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), nv AS (
  SELECT nb.*, bp.v2 AS vp, bq.v2 AS vq
  FROM nb
  LEFT JOIN b AS bp ON bp.node_id = nb.node_id AND bp.register = nb.register AND bp.pos = nb.p
  LEFT JOIN b AS bq ON bq.node_id = nb.node_id AND bq.register = nb.register AND bq.pos = nb.q
), filled AS (
  SELECT *,
    CASE WHEN v2 IS NOT NULL THEN v2
         WHEN p IS NULL OR pos - p > 5 THEN NULL
         WHEN q IS NULL THEN vp
         ELSE vp + (vq - vp) * CAST(pos - p AS DOUBLE) / CAST(q - p AS DOUBLE) END AS v3
  FROM nv
), annotated AS (
  SELECT *, v2 IS NULL AND v3 IS NOT NULL AS was_filled, v3 IS NOT NULL AS kept,
    CASE WHEN clamped OR outlier THEN 1 ELSE 0 END AS scrubbed
  FROM filled
), clean AS (
  SELECT ts, node_id, register, v3 AS value, quality, scrubbed FROM annotated WHERE kept
), frames AS (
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
  FROM clean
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
SELECT ts, node_id, 60 AS window_minutes,
  floor(performance_ratio * 1e4 + 0.5) / 1e4 AS performance_ratio,
  floor(capacity_factor * 1e4 + 0.5) / 1e4 AS capacity_factor,
  floor(availability * 1e4 + 0.5) / 1e4 AS availability,
  CASE WHEN flags <> '' THEN [flags] ELSE []::VARCHAR[] END AS anomaly_flags
FROM flagged
