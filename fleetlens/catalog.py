"""Register catalogue, fleet defaults and the declared schemas of every table.

A register address is ``base + 100 * (node number - 1)``: the base names the
signal, the hundreds give the node's slot.  Everything downstream resolves a
reading through ``register mod 100`` so that every node of a fleet, not only
the first of each kind, reaches its signals.
"""

from __future__ import annotations

import math

# Address stride between consecutive node slots.
REGISTER_STRIDE = 100

# Signal catalogue: base address -> (frame column, unit).  Wind bases are 0-4,
# solar bases 10-14; both kinds carry a power signal (2 and 12).
SIGNALS: dict[int, tuple[str, str]] = {
    0: ("wind_speed", "m/s"),
    1: ("rotor_rpm", "rpm"),
    2: ("wind_power", "kW"),
    3: ("nacelle_temp", "°C"),
    4: ("grid_voltage", "V"),
    10: ("irradiance", "W/m²"),
    11: ("cell_temp", "°C"),
    12: ("solar_power", "kW"),
    13: ("dc_voltage", "V"),
    14: ("string_current", "A"),
}
WIND_BASES = (0, 1, 2, 3, 4)
SOLAR_BASES = (10, 11, 12, 13, 14)
POWER_BASES = (2, 12)
FRAME_SIGNALS = [SIGNALS[b][0] for b in sorted(SIGNALS)]

# Chart labels: both power signals are shown as "power_output".
CHART_SIGNALS: dict[int, str] = {
    b: ("power_output" if b in POWER_BASES else name) for b, (name, _) in SIGNALS.items()
}

# Rated capacity per kind when the asset register has none (kW).
DEFAULT_RATED_KW = {"wind": 2000.0, "solar": 1500.0}

# Reference turbine: 0.5 * air density * swept area (radius 40 m) * power coefficient.
AIR_DENSITY = 1.225
ROTOR_RADIUS_M = 40.0
POWER_COEFFICIENT = 0.45
WIND_POWER_COEF = 0.5 * AIR_DENSITY * math.pi * ROTOR_RADIUS_M**2 * POWER_COEFFICIENT

# Analytics defaults.
ZSCORE_THRESHOLD = 3.0
MAX_GAP = 5
ROLLING_WINDOW = 20
POWER_RATIO_THRESHOLD = 0.6
PERFORMANCE_RATIO_CAP = 1.5
WINDOW_MINUTES = 60

# Anomaly flag names, in the order they are joined.
FLAG_ORDER = [
    "LOW_POWER_RATIO",
    "LOW_RPM_UNDER_LOAD",
    "HIGH_NACELLE_TEMP",
    "VOLTAGE_SWING",
    "HIGH_CELL_TEMP",
    "THERMAL_MISMATCH",
    "STRING_FAILURE",
]

# Declared schemas (DDL), one per stored table.
READINGS = "seq BIGINT, ts TIMESTAMP, node_id STRING, register INT, value DOUBLE, quality INT"
ASSETS = (
    "node_id STRING, kind STRING, rated_kw DOUBLE, site STRING, "
    "commissioned_on DATE, status STRING"
)
REGISTER_UPDATES = "update_id BIGINT, ts TIMESTAMP, node_id STRING, register INT, value DOUBLE"
POLL_SNAPSHOTS = (
    "snap_id BIGINT, ts TIMESTAMP, gateway STRING, "
    "nodes ARRAY<STRUCT<node_id: STRING, registers: ARRAY<STRUCT<register: INT, value: DOUBLE>>>>"
)
CLEAN = "ts TIMESTAMP, node_id STRING, register INT, value DOUBLE, quality INT, scrubbed INT"
METRIC_TEXT = (
    "ts TIMESTAMP, node_id STRING, window_minutes INT, performance_ratio DOUBLE, "
    "capacity_factor DOUBLE, availability DOUBLE, anomaly_flags STRING"
)
METRICS = (
    "ts TIMESTAMP, node_id STRING, window_minutes INT, performance_ratio DOUBLE, "
    "capacity_factor DOUBLE, availability DOUBLE, anomaly_flags ARRAY<STRING>"
)
FLAG_EVENTS = "ts TIMESTAMP, node_id STRING, flags STRING"
TELEMETRY_EXPORT = (
    "row_id BIGINT, timestamp STRING, node_id STRING, register STRING, value STRING, quality STRING"
)
RAW_INGEST = "snap_id BIGINT, ts TIMESTAMP, node_id STRING, register INT, value DOUBLE, quality INT"
FRAMES = "node_id STRING, ts TIMESTAMP, " + ", ".join(f"{s} DOUBLE" for s in FRAME_SIGNALS)
