"""Hand-worked KPI, rule, rolling-window, merge and register cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import anomaly, frames as fr, ingest, physics, registers, snapshots
from tests.helpers import at, frames, readings

KPI_CASES = [
    # kind, speed or irradiance, power, expected power, performance ratio, capacity factor, availability, power ratio
    ("wind", 8, 700, 709.3465, 0.9868, 0.35, 1, 0.9868),
    ("wind", 15, 2000, 2000, 1, 1, 1, 1),
    ("wind", 5, 400, 173.1803, 1.5, 0.2, 1, 2.3097),
    ("wind", 2, 0, 11.0835, 0, 0, 0, 0),
    ("wind", 0, 0, 0, 0, 0, 0, 1),
    ("wind", None, 500, None, 0, 0.25, 1, 1),
    ("wind", 8, None, 709.3465, None, None, 0, None),
    ("solar", 800, 1080, 1200, 0.9, 0.72, 1, 0.9),
    ("solar", 1200, 1500, 1800, 0.8333, 1, 1, 0.8333),
]


def close(a, b, tol=5e-5):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=tol))


def test_kpis_per_frame(spark):
    rows = []
    for i, (kind, x, p, *_rest) in enumerate(KPI_CASES):
        r = {"node_id": f"{kind}_01", "seconds": i}
        r.update({"wind_speed": x, "wind_power": p} if kind == "wind" else {"irradiance": x, "solar_power": p})
        rows.append(r)
    out = fr.with_kpis(fr.classify_by_id(frames(spark, rows))).orderBy("ts").collect()
    for r, (kind, _x, _p, e, pr, cf, av, ratio) in zip(out, KPI_CASES):
        assert r.kind == kind
        assert close(r.expected_power, e), (r, e)
        assert close(r.performance_ratio, pr) and close(r.capacity_factor, cf)
        assert close(r.availability, av) and close(r.power_ratio, ratio)


def test_unknown_prefix_is_solar(spark):
    f = fr.classify_by_id(frames(spark, [{"node_id": "hydro_01", "seconds": 0}])).first()
    assert (f.kind, f.rated_kw) == ("solar", 1500.0)


def test_asset_register_overrides_the_id_rule(spark):
    assets = spark.createDataFrame(
        [("wind_01", " SOLAR ", 900.0), ("wind_02", "met", None), ("x_03", "Wind", -1.0)],
        "node_id STRING, kind STRING, rated_kw DOUBLE",
    )
    nodes = spark.createDataFrame([("wind_01",), ("wind_02",), ("x_03",), ("solar_09",)], "node_id STRING")
    got = {r.node_id: (r.kind, r.rated_kw, r.registered) for r in fr.classify_nodes(nodes, assets).collect()}
    assert got == {
        "wind_01": ("solar", 900.0, True),
        "wind_02": ("wind", 2000.0, True),
        "x_03": ("wind", 2000.0, True),
        "solar_09": ("solar", 1500.0, False),
    }


def _flags(spark, rows):
    f = fr.with_kpis(fr.classify_by_id(frames(spark, rows)))
    return {r.node_id: r.flags for r in anomaly.with_flags(anomaly.with_rolling(f)).collect()}


@pytest.mark.parametrize(
    "row, fires",
    [
        ({"node_id": "wind_01", "wind_speed": 6.1, "rotor_rpm": 2.9, "wind_power": 1000}, "LOW_RPM_UNDER_LOAD"),
        ({"node_id": "wind_01", "wind_speed": 6.0, "rotor_rpm": 2.9, "wind_power": 1000}, ""),
        ({"node_id": "wind_01", "wind_speed": 6.1, "rotor_rpm": 3.0, "wind_power": 1000}, ""),
        ({"node_id": "wind_01", "nacelle_temp": 50.1}, "HIGH_NACELLE_TEMP"),
        ({"node_id": "wind_01", "nacelle_temp": 50.0}, ""),
        ({"node_id": "wind_01", "grid_voltage": 469.9}, "VOLTAGE_SWING"),
        ({"node_id": "wind_01", "grid_voltage": 490.1}, "VOLTAGE_SWING"),
        ({"node_id": "wind_01", "grid_voltage": 470.0}, ""),
        ({"node_id": "wind_01", "grid_voltage": 490.0}, ""),
        ({"node_id": "solar_01", "cell_temp": 65.1}, "HIGH_CELL_TEMP"),
        ({"node_id": "solar_01", "cell_temp": 65.0}, ""),
        ({"node_id": "solar_01", "irradiance": 199, "cell_temp": 50.1, "solar_power": 300}, "THERMAL_MISMATCH"),
        ({"node_id": "solar_01", "irradiance": 200, "cell_temp": 50.1, "solar_power": 300}, ""),
        ({"node_id": "solar_01", "irradiance": 101, "string_current": 0.09, "solar_power": 150}, "STRING_FAILURE"),
        ({"node_id": "solar_01", "irradiance": 100, "string_current": 0.09, "solar_power": 150}, ""),
        ({"node_id": "wind_01", "nacelle_temp": 55, "grid_voltage": 495}, "HIGH_NACELLE_TEMP;VOLTAGE_SWING"),
    ],
)
def test_rules(spark, row, fires):
    assert _flags(spark, [{**row, "seconds": 0}])[row["node_id"]] == fires


def _ratio_frames(spark, ratios):
    # Solar frames whose power over expected power (1.5 * irradiance) is the given ratio.
    return [{"node_id": "solar_01", "seconds": i, "irradiance": 1000, "solar_power": 1500 * r} for i, r in enumerate(ratios)]


@pytest.mark.parametrize("zeros, fires", [(9, True), (8, False)])
def test_low_power_ratio_over_twenty_frames(spark, zeros, fires):
    f = fr.with_kpis(fr.classify_by_id(frames(spark, _ratio_frames(spark, [1.0] * 20 + [0.0] * zeros))))
    last = anomaly.with_flags(anomaly.with_rolling(f)).orderBy(F.col("ts").desc()).first()
    assert ("LOW_POWER_RATIO" in last.flags) == fires


def test_rolling_chunks_match_a_single_window(spark):
    ratios = [((i * 37) % 11) / 10 for i in range(130)]
    f = fr.with_kpis(fr.classify_by_id(frames(spark, _ratio_frames(spark, ratios))))
    small = anomaly.with_rolling(f, chunk_rows=20, bucket_seconds=7).orderBy("ts").collect()
    for i, r in enumerate(small):
        window = ratios[max(0, i - 19): i + 1]
        assert math.isclose(r.rolling_ratio, sum(window) / len(window), rel_tol=1e-12)


@pytest.mark.parametrize("rpm, expected", [([10, 12, 14], [None, None, 1.0]), ([10, 10, 10], [None, None, 0.0])])
def test_rolling_rpm_zscore(spark, rpm, expected):
    rows = [{"node_id": "wind_01", "seconds": i, "rotor_rpm": v} for i, v in enumerate(rpm)]
    f = fr.with_kpis(fr.classify_by_id(frames(spark, rows)))
    got = [r.rpm_z for r in anomaly.with_rolling(f).orderBy("ts").collect()]
    assert [None if g is None else round(g, 12) for g in got] == expected


def test_first_non_null_delivery_wins_in_raw_frames(spark):
    df = readings(spark, [(1, 0, "wind_01", 0, None), (2, 0, "wind_01", 0, 7), (3, 0, "wind_01", 0, 9), (4, 0, "wind_01", 99, 1)])
    f = fr.pivot_first_delivered(df).first()
    assert f.wind_speed == 7 and f.rotor_rpm is None


def _metrics(spark, rows):
    return spark.createDataFrame(
        [(at(s), n, 60, None, None, None, f) for s, n, f in rows],
        "ts TIMESTAMP, node_id STRING, window_minutes INT, performance_ratio DOUBLE, capacity_factor DOUBLE, "
        "availability DOUBLE, anomaly_flags ARRAY<STRING>",
    )


def test_merge_flag_events(spark):
    metrics = _metrics(spark, [(0, "a", []), (1, "a", None), (2, "a", ["A"]), (3, "a", ["X"])])
    events = spark.createDataFrame(
        [(at(0), "a", "A;B"), (at(0), "a", "A;B"), (at(1), "a", "A;B"), (at(2), "a", "A;B"), (at(9), "a", "Z")],
        "ts TIMESTAMP, node_id STRING, flags STRING",
    )
    merged = snapshots.merge_events(metrics, events)
    got = [r.anomaly_flags for r in merged.orderBy("ts").collect()]
    assert got == [["A;B"], ["A;B"], ["A", "A;B"], ["X"]]
    again = [r.anomaly_flags for r in snapshots.merge_events(merged, events).orderBy("ts").collect()]
    assert again == got
    lost = snapshots.unmatched_events(metrics, events).collect()
    assert [(r.flags, r.copies) for r in lost] == [("Z", 1)]


def test_latest_kpis_mix_times(spark):
    df = spark.createDataFrame(
        [(at(0), "n", 0.4, 1.0), (at(60), "n", None, 0.0)], "ts TIMESTAMP, node_id STRING, capacity_factor DOUBLE, availability DOUBLE"
    ).withColumn("performance_ratio", F.lit(None).cast("double"))
    r = snapshots.latest_kpis(df).first()
    assert (r.capacity_factor, r.availability, r.performance_ratio) == (0.4, 0.0, None)


def test_flag_counts(spark):
    text = spark.createDataFrame(
        [(at(0), "n", '["A;B"]'), (at(1), "n", '["A"]'), (at(1), "n", '["A"]'), (at(2), "n", "[]"), (at(3), "n", "")],
        "ts TIMESTAMP, node_id STRING, anomaly_flags STRING",
    )
    combos = {r.flag: r.occurrences for r in snapshots.flag_combination_counts(text).collect()}
    singles = {r.flag: r.occurrences for r in snapshots.single_flag_counts(text).collect()}
    assert combos == {"A;B": 1, "A": 1} and singles == {"A": 2, "B": 1}


def test_sample_and_hold(spark):
    pts = spark.createDataFrame(
        [("n", 1, at(1), 1.0), ("n", 1, at(3), 2.0), ("n", 1, at(7), 3.0)], "node_id STRING, register INT, ts TIMESTAMP, value DOUBLE"
    )
    out = registers.sample_and_hold(pts, 5, end=at(15)).orderBy("ts").collect()
    assert [(r.ts, r.value) for r in out] == [(at(5), 2.0), (at(10), 3.0), (at(15), 3.0)]


def test_sample_and_hold_across_days(spark):
    # A value held for three days is expanded per day and still yields every tick.
    pts = spark.createDataFrame([("n", 1, at(0), 1.0)], "node_id STRING, register INT, ts TIMESTAMP, value DOUBLE")
    out = registers.sample_and_hold(pts, 3600, end=at(3 * 86400))
    assert out.count() == 3 * 24 + 1


def test_holding_registers(spark):
    latest = spark.createDataFrame([("n", 100, 8.57), ("n", 1, -1.59), ("n", 2, 7000.0), ("n", 3, None)],
                                   "node_id STRING, register INT, value DOUBLE")
    got = {r.register: (r.address, r.word, r.in_range) for r in registers.holding_registers(latest).collect()}
    assert got == {100: (101, 85, True), 1: (2, -15, False), 2: (3, 70000, False), 3: (4, None, False)}


def test_model_curves(spark):
    rows = [{"node_id": "wind_01", "seconds": i, "wind_speed": v} for i, v in enumerate([2.9, 7.5, 12, 25.1])]
    wind = physics.wind_model_residuals(frames(spark, rows)).orderBy("ts").collect()
    assert [r.model_rpm for r in wind] == [0.0, 9.0, 18.0, 0.0]
    solar = physics.solar_model_residuals(frames(spark, [{"node_id": "solar_01", "seconds": 0, "irradiance": 1000}])).first()
    assert [round(x, 9) for x in (solar.model_cell_temp, solar.model_power, solar.model_voltage, solar.model_current)] == [55, 1320, 528, 2500]


def test_flatten_snapshots(spark):
    snaps = spark.createDataFrame(
        [(1, at(0), "gw", [("wind_01", [(0, 1.0), (1, float("nan"))]), ("solar_01", [])]),
         (1, at(0), "gw", [("wind_01", [(0, 1.0), (1, float("nan"))]), ("solar_01", [])]),
         (2, at(0), "gw", [])],
        "snap_id BIGINT, ts TIMESTAMP, gateway STRING, nodes ARRAY<STRUCT<node_id: STRING, registers: ARRAY<STRUCT<register: INT, value: DOUBLE>>>>",
    )
    out = ingest.flatten_snapshots(snaps).orderBy("register").collect()
    assert [(r.snap_id, r.node_id, r.register, r.value, r.quality) for r in out] == [(1, "wind_01", 0, 1.0, 0), (1, "wind_01", 1, None, 0)]


def test_validate_export_reasons(spark):
    # Made-up export rows, one per failure kind.
    rows = [
        (1, "2026-03-01T00:00:00.5+00:00", " wind_01 ", "2", "1.5e2", ""),
        (2, "2026-02-30T00:00:00+0000", "wind_01", "2", "1", "0"),
        (3, "2026-03-01 00:00:00+0000", "   ", "2", "1", "0"),
        (4, "2026-03-01 00:00:00+0000", "wind_01", "2.0", "1", "0"),
        (5, "2026-03-01 00:00:00+0000", "wind_01", "2", "1,5", "0"),
        (6, "2026-03-01 00:00:00+0000", "wind_01", "2", "nan", "0"),
        (7, "2026-03-01 00:00:00+0000", "wind_01", "2", "1", "x"),
        (8, "2026-03-01 00:00:00+0000", "wind_01", "99999999999", "1", None),
    ]
    df = spark.createDataFrame(rows, "row_id BIGINT, timestamp STRING, node_id STRING, register STRING, value STRING, quality STRING")
    got = {r.row_id: (r.valid, r.reason) for r in ingest.validate_export(df).collect()}
    assert got == {1: (True, None), 2: (False, "timestamp"), 3: (False, "node_id"), 4: (False, "register"),
                   5: (False, "value"), 6: (False, "value"), 7: (False, "quality"), 8: (False, "register")}
    first = ingest.validate_export(df).where("row_id = 1").first()
    assert (first.node_id, first.value, first.quality, first.ts) == ("wind_01", 150.0, 0, dt.datetime(2026, 3, 1, 0, 0, 0, 500000))


def test_flatten_snapshot_maps(spark):
    snaps = spark.createDataFrame(
        [(at(0), {"wind_01": {0: 1.5, 1: float("nan")}, "solar_01": {}})],
        "ts TIMESTAMP, nodes MAP<STRING, MAP<INT, DOUBLE>>",
    )
    out = sorted((r.node_id, r.register, r.value) for r in ingest.flatten_snapshot_maps(snaps).collect())
    assert out == [("wind_01", 0, 1.5), ("wind_01", 1, None)]


def test_latest_values_as_of(spark):
    upd = spark.createDataFrame(
        [(1, at(0), "n", 1, 1.0), (2, at(10), "n", 1, 2.0), (3, at(10), "n", 1, 3.0), (3, at(10), "n", 1, 3.0)],
        "update_id BIGINT, ts TIMESTAMP, node_id STRING, register INT, value DOUBLE",
    )
    now = registers.latest_values(upd).first()
    assert (now.value, now.updates) == (3.0, 3)
    assert registers.latest_values(upd, as_of=at(5)).first().value == 1.0
