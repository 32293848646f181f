"""Jobs for maintenance crews, on small inputs with their results written out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import anomaly, incidents, kpis, thermal
from fleetlens.plans import maintenance
from tests.helpers import T0, at

HOUR = 3600


def flagged(spark, rows):
    """rows: (node_id, hour, flags, power, expected_power)."""
    return spark.createDataFrame(
        [(n, at(h * HOUR), f, p, e) for n, h, f, p, e in rows], "node_id STRING, ts TIMESTAMP, flags STRING, power DOUBLE, expected_power DOUBLE"
    )


def test_incidents_are_runs_of_one_rule(spark):
    rows = [
        ("wind_01", 0, "A", 10.0, 30.0),
        ("wind_01", 1, "A;B", 50.0, 30.0),
        ("wind_01", 5, "B", None, 30.0),
        ("wind_01", 6, "", 0.0, 99.0),
        ("wind_01", 7, "B", 0.0, 8.0),
        ("wind_01", 7.5, "B", 0.0, 100.0),
        ("solar_01", 1, "A", 1.0, 2.0),
    ]
    assets = spark.createDataFrame([("wind_01", "ridge")], "node_id STRING, site STRING")
    got = incidents.fault_incidents(flagged(spark, rows), assets, bucket_seconds=2 * HOUR)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("wind_01", "A", "ridge", at(0), at(1 * HOUR), at(5 * HOUR), 2, 20.0),
        ("wind_01", "B", "ridge", at(1 * HOUR), at(5 * HOUR), at(6 * HOUR), 2, 0.0),
        ("wind_01", "B", "ridge", at(7 * HOUR), at(7.5 * HOUR), None, 2, 4.0),
        ("solar_01", "A", None, at(1 * HOUR), at(1 * HOUR), None, 1, 0.0),
    ], key=str)


def test_time_is_divided_where_months_begin(spark):
    rows = [("n", dt.datetime(2026, 1, 31, 12), 5.0), ("n", dt.datetime(2026, 3, 1, 6), 0.0), ("n", dt.datetime(2026, 4, 1), 7.0), ("m", dt.datetime(2026, 1, 5), None)]
    got = kpis.availability_by_node_month(spark.createDataFrame(rows, "node_id STRING, ts TIMESTAMP, power DOUBLE"))
    month = dt.date
    assert sorted(map(tuple, got.collect())) == [
        ("m", month(2026, 1, 1), 1, 0.0, 0.0, None),
        ("n", month(2026, 1, 1), 1, 12.0, 12.0, 1.0),
        ("n", month(2026, 2, 1), 0, 672.0, 672.0, 1.0),
        ("n", month(2026, 3, 1), 1, 6.0, 744.0, 6 / 744),
        ("n", month(2026, 4, 1), 1, 0.0, 0.0, None),
    ]


def test_peers_are_the_other_nodes_of_site_kind_and_hour(spark):
    rows = [("a", 0, 0.2), ("a", 0.5, 0.4), ("b", 0, 0.6), ("c", 0, 0.9), ("a", 1, 0.5), ("b", 2, None), ("a", 2, 0.1), ("x", 0, 1.0)]
    frames = spark.createDataFrame([(n, at(h * HOUR), "wind", c) for n, h, c in rows], "node_id STRING, ts TIMESTAMP, kind STRING, capacity_factor DOUBLE")
    assets = spark.createDataFrame([("a", "s"), ("b", "s"), ("c", "s")], "node_id STRING, site STRING")
    got = {r.node_id: (r.hours, r.own_capacity_factor, r.peer_capacity_factor, r.gap) for r in kpis.site_peer_comparison(frames, assets).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"] == pytest.approx((1, 0.3, 0.75, -0.45))
    assert got["b"] == pytest.approx((1, 0.6, 0.6, 0.0))


@pytest.mark.parametrize("chunk_rows", [4, 100])
def test_alarms_of_other_settings(spark, chunk_rows):
    ratios = [1.0, 0.0, 0.0, 1.0, 1.0, None, 0.0, 1.0]
    frames = spark.createDataFrame([("n", at(i * 60), "wind", r) for i, r in enumerate(ratios)], "node_id STRING, ts TIMESTAMP, kind STRING, power_ratio DOUBLE")
    got = anomaly.alarm_setting_trials(frames, (1, 2), (0.5, 0.6), chunk_rows=chunk_rows).collect()
    # Means of two: 1, .5, 0, .5, 1, 1, 0, .5
    assert sorted(map(tuple, got)) == [
        ("wind", 1, 0.5, 8, 3, 1, 2), ("wind", 1, 0.6, 8, 3, 1, 2),
        ("wind", 2, 0.5, 8, 2, 1, 2), ("wind", 2, 0.6, 8, 5, 1, 2),
    ]


def test_faults_of_the_past_do_not_move_the_healthy_temperature(spark):
    loads = [(x / 40, (x * 7 % 11) / 10) for x in range(40)]
    rows = [("n", 20 + 10 * x + 5 * y + (30 if i % 5 == 0 else 0), x, y) for i, (x, y) in enumerate(loads)]
    history = spark.createDataFrame([*rows, ("still", 30.0, 0.0, 0.0), ("n", 99.0, None, 0.5)], "node_id STRING, measured DOUBLE, x DOUBLE, y DOUBLE")
    lines = {r.node_id: r for r in thermal.healthy_lines(history).collect()}
    assert (lines["n"].level, lines["n"].slope_x, lines["n"].slope_y) == pytest.approx((20, 10, 5), abs=0.3)
    assert lines["still"].level == pytest.approx(30)


def test_only_the_last_week_is_scored(spark, scratch_dir):
    rows = [("wind_01", T0 + dt.timedelta(hours=h), b, v) for h in range(24 * 10) for b, v in ((0, h % 12.0), (2, 0.0), (3, 20 + h % 12.0))]
    rows += [("solar_01", T0 + dt.timedelta(days=9), 11, 40.0)]
    clean = spark.createDataFrame(rows, "node_id STRING, ts TIMESTAMP, register INT, value DOUBLE")
    clean.select("ts", "node_id", "register", "value", F.lit(0).alias("quality"), F.lit(0).alias("scrubbed")).write.parquet(f"{scratch_dir}/scrubbed_history.parquet")
    got = maintenance.component_temperature_watch(spark, scratch_dir, out=f"{scratch_dir}/out").collect()
    wind = [r for r in got if r.kind == "wind"]
    assert len(wind) == 7 * 24 and all(abs(r.residual) < 0.01 for r in wind)
    assert [(r.measured, r.expected, r.residual) for r in got if r.kind == "solar"] == [(40.0, None, None)]
