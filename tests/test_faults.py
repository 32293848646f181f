"""Inputs that once gave wrong results, each with its expected values written out."""

from __future__ import annotations

import csv
import glob

from pyspark.sql import functions as F

from fleetlens.functions.flags import parse_flag_list
from fleetlens.functions.time import parse_utc_text
from fleetlens.operators import registers
from fleetlens.plans import fleet, stored
from fleetlens.session import job_dir
from tests.helpers import readings, series

EXPORT = "row_id BIGINT, timestamp STRING, node_id STRING, register STRING, value STRING, quality STRING"


def test_every_export_is_appended_once(spark, scratch_dir):
    def export(day, bad):
        rows = [(i, f"2026-03-{day}T00:00:{i:02d}+00:00", "wind_01", "0", "1.5", None) for i in range(50)]
        folder = f"{scratch_dir}/{day}"
        spark.createDataFrame([*rows, (50, bad, "wind_01", "0", "1.5", "0")], EXPORT).write.parquet(f"{folder}/telemetry_export.parquet")
        stored.validate_telemetry_export(spark, folder, out=f"{scratch_dir}/out")
        stored.validate_telemetry_export(spark, folder, out=f"{scratch_dir}/out")

    export("01", "yesterday")
    export("02", None)
    assert spark.read.parquet(f"{scratch_dir}/out/raw").count() == 100
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 2


def test_stored_events_follow_their_input(spark, scratch_dir):
    def history(folder, days):
        rows = series(spark, [60.0] * days, register=3, step=86400.0).selectExpr("ts", "node_id", "register", "value", "quality", "0 scrubbed")
        rows.write.parquet(f"{scratch_dir}/{folder}/scrubbed_history.parquet")
        return fleet.anomaly_events(spark, f"{scratch_dir}/{folder}", out=f"{scratch_dir}/events").count()

    assert history("long", 5) == 5
    assert history("short", 2) == 2


def test_text_fields(spark):
    long = "A" * 100_000
    rows = [(f'["{long}"]', "2026-03-01T00:00:00+00:00\n"), ('["a", "b\\"c"]', "2026-03-01T00:00:00+00:00"), ("[1]", "x")]
    df = spark.createDataFrame(rows, "flags STRING, time STRING")
    got = df.select(parse_flag_list("flags").alias("f"), parse_utc_text("time").isNotNull().alias("t")).collect()
    assert [(r.f, r.t) for r in got] == [([long], False), (["a", 'b"c'], True), (None, False)]


def test_csv_readers_can_read_exported_flags(spark, scratch_dir):
    row = spark.sql("""SELECT timestamp'2026-02-01 00:00:00' ts, 'wind_01' node_id, 60 window_minutes, 1D performance_ratio,
        1D capacity_factor, 1D availability, '["A", "B;C"]' anomaly_flags""")
    row.write.parquet(f"{scratch_dir}/in/metric_history.parquet")
    stored.export_metric_text(spark, f"{scratch_dir}/in", out=f"{scratch_dir}/out").count()
    with open(glob.glob(f"{scratch_dir}/out/part-*")[0], newline="") as file:
        assert [r["anomaly_flags"] for r in csv.DictReader(file)] == ['["A", "B;C"]']


def test_nodes_beyond_the_register_range_have_no_registers(spark):
    assets = spark.createDataFrame([("wind_30000000", "active"), ("wind_02", "active")], "node_id STRING, status STRING")
    latest = spark.createDataFrame([("wind_02", 100, 4.0)], "node_id STRING, register INT, value DOUBLE")
    got = registers.asset_register_reads(assets, latest).groupBy("node_id").agg(F.count("*"), F.sum("value")).collect()
    assert [tuple(r) for r in got] == [("wind_02", 5, 4.0)]


def test_output_folders_of_remote_tables_do_not_depend_on_the_current_folder(spark, monkeypatch):
    before = job_dir(spark, "s3a://bucket/tables", "x")
    monkeypatch.chdir("/")
    assert job_dir(spark, "s3a://bucket/tables/", "x") == before


def test_merged_snapshots_follow_their_input(spark, scratch_dir):
    def merged(folder, days):
        rows = spark.range(days).selectExpr(
            "timestamp'2026-02-01 00:00:00' + make_dt_interval(id) AS ts", "'wind_01' node_id", "60 window_minutes",
            "1D performance_ratio", "1D capacity_factor", "1D availability", "'[]' anomaly_flags",
        )
        rows.write.parquet(f"{scratch_dir}/{folder}/metric_history.parquet")
        rows.selectExpr("ts", "node_id", "'A' flags").write.parquet(f"{scratch_dir}/{folder}/flag_events.parquet")
        return stored.merge_flag_events(spark, f"{scratch_dir}/{folder}", out=f"{scratch_dir}/merged").count()

    assert merged("long", 3) == 3
    assert merged("short", 1) == 1


def test_tables_without_rows_can_be_added_to(spark, scratch_dir):
    nodes = "array(named_struct('node_id', 'wind_01', 'registers', array(named_struct('register', 0, 'value', 1D))))"
    snapshot = spark.sql(f"SELECT 1L snap_id, timestamp'2026-03-01 00:00:00' ts, 'g' gateway, {nodes} nodes")
    snapshot.selectExpr("snap_id", "ts", "gateway", "slice(nodes, 1, 0) nodes").write.parquet(f"{scratch_dir}/empty/poll_snapshots.parquet")
    snapshot.write.parquet(f"{scratch_dir}/full/poll_snapshots.parquet")
    counts = [stored.ingest_snapshots(spark, f"{scratch_dir}/{f}", out=f"{scratch_dir}/raw").count() for f in ("empty", "full", "full")]
    assert counts == [0, 1, 1]
