"""One raw table from all sources: which reading counts, and loading again."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.plans import intake
from tests.helpers import at, readings

SNAPSHOT = "snap_id BIGINT, ts TIMESTAMP, node_id STRING, register INT, value DOUBLE, quality INT"


def tables(spark, folder, export_time):
    readings(spark, [(1, 0, "wind_01", 2, 100.0)]).write.parquet(f"{folder}/readings.parquet")
    spark.createDataFrame([(1, at(60), "g", [("wind_01", [(2, 200.0)])]), (2, at(60), "g", [])], catalog.POLL_SNAPSHOTS).write.parquet(f"{folder}/poll_snapshots.parquet")
    spark.createDataFrame([(1, export_time, "wind_01", "2", "300.0", None)], catalog.TELEMETRY_EXPORT).write.parquet(f"{folder}/telemetry_export.parquet")


def test_loading_twice_changes_nothing(spark, scratch_dir):
    tables(spark, scratch_dir, "2026-03-01T00:02:00+00:00")
    out = f"{scratch_dir}/out"
    first = intake.ingest_and_analyse(spark, scratch_dir, out=out).orderBy("ts").collect()
    assert [r.capacity_factor for r in first] == [0.05, 0.1, 0.15]
    assert intake.ingest_and_analyse(spark, scratch_dir, out=out).orderBy("ts").collect() == first
    assert intake.read_raw(spark, f"{out}/raw").count() == 3


def test_settings_and_quarantine(spark, scratch_dir):
    tables(spark, scratch_dir, "yesterday")
    got = intake.ingest_and_analyse(spark, scratch_dir, power_ratio_threshold=2.0, out=f"{scratch_dir}/out")
    assert got.where(F.element_at("anomaly_flags", 1) == "LOW_POWER_RATIO").count() == 2
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert [(r.row_id, r.text_timestamp, r.reason) for r in bad] == [(1, "yesterday", "timestamp")]


def test_only_rows_of_the_same_source_are_searched(spark, scratch_dir, monkeypatch):
    """Rows of one source cannot repeat those of another, so loading it reads none of theirs."""
    asked = []
    monkeypatch.setattr(intake, "append_new", lambda *args, **more: asked.append(str(more["among"])))
    rows = spark.sql("SELECT 1L snap_id, timestamp'2026-02-01 00:00:00' ts, 'wind_01' node_id, 0 register, 5D value, 0 quality")
    intake.add_raw(spark, rows, "snapshots", "snap_id", f"{scratch_dir}/raw")
    assert len(asked) == 1 and "source" in asked[0] and "1" in asked[0]


def test_the_first_load_of_a_source_works_out_its_rows_once(spark, scratch_dir):
    worked_out = spark.sparkContext.accumulator(0)
    count = F.udf(lambda _: worked_out.add(1) or True, "boolean")
    raw = f"{scratch_dir}/raw"
    intake.add_raw(spark, readings(spark, [(1, 0, "wind_01", 2, 1.0)]), "readings", "seq", raw)
    rows = spark.createDataFrame([(1, at(0), "wind_01", 2, 5.0, 0), (2, at(60), None, 2, None, None), (2, at(60), None, 2, None, None)], SNAPSHOT)
    intake.add_raw(spark, rows.where(count("node_id")), "snapshots", "snap_id", raw)
    assert worked_out.value == 3
    assert intake.read_raw(spark, raw).count() == 4
    intake.add_raw(spark, rows, "snapshots", "snap_id", raw)
    assert intake.read_raw(spark, raw).count() == 4
