"""Laws the jobs promise: reruns change nothing, input order does not matter, text
exports round-trip, and the report writes nothing for empty input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions.time import iso_text, parse_utc_text
from fleetlens.operators import snapshots
from fleetlens.plans import report, stored
from fleetlens.sources import sinks
from fleetlens.sources.tables import Tables
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.001")


def test_ingest_twice_adds_nothing(spark, tables_dir, scratch_dir):
    out = f"{scratch_dir}/raw"
    once = stored.ingest_snapshots(spark, tables_dir, out=out).count()
    twice = stored.ingest_snapshots(spark, tables_dir, out=out).count()
    assert once == twice > 0


def test_clean_text_round_trips(spark, tables_dir):
    clean = Tables(spark, tables_dir).scrubbed_history()
    back = clean.select("ts", parse_utc_text(iso_text("ts", "T", "+0000")).alias("back"))
    assert back.where(~F.col("back").eqNullSafe(F.col("ts"))).count() == 0
    spaced = clean.select("ts", parse_utc_text(iso_text("ts", " ", "+00:00")).alias("back"))
    assert spaced.where(~F.col("back").eqNullSafe(F.col("ts"))).count() == 0


def test_report_tables_skip_empty_clean_data(spark, tables_dir, scratch_dir):
    empty = spark.createDataFrame([], catalog.CLEAN)
    assert report.report_tables(empty, Tables(spark, tables_dir).metric_history(), f"{scratch_dir}/r") is None
    assert not os.path.exists(f"{scratch_dir}/r")


def test_merge_is_idempotent_and_order_free(spark, tables_dir, scratch_dir):
    t = Tables(spark, tables_dir)
    metrics = snapshots.load(t.metric_history())
    events = t.flag_events()
    once = snapshots.merge_events(metrics, events)
    twice = snapshots.merge_events(once, events.orderBy(F.rand(seed=1)))
    assert_same(twice.toPandas(), once.toPandas(), [])


def test_write_by_date_replaces_only_covered_dates(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("2026-03-01 01:00:00", 1.0), ("2026-03-02 01:00:00", 2.0)], "ts STRING, v DOUBLE"
    ).withColumn("ts", F.col("ts").cast("timestamp"))
    path = f"{scratch_dir}/t"
    sinks.write_by_date(rows, path)
    sinks.write_by_date(rows.where("v = 2").withColumn("v", F.lit(3.0)), path)
    got = sorted(r.v for r in spark.read.parquet(path).collect())
    assert got == [1.0, 3.0]
