"""Streaming jobs equal their batch counterparts across several micro-batches and a
restart from the checkpoint.

Each test cuts a stored table into files, feeds the first part, stops, feeds the
rest, and starts again from the same checkpoint.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators import frames as fr, ingest, registers, snapshots
from fleetlens.plans import fleet
from fleetlens.sources import sinks
from fleetlens.sources.tables import Tables
from fleetlens.streaming import jobs
from fleetlens.streaming.sources import ClosableStream, file_stream
from tests.compare import assert_same
from tests.conftest import data_root
from tests.helpers import readings

AVAILABLE_NOW = {"availableNow": True}


def catalog_columns(ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in ddl.split(",") if not part.strip().startswith(("STRUCT", "ARRAY"))]


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.001")


def split(df, folder, order_col, parts=3):
    """Write ``df`` as ``parts`` files into ``folder`` in ``order_col`` order; returns a writer per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))

    def write(i):
        ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(folder)

    return [lambda i=i: write(i) for i in range(parts)]


def run_twice(parts, start):
    """Feed the first parts, run to the end, feed the last, run again from the checkpoint."""
    for p in parts[:-1]:
        p()
    start().awaitTermination()
    parts[-1]()
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_snapshots_stream(spark, tables_dir, scratch_dir):
    snaps = Tables(spark, tables_dir).poll_snapshots()
    src = f"{scratch_dir}/in"
    run_twice(
        split(snaps, src, "snap_id"),
        lambda: jobs.ingest_snapshot_stream(file_stream(spark, src, catalog.POLL_SNAPSHOTS, max_files_per_trigger=1),
                                            f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger=AVAILABLE_NOW),
    )
    got = spark.read.schema(catalog.RAW_INGEST).parquet(f"{scratch_dir}/out").select(*jobs.RAW_COLUMNS).toPandas()
    assert_same(got, ingest.flatten_snapshots(snaps).toPandas(), ["snap_id", "node_id", "register"])


def test_late_snapshots_are_kept_and_resent_ones_are_not(spark, scratch_dir):
    rows = [(1, 60, 5.0), (2, 30, 7.0), (1, 60, 5.0), (3, 0, 9.0)]

    def start():
        return jobs.ingest_snapshot_stream(file_stream(spark, f"{scratch_dir}/in", catalog.POLL_SNAPSHOTS),
                                           f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger=AVAILABLE_NOW)

    for snap_id, minute, value in rows:
        one = spark.createDataFrame([(snap_id, minute, value)], "snap_id BIGINT, minute INT, value DOUBLE")
        one.selectExpr(
            "snap_id", "timestamp'2026-03-30 12:00:00' + make_interval(0, 0, 0, 0, 0, minute, 0) AS ts", "'g' AS gateway",
            "array(named_struct('node_id', 'wind_02', 'registers', array(named_struct('register', 100, 'value', value)))) AS nodes",
        ).write.mode("append").parquet(f"{scratch_dir}/in")
        start().awaitTermination()
    got = spark.read.schema(catalog.RAW_INGEST).parquet(f"{scratch_dir}/out")
    assert sorted((r.snap_id, r.value) for r in got.collect()) == [(1, 5.0), (2, 7.0), (3, 9.0)]


def test_staged_rows_outlive_a_damaged_table(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    good = spark.createDataFrame([(1, "a")], "id INT, v STRING")
    assert jobs._staged(good, table, 7).collect() == good.collect()
    assert jobs._staged(good.limit(0), table, 7).collect() == good.collect()
    assert jobs._staged(good.limit(0), table, 9).count() == 0


def test_latest_values_stream(spark, tables_dir, scratch_dir):
    updates = Tables(spark, tables_dir).register_updates()
    src = f"{scratch_dir}/in"
    run_twice(
        split(updates, src, "update_id"),
        lambda: jobs.latest_value_stream(file_stream(spark, src, catalog.REGISTER_UPDATES, max_files_per_trigger=1),
                                         f"{scratch_dir}/latest", f"{scratch_dir}/ck", trigger=AVAILABLE_NOW),
    )
    want = registers.latest_values(updates).drop("updates")
    got = spark.read.schema(jobs.LATEST_TABLE).parquet(f"{scratch_dir}/latest").drop("node_bucket")
    assert_same(got.toPandas(), want.toPandas(), ["node_id", "register"])


def test_frames_stream_flushes_at_end_of_input(spark, tables_dir, scratch_dir):
    readings = Tables(spark, tables_dir).readings()
    src = f"{scratch_dir}/in"
    data = file_stream(spark, src, catalog.READINGS, max_files_per_trigger=1)
    closable = ClosableStream(spark, data, catalog.READINGS, f"{scratch_dir}/control")

    def start():
        return jobs.frame_stream(closable.with_watermark("72 hours"), f"{scratch_dir}/frames", f"{scratch_dir}/ck", AVAILABLE_NOW)

    run_twice(split(readings, src, "seq"), start)
    closable.close()
    start().awaitTermination()
    got = spark.read.schema(catalog.FRAMES).parquet(f"{scratch_dir}/frames").toPandas()
    assert_same(got, fr.pivot_first_delivered(readings).toPandas(), ["node_id", "ts"])


def test_anomaly_stream_keeps_ratios_across_batches(spark, tables_dir, scratch_dir):
    clean = Tables(spark, tables_dir).scrubbed_history()
    frames = fr.pivot_clean(clean)
    src = f"{scratch_dir}/in"
    run_twice(
        split(frames, src, "ts", parts=4),
        lambda: jobs.anomaly_stream(file_stream(spark, src, catalog.FRAMES, max_files_per_trigger=1),
                                    f"{scratch_dir}/events", f"{scratch_dir}/tails", f"{scratch_dir}/ck", trigger=AVAILABLE_NOW),
    )
    got = spark.read.schema("node_id STRING, ts TIMESTAMP, flags STRING").parquet(f"{scratch_dir}/events").drop(jobs.BATCH_COLUMN)
    want = fleet.anomaly_events(spark, tables_dir, out=f"{scratch_dir}/batch_events")
    assert_same(got.toPandas(), want.toPandas(), ["node_id", "ts"])


def test_merge_stream_is_replay_safe(spark, tables_dir, scratch_dir):
    t = Tables(spark, tables_dir)
    table = f"{scratch_dir}/metrics"
    sinks.write_by_date(snapshots.load(t.metric_history()), table)
    src = f"{scratch_dir}/in"
    run_twice(
        split(t.flag_events(), src, "ts"),
        lambda: jobs.merge_event_stream(file_stream(spark, src, catalog.FLAG_EVENTS, max_files_per_trigger=1),
                                        table, f"{scratch_dir}/ck", f"{scratch_dir}/lost", AVAILABLE_NOW),
    )
    got = sinks.read_back(spark, table, catalog.METRICS).toPandas()
    want = snapshots.merge_events(snapshots.load(t.metric_history()), t.flag_events()).toPandas()
    for df in (got, want):
        df["anomaly_flags"] = [None if v is None else sorted(v) for v in df["anomaly_flags"]]
    assert_same(got, want, list(got.columns))


def test_windowed_kpi_stream_flushes_every_hour(spark, tables_dir, scratch_dir):
    clean = Tables(spark, tables_dir).scrubbed_history()
    src = f"{scratch_dir}/in"
    data = file_stream(spark, src, catalog.CLEAN, max_files_per_trigger=1)
    closable = ClosableStream(spark, data, catalog.CLEAN, f"{scratch_dir}/control")

    def start():
        return jobs.windowed_kpi_stream(closable.with_watermark("2 hours"), f"{scratch_dir}/kpis", f"{scratch_dir}/ck",
                                        trigger=AVAILABLE_NOW)

    run_twice(split(clean, src, "ts"), start)
    closable.close()
    start().awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/kpis").toPandas()
    assert_same(got, fleet.windowed_kpis(spark, tables_dir).toPandas(), ["node_id", "window_start"])


def test_validate_export_stream_routes_every_row_once(spark, tables_dir, scratch_dir):
    export = Tables(spark, tables_dir).telemetry_export()
    src = f"{scratch_dir}/in"
    run_twice(
        split(export, src, "row_id"),
        lambda: jobs.validate_export_stream(file_stream(spark, src, catalog.TELEMETRY_EXPORT, max_files_per_trigger=1),
                                            f"{scratch_dir}/raw", f"{scratch_dir}/quarantine", f"{scratch_dir}/ck",
                                            trigger=AVAILABLE_NOW),
    )
    valid = spark.read.parquet(f"{scratch_dir}/raw").select("row_id")
    bad = spark.read.parquet(f"{scratch_dir}/quarantine").select("row_id", "reason")
    assert valid.count() + bad.count() == export.count()
    assert valid.union(bad.select("row_id")).distinct().count() == export.count()
    want = ingest.validate_export(export)
    assert_same(bad.toPandas(), want.where("NOT valid").select("row_id", "reason").toPandas(), ["row_id"])


def test_nodes_without_new_rows_are_not_recomputed(spark, scratch_dir):
    def refresh(rows):
        readings(spark, rows).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = file_stream(spark, f"{scratch_dir}/in", catalog.READINGS)
        jobs.analytics_refresh_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck", buckets=1, trigger=AVAILABLE_NOW).awaitTermination()
        return {(r.node_id, r.value) for r in spark.read.parquet(f"{scratch_dir}/out/clean").collect()}

    assert refresh([(1, 0, "wind_01", 0, 5.0), (2, 0, "wind_02", 0, 6.0)]) == {("wind_01", 5.0), ("wind_02", 6.0)}
    # A mark on the stored row of the node that gets no new readings: it stays if the row is left alone.
    marked = spark.read.parquet(f"{scratch_dir}/out/clean").withColumn("value", F.when(F.col("node_id") == "wind_02", 99.0).otherwise(F.col("value")))
    marked.write.partitionBy("node_bucket").parquet(f"{scratch_dir}/marked")
    spark.read.parquet(f"{scratch_dir}/marked").write.mode("overwrite").partitionBy("node_bucket").parquet(f"{scratch_dir}/out/clean")
    assert refresh([(3, 60, "wind_01", 0, 7.0)]) == {("wind_01", 5.0), ("wind_01", 7.0), ("wind_02", 99.0)}


def test_refresh_neither_sorts_rows_into_buckets_nor_shuffles_history_to_find_changed_nodes(spark, scratch_dir, monkeypatch):
    setting, small = "spark.sql.maxConcurrentOutputFileWriters", "spark.sql.autoBroadcastJoinThreshold"
    write, analyse, before = DataFrameWriter.parquet, jobs.annotated_readings, spark.conf.get(small)
    open_files, plans = {}, []

    def noted_write(self, path, *args, **kwargs):
        open_files[path.removeprefix(f"{scratch_dir}/out/")] = int(self._df.sparkSession.conf.get(setting))
        return write(self, path, *args, **kwargs)

    def noted_history(history, *args, **kwargs):
        plans.append(history._jdf.queryExecution().executedPlan().toString())
        return analyse(history, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted_write)
    monkeypatch.setattr(jobs, "annotated_readings", noted_history)
    rows = readings(spark, [(i, i, "wind_01", 0, i) for i in range(5000)] + [(5000, 0, None, 0, 1.0)])
    rows.write.parquet(f"{scratch_dir}/in")
    spark.conf.set(small, "20k")
    try:
        stream = file_stream(spark, f"{scratch_dir}/in", catalog.READINGS)
        jobs.analytics_refresh_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger=AVAILABLE_NOW).awaitTermination()
    finally:
        spark.conf.set(small, before)
    assert [open_files[table] for table in ("raw", "clean", "metrics")] == [sinks.OPEN_DATES] * 3
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    # Readings without a node are stored but belong to no series.
    assert spark.read.parquet(f"{scratch_dir}/out/raw").count() == 5001
    assert spark.read.parquet(f"{scratch_dir}/out/clean").groupBy("node_id").count().collect() == [("wind_01", 5000)]


def test_lost_events_are_counted_before_the_table_is_touched(spark, scratch_dir):
    row = spark.sql("SELECT timestamp'2026-02-01 00:00:00' ts, 'wind_01' node_id, 60 window_minutes, 1D performance_ratio, 1D capacity_factor, 1D availability, array('A') anomaly_flags")
    sinks.write_by_date(row, f"{scratch_dir}/metrics")
    events = row.selectExpr("ts", "node_id", "'B' flags").union(row.selectExpr("ts", "'unknown' node_id", "'B' flags"))
    events.coalesce(1).write.parquet(f"{scratch_dir}/in")

    def merge():
        stream = file_stream(spark, f"{scratch_dir}/in", catalog.FLAG_EVENTS)
        jobs.merge_event_stream(stream, f"{scratch_dir}/metrics", f"{scratch_dir}/ck", f"{scratch_dir}/lost", AVAILABLE_NOW).awaitTermination()
        return spark.read.parquet(f"{scratch_dir}/lost").agg(F.sum("events")).first()[0]

    assert merge() == 1
    # As after a crash while publishing: the batch is not committed, and its partition is gone.
    os.remove(f"{scratch_dir}/ck/commits/0")
    if os.path.exists(f"{scratch_dir}/ck/commits/.0.crc"):
        os.remove(f"{scratch_dir}/ck/commits/.0.crc")
    sinks.replace_by_date(row.limit(0), f"{scratch_dir}/metrics")
    assert merge() == 1
    assert [r.anomaly_flags for r in sinks.read_back(spark, f"{scratch_dir}/metrics", catalog.METRICS).collect()] == [["A", "B"]]


FROM_FOLDERS = [
    "analytics_refresh",
    "flag_counts",
    "ingest_snapshots",
    "latest_values",
    "validate_export",
    "frames",
    "merge_flag_events",
    "fleet_analytics",
]


@pytest.mark.parametrize("job", FROM_FOLDERS)
def test_tables_stored_as_folders_are_streamed_whole(spark, tables_dir, scratch_dir, job):
    for name in os.listdir(tables_dir):
        if name.startswith(("readings", "register_", "flag_", "poll_", "telemetry_", "scrubbed_", "metric_")):
            spark.read.parquet(f"{tables_dir}/{name}").repartition(3).write.parquet(f"{scratch_dir}/{name}")
    run = getattr(jobs, f"run_{job}")
    want, got = run(spark, tables_dir), run(spark, scratch_dir)
    assert want.count() > 0
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
