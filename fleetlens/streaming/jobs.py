"""Streaming jobs.

Each job has a library form that takes a streaming DataFrame and output folders
and returns the running ``StreamingQuery`` (checkpointed, with the production
trigger), and a ``run_*`` form that processes a folder of stored tables to the
end with ``availableNow`` and returns the final result table.  Where a ``run_*`` form takes
``out``, running it again with the same folder goes on where the last run stopped.

Exactly-once output comes from the file sink's commit log, or, for
``foreachBatch`` sinks, from writes that are idempotent per batch: each batch
replaces its own ``batch=<id>`` partition or recomputes whole partitions, so a
batch replayed after a restart leaves the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import catalog
from fleetlens.operators import anomaly, frames as fr, ingest, kpis, snapshots
from fleetlens.operators.cleaning import clean_rows
from fleetlens.plans.cycle import annotated_readings, metric_snapshots
from fleetlens.session import fresh_dir, job_dir
from fleetlens.sources import sinks
from fleetlens.sources.tables import nan_to_null, read_metric_text
from fleetlens.streaming.sources import ClosableStream, file_stream, table_stream


BATCH_COLUMN = "batch"
RAW_COLUMNS = ["snap_id", "ts", "node_id", "register", "value", "quality"]
EVENTS = "node_id STRING, ts TIMESTAMP, flags STRING"
NODE_BUCKETS = 64


def node_bucket(node_id: str = "node_id", buckets: int = NODE_BUCKETS):
    """Stable hash bucket of a node id, used to replace a node's rows as a partition."""
    return F.pmod(F.xxhash64(node_id), F.lit(buckets)).cast("int")


def _start(df: DataFrame, checkpoint: str, trigger: dict, mode: str = "append", fmt: str | None = None,
           path: str | None = None, partition_by: list[str] | None = None, batch_fn=None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format(fmt or "parquet").start(path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch=<id>`` partition of ``path``: a replayed batch rewrites the same rows."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def _staging_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}-staged/{batch_id % 2}"


def _is_staged(spark: SparkSession, table: str, batch_id: int) -> bool:
    """True once a batch has staged its rows for ``table``: from then on the table may be damaged."""
    path = _staging_path(table, batch_id)
    if not sinks.path_exists(spark, f"{path}/_SUCCESS"):
        return False
    return not spark.read.schema(f"{BATCH_COLUMN} BIGINT").parquet(path).where(F.col(BATCH_COLUMN) == batch_id).isEmpty()


def _staged(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The rows that a batch puts into ``table``, kept beside it until the next batch but one.

    Replacing partitions is not atomic.  A batch replayed after a crash takes its rows from
    here instead of working them out from a damaged table."""
    spark, path = rows.sparkSession, _staging_path(table, batch_id)
    if _is_staged(spark, table, batch_id):
        return spark.read.schema(rows.schema).parquet(path)
    rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- snapshots to raw readings

def ingest_snapshot_stream(snapshots_stream: DataFrame, sink: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Flatten arriving gateway snapshots into raw readings partitioned by UTC date and batch.

    A snapshot is stored once, however late it first arrives and however often it is resent:
    its id is looked up among the stored rows of the batch's dates.  A replayed batch ignores
    its own earlier rows and replaces them.
    """
    partitions = [sinks.DATE_COLUMN, BATCH_COLUMN]

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = sinks.with_date(batch.dropDuplicates(["snap_id"])).persist()
        first, last = arrived.agg(F.min(sinks.DATE_COLUMN), F.max(sinks.DATE_COLUMN)).first()
        new = arrived
        if sinks.path_exists(spark, sink):
            held = spark.read.schema(f"{catalog.RAW_INGEST}, {sinks.DATE_COLUMN} DATE, {BATCH_COLUMN} BIGINT").parquet(sink)
            held = held.where(F.col(sinks.DATE_COLUMN).between(F.lit(first), F.lit(last)) & (F.col(BATCH_COLUMN) < batch_id))
            new = arrived.join(held.select("snap_id").distinct(), "snap_id", "left_anti")
        (sinks.with_date(ingest.flatten_snapshots(new)).withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(sink))
        arrived.unpersist()

    return _start(snapshots_stream, checkpoint, trigger or {"processingTime": "5 seconds"}, batch_fn=store)


def run_ingest_snapshots(spark: SparkSession, tables_dir: str, out: str | None = None, **source) -> DataFrame:
    """Stream a folder's gateway snapshots into raw readings to the end; returns the sink."""
    out = out or fresh_dir(spark, tables_dir, "stream_ingest_snapshots")
    stream = table_stream(spark, tables_dir, "poll_snapshots", catalog.POLL_SNAPSHOTS, **source)
    _run_to_end(ingest_snapshot_stream(stream, f"{out}/raw", f"{out}/checkpoint", trigger={"availableNow": True}))
    return spark.read.schema(catalog.RAW_INGEST).parquet(f"{out}/raw").select(*RAW_COLUMNS)


# ---------------------------------------------------------------- latest register values

def latest_value_stream(updates_stream: DataFrame, table: str, checkpoint: str, buckets: int = NODE_BUCKETS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of the last write per (node_id, register) current.

    The grouped state holds the latest write of every register, so late writes and
    redelivered update_ids cannot displace it.  In update mode each batch carries only
    the registers that changed; the table is partitioned by node bucket and only the
    buckets holding a change are rewritten (their other rows are kept).
    """
    last = F.max(F.struct("ts", "update_id", "value"))
    latest = updates_stream.withColumn("value", nan_to_null("value")).groupBy("node_id", "register").agg(
        last["ts"].alias("ts"), last["value"].alias("value")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("node_bucket", node_bucket("node_id", buckets)).persist()
        touched = [r[0] for r in changed.select("node_bucket").distinct().collect()]
        if touched:
            rows = changed
            if sinks.path_exists(spark, table):
                held = spark.read.schema(LATEST_TABLE).parquet(table).where(F.col("node_bucket").isin(touched))
                rows = held.join(changed.select("node_id", "register"), ["node_id", "register"], "left_anti")
                rows = rows.unionByName(changed)
            _replace_buckets(_staged(rows, table, batch_id), table)
        changed.unpersist()

    return _start(latest, checkpoint, trigger or {"processingTime": "1 second"}, mode="update", batch_fn=publish)


LATEST_TABLE = "node_id STRING, register INT, ts TIMESTAMP, value DOUBLE, node_bucket INT"


def run_latest_values(spark: SparkSession, tables_dir: str, out: str | None = None, **source) -> DataFrame:
    """Stream a folder's register writes to the end; returns the latest-value table."""
    out = out or fresh_dir(spark, tables_dir, "stream_latest_values")
    stream = table_stream(spark, tables_dir, "register_updates", catalog.REGISTER_UPDATES, **source)
    _run_to_end(latest_value_stream(stream, f"{out}/latest", f"{out}/checkpoint", trigger={"availableNow": True}))
    return spark.read.schema(LATEST_TABLE).parquet(f"{out}/latest").drop("node_bucket")


# ---------------------------------------------------------------- single flag counts

def flag_count_stream(events_stream: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running count of each single flag (flags strings split on ';'), every event counted."""
    pieces = events_stream.select(F.explode(F.split("flags", ";")).alias("flag")).where(F.col("flag") != "")
    counts = pieces.groupBy("flag").agg(F.count(F.lit(1)).alias("events"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _start(counts, checkpoint, trigger or {"processingTime": "5 seconds"}, mode="complete", batch_fn=publish)


def run_flag_counts(spark: SparkSession, tables_dir: str, out: str | None = None, **source) -> DataFrame:
    """Stream a folder's anomaly events to the end; returns the flag counts."""
    out = out or fresh_dir(spark, tables_dir, "stream_flag_counts")
    stream = table_stream(spark, tables_dir, "flag_events", catalog.FLAG_EVENTS, **source)
    _run_to_end(flag_count_stream(stream, f"{out}/counts", f"{out}/checkpoint", {"availableNow": True}))
    return spark.read.schema("flag STRING, events BIGINT").parquet(f"{out}/counts")


# ---------------------------------------------------------------- frames

def frame_stream(readings: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each wide frame once the watermark passes its ts.  ``readings`` must
    already carry the watermark."""
    frames = fr.pivot_first_delivered(readings.withColumn("value", nan_to_null("value")))
    return _start(frames, checkpoint, trigger or {"processingTime": "30 seconds"}, path=sink)


def run_frames(spark: SparkSession, tables_dir: str, delay: str = "72 hours", **source) -> DataFrame:
    """Stream a folder's raw readings into frames, flushing at the end; returns the frames."""
    out = fresh_dir(spark, tables_dir, "stream_frames")
    data = table_stream(spark, tables_dir, "readings", catalog.READINGS, **source)
    src = ClosableStream(spark, data, catalog.READINGS, f"{out}/control")
    _run_to_end(frame_stream(src.with_watermark(delay), f"{out}/frames", f"{out}/checkpoint", {"availableNow": True}))
    src.close()
    _run_to_end(frame_stream(src.with_watermark(delay), f"{out}/frames", f"{out}/checkpoint", {"availableNow": True}))
    return spark.read.schema(catalog.FRAMES).parquet(f"{out}/frames")


# ---------------------------------------------------------------- hourly KPIs

def windowed_kpi_stream(clean: DataFrame, sink: str, checkpoint: str, window_minutes: int = catalog.WINDOW_MINUTES,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per node and window: frames and mean KPIs, appended once the watermark closes the
    window.  ``clean`` must already carry the watermark; frames are assembled first."""
    f = fr.with_kpis(fr.classify_by_id(fr.pivot_clean(clean)))
    return _start(kpis.windowed_kpis(f, window_minutes), checkpoint, trigger or {"processingTime": "30 seconds"}, path=sink)


def run_windowed_kpis(spark: SparkSession, tables_dir: str, delay: str = "2 hours", **source) -> DataFrame:
    """Stream a folder's clean readings into hourly KPIs, flushing at the end."""
    out = fresh_dir(spark, tables_dir, "stream_windowed_kpis")
    data = table_stream(spark, tables_dir, "scrubbed_history", catalog.CLEAN, **source)
    src = ClosableStream(spark, data, catalog.CLEAN, f"{out}/control")
    for close in (False, True):
        if close:
            src.close()
        _run_to_end(windowed_kpi_stream(src.with_watermark(delay), f"{out}/kpis", f"{out}/checkpoint",
                                        trigger={"availableNow": True}))
    return spark.read.parquet(f"{out}/kpis")


# ---------------------------------------------------------------- anomalies

def anomaly_stream(frames_stream: DataFrame, sink: str, tails: str, checkpoint: str, width: int = catalog.ROLLING_WINDOW,
                   trigger: dict | None = None) -> StreamingQuery:
    """Evaluate the rules on complete frames as they arrive; append flagged frames.

    No batch may hold frames older than those of an earlier batch, as is so for frames that a
    watermark lets go.  The last ``width - 1`` frames of every node are kept under ``tails``
    and go before the next batch, so rolling ratios do not depend on how input is cut into
    batches.  Two versions take turns: a replayed batch finds the one it started from.
    """
    columns = ["node_id", "ts", *catalog.FRAME_SIGNALS]
    newest_first = Window.partitionBy("node_id").orderBy(F.desc("ts"))

    def evaluate(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*columns, F.lit(True).alias("new"))
        before = f"{tails}/{(batch_id + 1) % 2}"
        if sinks.path_exists(spark, before):
            rows = rows.unionByName(spark.read.schema(catalog.FRAMES).parquet(before).select(*columns, F.lit(False).alias("new")))
        rows = rows.persist()
        f = anomaly.with_rolling(fr.with_kpis(fr.classify_by_id(rows)), width)
        _write_batch(anomaly.detect(f.where("new")), sink, batch_id)
        kept = rows.withColumn("back", F.row_number().over(newest_first)).where(F.col("back") < width)
        kept.select(*columns).write.mode("overwrite").parquet(f"{tails}/{batch_id % 2}")
        rows.unpersist()

    return _start(frames_stream, checkpoint, trigger or {"processingTime": "30 seconds"}, batch_fn=evaluate)


def run_anomalies(spark: SparkSession, tables_dir: str, delay: str = "24 hours", **source) -> DataFrame:
    """Stream a folder's clean readings into frames and evaluate the rules on them, flushing at the end."""
    out = fresh_dir(spark, tables_dir, "stream_anomalies")
    data = table_stream(spark, tables_dir, "scrubbed_history", catalog.CLEAN, **source)
    src = ClosableStream(spark, data, catalog.CLEAN, f"{out}/control")
    for close in (False, True):
        if close:
            src.close()
        frames = fr.pivot_clean(src.with_watermark(delay))
        _run_to_end(anomaly_stream(frames, f"{out}/events", f"{out}/tails", f"{out}/checkpoint", trigger={"availableNow": True}))
    return spark.read.schema(EVENTS).parquet(f"{out}/events").drop(BATCH_COLUMN)


# ---------------------------------------------------------------- export validation

def validate_export_stream(export_stream: DataFrame, valid_table: str, quarantine_table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Type arriving export rows; valid rows to raw readings, malformed ones to quarantine."""
    checked = ingest.validate_export(export_stream, keep_text=True)
    text_cols = [c for c in checked.columns if c.startswith("text_")]

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.where("valid").select("row_id", "ts", "node_id", "register", "value", "quality"),
                     valid_table, batch_id)
        _write_batch(batch.where(~F.col("valid")).select("row_id", *text_cols, "reason"), quarantine_table, batch_id)
        batch.unpersist()

    return _start(checked, checkpoint, trigger or {"processingTime": "30 seconds"}, batch_fn=route)


def run_validate_export(spark: SparkSession, tables_dir: str, out: str | None = None, **source) -> DataFrame:
    """Stream a folder's text export to the end; returns valid and quarantined rows."""
    out = out or fresh_dir(spark, tables_dir, "stream_validate_export")
    stream = table_stream(spark, tables_dir, "telemetry_export", catalog.TELEMETRY_EXPORT, **source)
    _run_to_end(validate_export_stream(stream, f"{out}/raw", f"{out}/quarantine", f"{out}/checkpoint",
                                       {"availableNow": True}))
    typed = "row_id BIGINT, ts TIMESTAMP, node_id STRING, register INT, value DOUBLE, quality INT"
    valid = spark.read.schema(typed).parquet(f"{out}/raw").select(
        "row_id", "ts", "node_id", "register", "value", "quality", F.lit(True).alias("valid"),
        F.lit(None).cast("string").alias("reason"))
    bad = spark.read.schema("row_id BIGINT, reason STRING").parquet(f"{out}/quarantine").select(
        "row_id", F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("string").alias("node_id"),
        F.lit(None).cast("int").alias("register"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("int").alias("quality"), F.lit(False).alias("valid"), "reason")
    return valid.unionByName(bad)


# ---------------------------------------------------------------- flag merge into stored snapshots

def merge_event_stream(events_stream: DataFrame, table: str, checkpoint: str, discarded_table: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Upsert arriving anomaly events into the stored snapshot table at ``table``.

    ``table`` is partitioned by UTC date.  Each batch rewrites only the dates its
    events touch: the touched partitions are merged, staged and written back with dynamic
    partition overwrite.  Merging is
    idempotent, so a replayed batch changes nothing.  Events matching no snapshot
    are counted per batch into ``discarded_table``, before the table is touched.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = sinks.with_date(batch).persist()
        stored = spark.read.schema(catalog.METRICS + ", date DATE").parquet(table)
        dates = events.select(sinks.DATE_COLUMN).distinct()
        # The range prunes the stored table's partitions, the join leaves the touched ones.
        first, last = events.agg(F.min(sinks.DATE_COLUMN), F.max(sinks.DATE_COLUMN)).first()
        touched = stored.where(F.col(sinks.DATE_COLUMN).between(F.lit(first), F.lit(last))).join(dates, sinks.DATE_COLUMN, "left_semi")
        touched = touched.drop(sinks.DATE_COLUMN)
        if not _is_staged(spark, table, batch_id):
            lost = snapshots.unmatched_events(touched, events.drop(sinks.DATE_COLUMN))
            _write_batch(lost.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("events")), discarded_table, batch_id)
        merged = snapshots.merge_events(touched, events.drop(sinks.DATE_COLUMN))
        sinks.write_by_date(_staged(merged, table, batch_id), table)
        events.unpersist()

    return _start(events_stream, checkpoint, trigger or {"processingTime": "30 seconds"}, batch_fn=merge)


def run_merge_flag_events(spark: SparkSession, tables_dir: str, **source) -> DataFrame:
    """Copy the stored snapshots, stream the events into them; returns the merged table."""
    out = fresh_dir(spark, tables_dir, "stream_merge_flag_events")
    table = f"{out}/metric_snapshots"
    stored = snapshots.load(read_metric_text(spark, f"{tables_dir.rstrip('/')}/metric_history.parquet"))
    sinks.write_by_date(stored, table)
    stream = table_stream(spark, tables_dir, "flag_events", catalog.FLAG_EVENTS, **source)
    _run_to_end(merge_event_stream(stream, table, f"{out}/checkpoint", f"{out}/discarded", {"availableNow": True}))
    return sinks.read_back(spark, table, catalog.METRICS)


# ---------------------------------------------------------------- analytics refresh

def analytics_refresh_stream(readings_stream: DataFrame, out: str, checkpoint: str, buckets: int = NODE_BUCKETS,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep clean readings and metric snapshots current as raw readings arrive.

    Raw rows are kept in ``out/raw`` partitioned by node bucket and batch.  Each batch
    recomputes exactly the nodes that received rows, from their whole history, so late rows
    are taken however late.  ``out/clean`` and ``out/metrics`` are partitioned by node bucket;
    the other nodes of a bucket keep their rows as they are.
    """
    raw_path, clean_path, metrics_path = f"{out}/raw", f"{out}/clean", f"{out}/metrics"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("node_bucket", node_bucket("node_id", buckets)).withColumn(BATCH_COLUMN, F.lit(batch_id))
        _replace_buckets(batch, raw_path, BATCH_COLUMN)
        arrived = spark.read.schema(f"node_id STRING, node_bucket INT, {BATCH_COLUMN} BIGINT").parquet(raw_path)
        nodes = arrived.where(F.col(BATCH_COLUMN) == batch_id).select("node_bucket", F.col("node_id").alias("changed")).distinct().persist()
        # At most ``buckets`` values: the partition filter below prunes the history scan.  Collecting them also
        # fills the cache, so that the joins below are planned by the true size of the list of nodes.
        touched = F.col("node_bucket").isin([r[0] for r in nodes.select("node_bucket").distinct().collect()])
        changed = nodes.select("changed")
        is_changed = F.col("node_id").eqNullSafe(F.col("changed"))

        def stored(path: str, schema: str, how: str) -> DataFrame:
            """Rows of the touched buckets whose node changed (``left_semi``) or did not (``left_anti``)."""
            return spark.read.schema(f"{schema}, node_bucket INT").parquet(path).where(touched).join(changed, is_changed, how)

        def publish(rows: DataFrame, path: str, schema: str) -> None:
            rows = rows.withColumn("node_bucket", node_bucket("node_id", buckets))
            if sinks.path_exists(spark, path):
                rows = rows.unionByName(stored(path, schema, "left_anti"))
            _replace_buckets(_staged(rows, path, batch_id), path)

        history = stored(raw_path, catalog.READINGS, "left_semi").drop("node_bucket")
        with annotated_readings(history.withColumn("value", nan_to_null("value")), history.count()) as annotated:
            publish(clean_rows(annotated), clean_path, catalog.CLEAN)
        # Metrics are built from the stored clean rows: the write above cuts the lineage.
        publish(metric_snapshots(stored(clean_path, catalog.CLEAN, "left_semi").drop("node_bucket")), metrics_path, catalog.METRICS)
        nodes.unpersist()

    return _start(readings_stream, checkpoint, trigger or {"processingTime": "30 seconds"}, batch_fn=refresh)


def _replace_buckets(df: DataFrame, path: str, *within: str) -> None:
    """Replace the node buckets that ``df`` covers, or their partitions by the columns ``within``.

    Rows are rebalanced by bucket first, so that a task has few files open and need not sort its rows."""
    writer = df.hint("rebalance", "node_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with sinks.partitions_side_by_side(df.sparkSession):
        writer.partitionBy("node_bucket", *within).parquet(path)


def run_analytics_refresh(spark: SparkSession, tables_dir: str, out: str | None = None, **source) -> DataFrame:
    """Stream a folder's raw readings through the refresh; returns the snapshot table."""
    out = out or fresh_dir(spark, tables_dir, "stream_analytics_refresh")
    stream = table_stream(spark, tables_dir, "readings", catalog.READINGS, **source)
    _run_to_end(analytics_refresh_stream(stream, out, f"{out}/checkpoint", trigger={"availableNow": True}))
    metrics = spark.read.schema(catalog.METRICS + ", node_bucket INT").parquet(f"{out}/metrics")
    return metrics.drop("node_bucket")


# ---------------------------------------------------------------- snapshots to analytics

def log_snapshots(snapshots_stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """First stage of the fleet system: arriving gateway snapshots into the raw table ``out/log``."""
    return ingest_snapshot_stream(snapshots_stream, f"{out}/log", f"{out}/progress/log", trigger)


def analyse_log(spark: SparkSession, out: str, trigger: dict | None = None, buckets: int = NODE_BUCKETS, **source) -> StreamingQuery:
    """Second stage: keeps ``out/clean`` and ``out/metrics`` current with the raw table ``out/log``.

    It has progress of its own, so either stage can stop at any point and go on later.  If the
    first stage repeats a batch, its files are replaced by others with the same rows; files gone
    by the time they are read are therefore passed over, and rows read twice count once."""
    logged = file_stream(spark, f"{out}/log", catalog.RAW_INGEST, options={"ignoreMissingFiles": "true"}, **source)
    readings = logged.select(F.col("snap_id").alias("seq"), "ts", "node_id", "register", "value", "quality")
    return analytics_refresh_stream(readings, out, f"{out}/progress/analytics", buckets, trigger)


def start_fleet_analytics(snapshots_stream: DataFrame, out: str) -> list[StreamingQuery]:
    """Run both stages until stopped: snapshots are logged every 5 seconds and analysed every 30.

    Started again with the same ``out``, they go on where they stopped."""
    return [log_snapshots(snapshots_stream, out), analyse_log(snapshots_stream.sparkSession, out)]


def run_fleet_analytics(spark: SparkSession, tables_dir: str, out: str | None = None, **source) -> DataFrame:
    """Log and analyse a folder's gateway snapshots to the end; returns the metric snapshots."""
    out = out or job_dir(spark, tables_dir, "stream_fleet_analytics")
    stream = table_stream(spark, tables_dir, "poll_snapshots", catalog.POLL_SNAPSHOTS, **source)
    _run_to_end(log_snapshots(stream, out, {"availableNow": True}))
    _run_to_end(analyse_log(spark, out, {"availableNow": True}))
    if not sinks.path_exists(spark, f"{out}/metrics"):
        return spark.createDataFrame([], catalog.METRICS)
    return spark.read.schema(catalog.METRICS + ", node_bucket INT").parquet(f"{out}/metrics").drop("node_bucket")
