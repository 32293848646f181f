"""Jobs over the stored metric snapshots, anomaly events, register writes,
gateway snapshots and text exports."""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions.flags import flags_json, parse_flag_list
from fleetlens.functions.time import iso_text, utc_date
from fleetlens.operators import ingest, registers, snapshots
from fleetlens.operators.cleaning import first_deliveries
from fleetlens.session import job_dir
from fleetlens.sources import sinks
from fleetlens.sources.tables import Tables

log = logging.getLogger(__name__)


def load_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshots with the flag text parsed into lists."""
    return snapshots.load(Tables(spark, tables_dir).metric_history())


def flagged_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshots carrying at least one flag."""
    return snapshots.flagged(load_metric_history(spark, tables_dir))


def sample_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five distinct flagged snapshots in time order."""
    return snapshots.sample_anomalies(Tables(spark, tables_dir).metric_history())


def flag_combination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each stored flag entry."""
    return snapshots.flag_combination_counts(Tables(spark, tables_dir).metric_history())


def single_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each single flag."""
    return snapshots.single_flag_counts(Tables(spark, tables_dir).metric_history())


def anomaly_counts_by_node_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and UTC day: snapshots, flagged snapshots and their share."""
    return snapshots.anomaly_counts_by_node_day(Tables(spark, tables_dir).metric_history())


def latest_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's latest known value of each KPI."""
    return snapshots.latest_kpis(Tables(spark, tables_dir).metric_history())


def merge_flag_events(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge anomaly events into the stored snapshots and store the merged table.

    The merged table is written to its own folder (never over the table being read);
    events matching no snapshot are counted and logged.
    """
    t = Tables(spark, tables_dir)
    metrics, events = snapshots.load(t.metric_history()), t.flag_events()
    out = out or job_dir(spark, tables_dir, "metric_snapshots_merged")
    merged = snapshots.merge_events(metrics, events)
    sinks.replace_by_date(merged, out)
    lost = snapshots.unmatched_events(metrics, events).agg(F.sum("copies")).first()[0] or 0
    log.info("merge_flag_events: %d events matched no snapshot", lost)
    return sinks.read_back(spark, out, catalog.METRICS)


def unmatched_flag_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly events that match no stored snapshot."""
    t = Tables(spark, tables_dir)
    return snapshots.unmatched_events(t.metric_history(), t.flag_events())


def metric_text(metrics_text: DataFrame) -> DataFrame:
    """Snapshots in stored text form: time with a space and +00:00, flags as JSON text."""
    return metrics_text.select(
        iso_text("ts", " ", "+00:00").alias("ts_text"),
        "node_id", "window_minutes", "performance_ratio", "capacity_factor", "availability",
        flags_json(parse_flag_list("anomaly_flags")).alias("anomaly_flags"),
    )


def export_metric_text(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write metric snapshots as CSV text in the stored form; returns the rows written."""
    text = metric_text(Tables(spark, tables_dir).metric_history())
    out = out or job_dir(spark, tables_dir, "metric_text")
    sinks.overwrite(text, out, "csv", header="true", escape='"')
    return text


def export_clean_text(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write clean readings as CSV text with ISO microsecond time and +0000; returns the rows."""
    clean = Tables(spark, tables_dir).scrubbed_history()
    text = clean.select(
        iso_text("ts", "T", "+0000").alias("ts_text"), "node_id", "register", "value", "quality", "scrubbed"
    )
    out = out or job_dir(spark, tables_dir, "clean_text")
    sinks.overwrite(text, out, "csv", header="true", escape='"')
    return text


def latest_register_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last write of every register."""
    return registers.latest_values(Tables(spark, tables_dir).register_updates())


def asset_register_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue register of every active asset, 0.0 where never written."""
    t = Tables(spark, tables_dir)
    return registers.asset_register_reads(t.assets(), registers.latest_values(t.register_updates()))


def holding_register_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Encode every register's latest value as a holding-register word and store the table."""
    encoded = registers.holding_registers(registers.latest_values(Tables(spark, tables_dir).register_updates()))
    out = out or job_dir(spark, tables_dir, "holding_registers")
    sinks.overwrite(encoded, out)
    return spark.read.parquet(out)


def _update_points(updates: DataFrame) -> DataFrame:
    """One point per (node_id, register, ts): the greatest update_id's value."""
    last = F.max(F.struct("update_id", "value"))
    return updates.groupBy("node_id", "register", "ts").agg(last["value"].alias("value"))


def sample_and_hold(spark: SparkSession, tables_dir: str, interval_seconds: int = 5) -> DataFrame:
    """Register writes sampled on a 5-second clock, holding each series' latest value."""
    points = _update_points(Tables(spark, tables_dir).register_updates())
    held = registers.sample_and_hold(points, interval_seconds)
    return held.withColumn("quality", F.lit(0))


def hourly_held_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings resampled to whole hours, holding the latest first-delivered reading."""
    points = first_deliveries(Tables(spark, tables_dir).readings()).select("node_id", "register", "ts", "value")
    return registers.sample_and_hold(points, 3600).select("node_id", "register", "ts", "value")


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], among: Column | None = None) -> DataFrame:
    """Append the rows whose ``keys`` (NULL equals NULL) are not yet in the table at ``path``.

    Rows with a ``ts`` are partitioned by date, and only their own dates are searched.  A table that
    was written without any rows has no files to tell its columns; they are those of ``rows``.
    ``among`` tells which stored rows can be alike at all, so that others are not searched.  Where there
    are none, as in the first load of a source, ``rows`` are worked out only once, to be written."""
    dated = "ts" in rows.columns
    if sinks.path_exists(spark, path):
        columns = sinks.with_date(rows) if dated else rows
        seen = spark.read.schema(columns.schema).parquet(path)
        if among is not None:
            seen = seen.where(among)
        if not seen.isEmpty():
            if dated:
                first, last = rows.agg(F.min(utc_date("ts")), F.max(utc_date("ts"))).first()
                seen = seen.where(F.col(sinks.DATE_COLUMN).between(F.lit(first), F.lit(last)))
            seen = seen.select(*(F.col(k).alias(f"seen_{k}") for k in keys)).distinct()
            same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"seen_{k}")) for k in keys))
            rows = rows.join(seen, same, "left_anti")
    if dated:
        sinks.append_by_date(rows, path)
    else:
        rows.write.mode("append").parquet(path)
    return rows


def ingest_snapshots(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flatten gateway snapshots into raw readings and append those not stored yet."""
    flat = ingest.flatten_snapshots(Tables(spark, tables_dir).poll_snapshots())
    out = out or job_dir(spark, tables_dir, "raw_from_snapshots")
    append_new(spark, flat, out, ["snap_id"])
    return sinks.read_back(spark, out, catalog.RAW_INGEST)


def quarantine(spark: SparkSession, checked: DataFrame, path: str) -> None:
    """Append malformed export rows, with their text and reason, to the table at ``path``, each once."""
    bad = ingest.malformed_rows(checked)
    append_new(spark, bad, path, bad.columns)


def validate_telemetry_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Type a site logger's text export; valid rows are appended to raw readings, and malformed
    rows, with their text and reason, to a quarantine table.

    Every export numbers its rows anew, so a row is known by its number and content: validating
    an export again adds nothing."""
    checked = ingest.validate_export(Tables(spark, tables_dir).telemetry_export(), keep_text=True)
    out = out or job_dir(spark, tables_dir, "export_validation")
    valid = ingest.valid_rows(checked)
    append_new(spark, valid, f"{out}/raw", valid.columns)
    quarantine(spark, checked, f"{out}/quarantine")
    return checked.select("row_id", "ts", "node_id", "register", "value", "quality", "valid", "reason")
