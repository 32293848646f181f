"""Readers with declared schemas.

No schema is inferred: every table is read with its DDL from ``catalog`` so that
a scan prunes to the columns a plan needs and pushes filters into Parquet.
Readings keep NaN out of the engine: NaN becomes NULL on input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.session import table_path


def nan_to_null(col: Column | str) -> Column:
    """NULL where a double is NaN (Spark orders NaN above every number, so NaN > 0 is true)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def read_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet", **options) -> DataFrame:
    """Load one stored table with a declared schema; Parquet by default, CSV or JSON exports too."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw readings (seq, ts, node_id, register, value, quality) with NaN read as NULL."""
    df = read_table(spark, path, catalog.READINGS, fmt)
    return df.withColumn("value", nan_to_null("value"))


def read_clean(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Clean readings (ts, node_id, register, value, quality, scrubbed)."""
    return read_table(spark, path, catalog.CLEAN, fmt).withColumn("value", nan_to_null("value"))


def read_metric_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored metric snapshots with the flag list still as JSON text."""
    return read_table(spark, path, catalog.METRIC_TEXT, fmt)


def read_assets(spark: SparkSession, path: str) -> DataFrame:
    """The asset register."""
    return read_table(spark, path, catalog.ASSETS)


def read_register_updates(spark: SparkSession, path: str) -> DataFrame:
    """Register writes with NaN read as NULL (redelivered update_ids are still present)."""
    df = read_table(spark, path, catalog.REGISTER_UPDATES)
    return df.withColumn("value", nan_to_null("value"))


def read_poll_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Gateway snapshots of all register values."""
    return read_table(spark, path, catalog.POLL_SNAPSHOTS)


def read_flag_events(spark: SparkSession, path: str) -> DataFrame:
    """Anomaly events waiting to be merged."""
    return read_table(spark, path, catalog.FLAG_EVENTS)


def read_telemetry_export(spark: SparkSession, path: str) -> DataFrame:
    """A site logger's text export, every field as text."""
    return read_table(spark, path, catalog.TELEMETRY_EXPORT)


class Tables:
    """The stored tables of one folder (``<dir>/<name>.parquet``), read on demand."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def readings(self) -> DataFrame:
        return read_readings(self.spark, self.path("readings"))

    def scrubbed_history(self) -> DataFrame:
        return read_clean(self.spark, self.path("scrubbed_history"))

    def metric_history(self) -> DataFrame:
        return read_metric_text(self.spark, self.path("metric_history"))

    def assets(self) -> DataFrame:
        return read_assets(self.spark, self.path("assets"))

    def register_updates(self) -> DataFrame:
        return read_register_updates(self.spark, self.path("register_updates"))

    def poll_snapshots(self) -> DataFrame:
        return read_poll_snapshots(self.spark, self.path("poll_snapshots"))

    def flag_events(self) -> DataFrame:
        return read_flag_events(self.spark, self.path("flag_events"))

    def telemetry_export(self) -> DataFrame:
        return read_telemetry_export(self.spark, self.path("telemetry_export"))
