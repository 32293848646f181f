"""The data behind the fleet report: per-node signal series, latest KPIs per node
and the flag histogram, written as tables.  Drawing is left to the consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import quality, snapshots
from fleetlens.session import job_dir
from fleetlens.sources import sinks
from fleetlens.sources.tables import Tables

REPORT_TABLES = ["node_timeseries", "latest_kpis", "flag_counts"]


def report_tables(clean: DataFrame, metrics_text: DataFrame, out: str, split_flags: bool = False) -> dict[str, DataFrame] | None:
    """Write the three report tables under ``out``; nothing when ``clean`` is empty."""
    if clean.isEmpty():
        return None
    counts = snapshots.single_flag_counts if split_flags else snapshots.flag_combination_counts
    tables = {
        "node_timeseries": quality.node_timeseries(clean),
        "latest_kpis": snapshots.latest_kpis(metrics_text),
        "flag_counts": counts(metrics_text),
    }
    for name, df in tables.items():
        sinks.overwrite(df, f"{out}/{name}")
    return tables


def fleet_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the report tables for the stored clean readings and metric snapshots.

    Returns one row per table written: its name, row count and folder.
    """
    t = Tables(spark, tables_dir)
    out = out or job_dir(spark, tables_dir, "report")
    written = report_tables(t.scrubbed_history(), t.metric_history(), out)
    if written is None:
        return spark.createDataFrame([], "table STRING, rows BIGINT, path STRING")
    parts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(f"{out}/{name}").alias("path")
        )
        for name in REPORT_TABLES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
