"""One stored table of raw readings, fed by all sources, and the analytics over it.

Every row says which source it came from and its number there.  Where sources report the same
register at the same time, the one listed first in ``SOURCES`` counts, and within a source the
lowest number, so the order in which sources are loaded does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.operators import ingest
from fleetlens.plans.cycle import run_cycle
from fleetlens.plans.stored import append_new, quarantine
from fleetlens.session import job_dir
from fleetlens.sources import sinks
from fleetlens.sources.tables import Tables

SOURCES = ("readings", "snapshots", "export")
RAW = "source INT, number BIGINT, ts TIMESTAMP, node_id STRING, register INT, value DOUBLE, quality INT"


def add_raw(spark: SparkSession, rows: DataFrame, source: str, number: str, raw_path: str) -> None:
    """Append readings of one source to the raw table; rows that it already holds are not added again.

    ``number`` names the column that orders and identifies the source's rows."""
    place = SOURCES.index(source)
    given = rows.select(
        F.lit(place).alias("source"), F.col(number).alias("number"), "ts", "node_id", "register", "value", "quality"
    )
    append_new(spark, given, raw_path, given.columns, among=F.col("source") == place)


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table as readings, whose ``seq`` orders repeated readings by source and number."""
    raw = sinks.read_back(spark, raw_path, RAW)
    return raw.select(F.struct("source", "number").alias("seq"), "ts", "node_id", "register", "value", "quality")


def ingest_and_analyse(
    spark: SparkSession,
    tables_dir: str,
    rolling_window: int = catalog.ROLLING_WINDOW,
    power_ratio_threshold: float = catalog.POWER_RATIO_THRESHOLD,
    out: str | None = None,
) -> DataFrame:
    """Load readings, gateway snapshots and site-logger exports into one raw table and analyse all of it.

    Malformed export rows go to a quarantine table with their reason.  Clean readings and metric
    snapshots are stored too; the metric snapshots are returned."""
    t = Tables(spark, tables_dir)
    out = out or job_dir(spark, tables_dir, "telemetry")
    checked = ingest.validate_export(t.telemetry_export(), keep_text=True)
    add_raw(spark, t.readings(), "readings", "seq", f"{out}/raw")
    add_raw(spark, ingest.flatten_snapshots(t.poll_snapshots()), "snapshots", "snap_id", f"{out}/raw")
    add_raw(spark, ingest.valid_rows(checked), "export", "row_id", f"{out}/raw")
    quarantine(spark, checked, f"{out}/quarantine")
    return run_cycle(
        spark, read_raw(spark, f"{out}/raw"), f"{out}/clean", f"{out}/metrics",
        rolling_window=rolling_window, power_ratio_threshold=power_ratio_threshold,
    ).metrics
