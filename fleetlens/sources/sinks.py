"""Writers for the stored tables.

Derived tables are partitioned by UTC date.  Rewrites replace only the dates
they cover (dynamic partition overwrite), so a rerun over the same input leaves
a table unchanged and a run over new days leaves older days alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.time import utc_date
from fleetlens.session import checkpoint_dir

DATE_COLUMN = "date"
OPEN_DATES = 32


def with_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the UTC-date partition column."""
    return df.withColumn(DATE_COLUMN, utc_date(ts))


@contextmanager
def partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Lets a task write a file for each of its partitions at once, where it would first sort its rows by partition.

    Rebalanced tasks hold few partitions but up to millions of rows, so the sort took most of their memory.
    Spark sorts the rest of a task's rows once ``OPEN_DATES`` files are open."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(OPEN_DATES, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_by_date(df: DataFrame, path: str, ts: str = "ts", fmt: str = "parquet") -> None:
    """Replace the date partitions that ``df`` covers and keep every other date.

    Rows are rebalanced by date first, so each task writes few dates and adaptive
    execution splits a large date into several evenly sized files.
    """
    writer = with_date(df, ts).hint("rebalance", DATE_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with partitions_side_by_side(df.sparkSession):
        writer.partitionBy(DATE_COLUMN).format(fmt).save(path)


def replace_by_date(df: DataFrame, path: str, ts: str = "ts") -> None:
    """Replace the whole date-partitioned table, so that no date keeps rows of an earlier run."""
    writer = with_date(df, ts).hint("rebalance", DATE_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "static")
    with partitions_side_by_side(df.sparkSession):
        writer.partitionBy(DATE_COLUMN).parquet(path)


def append_by_date(df: DataFrame, path: str, ts: str = "ts") -> None:
    """Append rows to a date-partitioned table (callers make appends idempotent)."""
    writer = with_date(df, ts).hint("rebalance", DATE_COLUMN).write.mode("append")
    with partitions_side_by_side(df.sparkSession):
        writer.partitionBy(DATE_COLUMN).parquet(path)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Replace a whole table or text export."""
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def read_back(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by this module, without its partition column."""
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.drop(DATE_COLUMN) if DATE_COLUMN in df.columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


@contextmanager
def kept_while_used(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored once in a new folder beside the session's checkpoints, for work that reads it
    several times.  The folder is deleted at the end, so nothing that outlives it may read it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/kept-{uuid.uuid4().hex}"
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
