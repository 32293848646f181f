"""Streaming file sources, and an explicit end-of-input signal for finite streams.

Event-time operators emit a group only once the watermark passes it, so the
newest groups of a finite stream would never be emitted.  ``ClosableStream``
unions the data with a control stream read from a folder of its own; closing it
writes two far-future marker rows in two micro-batches, which moves the watermark
past every group and flushes them.  Marker rows are filtered out right after the
watermark, so no operator downstream sees them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.session import table_path
from fleetlens.sources.sinks import is_folder, make_dirs

END_TS = dt.datetime(9000, 1, 1)
CONTROL_COLUMN = "_end_of_input"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of the files arriving in ``folder`` (optionally only names matching ``file_glob``).

    The folder is created when missing, so a job can start before its first file lands.
    """
    make_dirs(spark, folder)
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str | StructType, **source) -> DataFrame:
    """A stream of one stored table of a folder, which is a single file or a folder of files."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, schema, **source)
    return file_stream(spark, tables_dir, schema, f"{name}.parquet", **source)


class ClosableStream:
    """A data stream plus an end-of-input control stream kept in ``control_dir``."""

    def __init__(self, spark: SparkSession, data: DataFrame, schema: str | StructType, control_dir: str, ts: str = "ts"):
        self.spark = spark
        self.data = data
        self.schema = schema
        self.control_dir = control_dir
        self.ts = ts
        make_dirs(spark, control_dir)

    def with_watermark(self, delay: str) -> DataFrame:
        """The data stream with a watermark on ``ts``; the control rows move it but are dropped."""
        control = file_stream(self.spark, self.control_dir, self._control_schema(), max_files_per_trigger=1)
        data = self.data.withColumn(CONTROL_COLUMN, F.lit(None).cast("boolean"))
        unioned = data.unionByName(control, allowMissingColumns=True)
        watermarked = unioned.withWatermark(self.ts, delay)
        # The filter names the event-time column, so the optimizer cannot push it below
        # the watermark (a filter pushed into the scan would hide the markers from it).
        is_data = (F.col(self.ts) != F.lit(END_TS).cast("timestamp")) | F.col(CONTROL_COLUMN).isNull()
        return watermarked.where(is_data).drop(CONTROL_COLUMN)

    def _control_schema(self) -> StructType:
        base = self.spark.createDataFrame([], self.schema).schema
        return StructType(base.fields).add(CONTROL_COLUMN, "boolean")

    def close(self) -> None:
        """Signal the end of input: two marker files, read in two separate micro-batches."""
        marker = self.spark.createDataFrame([], self._control_schema()).unionByName(
            self.spark.range(1).select(
                F.lit(END_TS).cast("timestamp").alias(self.ts), F.lit(True).alias(CONTROL_COLUMN)
            ),
            allowMissingColumns=True,
        )
        for _ in range(2):
            marker.coalesce(1).write.mode("append").parquet(self.control_dir)
