"""Ordered-series operations that stay parallel when one series is huge.

A series (one node, or one node's register) is ordered by time.  Running
windows over a whole series would send it to a single task, and one fast-polled
node can hold a large share of a fleet's rows.  Instead every row carries a
time bucket (a UTC day by default) and all windows are partitioned by
(series, bucket), whose size is bounded by the polling rate.  What a bucket
needs from earlier or later buckets (row offsets, the nearest value before or
after it) comes from a small per-bucket summary: one row per (series, bucket),
ordered by a window over the summary and joined back on (series, bucket), which
is the partitioning the rows already have, so only the summary moves.

Fixed-width row windows (the last N frames) use positional chunks: rows are
numbered across the series, cut into chunks of ``chunk_rows`` consecutive rows,
and the last N-1 rows of each chunk are copied into the next one as context.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions.time import bucket_number

DAY_SECONDS = 86_400
DEFAULT_CHUNK_ROWS = 100_000
BUCKET = "bucket"


def with_bucket(df: DataFrame, ts: str = "ts", seconds: int = DAY_SECONDS, name: str = BUCKET) -> DataFrame:
    """Add the epoch-aligned time bucket used to split series."""
    return df.withColumn(name, bucket_number(ts, seconds))


def bucket_window(keys: Sequence[str], *order: Column | str, bucket: str = BUCKET) -> WindowSpec:
    """A window over one (series, bucket), ordered by ``order``."""
    return Window.partitionBy(*keys, bucket).orderBy(*order)


def first_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, bucket: str = BUCKET) -> DataFrame:
    """Keep the first row (lowest ``tiebreak``) of each (series, ts); ``df`` must carry ``bucket``."""
    w = bucket_window(keys, ts, tiebreak, bucket=bucket)
    prev_ts = F.lag(ts).over(w)
    return df.withColumn("_prev_ts", prev_ts).where(
        F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col(ts))
    ).drop("_prev_ts")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: str = BUCKET,
    pos: str = "pos",
    length: str | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its series by ``order``.

    ``length`` optionally names a column with the series' row count.
    """
    keys = list(keys)
    numbered = df.withColumn("_rn", F.row_number().over(bucket_window(keys, *order, bucket=bucket)))
    sizes = numbered.groupBy(*keys, bucket).agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    cols = [
        *keys,
        bucket,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_off"),
    ]
    if length:
        cols.append(F.sum("_n").over(Window.partitionBy(*keys)).cast("long").alias(length))
    offsets = sizes.select(*cols)
    return (
        numbered.join(offsets, [*keys, bucket])
        .withColumn(pos, F.col("_off") + F.col("_rn"))
        .drop("_rn", "_off")
    )


def _to_series_pos(item: str) -> Column:
    """An item (pos within its bucket, value) with pos moved by the bucket's row offset ``_off``."""
    return F.when(
        F.col(item).isNotNull(),
        F.struct((F.col("_off") + F.col(f"{item}.pos")).alias("pos"), F.col(f"{item}.value").alias("value")),
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: str = BUCKET,
    pos: str = "pos",
    prev: str = "prev",
    nxt: str = "next",
    length: str = "series_rows",
    numbered: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Position each row in its series and find its nearest non-null ``value`` on both sides.

    Adds ``pos`` (1-based, by ``order``), ``length`` (rows in the series), and ``prev`` /
    ``nxt``: structs (pos, value) of the last non-null value at or before the row and
    the first at or after it, NULL when there is none.  Rows stay partitioned by
    (series, bucket); one summary row per bucket carries row offsets and the values
    next to each bucket, and is joined back on (series, bucket).  Both neighbours come from one
    ordering, so a task sorts and holds its rows once.  ``numbered`` names a column
    that already numbers the rows of each bucket; the summary is then a plain aggregate.
    ``parts`` optionally sets into how many partitions the (series, bucket) groups go.
    """
    keys = list(keys)
    asc = bucket_window(keys, *order, bucket=bucket)
    df = df.withColumn("_rn", F.col(numbered) if numbered else F.row_number().over(asc))
    valid = F.when(F.col(value).isNotNull(), F.col("_rn"))
    summary = df.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(valid).alias("_last_pos"), F.max_by(value, valid).alias("_last_value"),
        F.min(valid).alias("_first_pos"), F.min_by(value, valid).alias("_first_value"),
    )
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))

    def in_series(name: str) -> Column:
        """The bucket's first or last valid item, with its position in the whole series."""
        at = F.col(f"_{name}_pos")
        return F.when(at.isNotNull(), F.struct((F.col("_off") + at).alias("pos"), F.col(f"_{name}_value").alias("value")))

    carry = summary.select(
        *keys, bucket, "_off",
        F.sum("_n").over(Window.partitionBy(*keys)).cast("long").alias(length),
        F.last(in_series("last"), ignorenulls=True).over(before).alias("_prev_out"),
        F.last(in_series("first"), ignorenulls=True).over(after).alias("_next_out"),
    )
    item = F.when(F.col(value).isNotNull(), F.struct(F.col("_rn").alias("pos"), F.col(value).alias("value")))
    rows = df.repartition(parts, *keys, bucket) if parts else df
    rows = rows.withColumn("_item", item).withColumn(
        "_prev_in", F.last("_item", ignorenulls=True).over(asc.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_next_in", F.coalesce("_item", F.expr("lead(_item) IGNORE NULLS").over(asc)))
    out = rows.join(carry, [*keys, bucket])
    return (
        out.withColumn(pos, F.col("_off") + F.col("_rn"))
        .withColumn(prev, F.coalesce(_to_series_pos("_prev_in"), F.col("_prev_out")))
        .withColumn(nxt, F.coalesce(_to_series_pos("_next_in"), F.col("_next_out")))
        .drop("_rn", "_item", "_prev_in", "_next_in", "_off", "_prev_out", "_next_out")
    )


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    aggregates: dict[str, Callable[[WindowSpec], Column]],
    pos: str = "pos",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Aggregates over each row and the ``width - 1`` rows before it in its series.

    Rows need a global ``pos`` (see ``number_rows``).  Each aggregate is built from
    the window spec it is given.  Work is split into chunks of ``chunk_rows``
    positions; the last ``width - 1`` rows of a chunk are copied into the next.
    """
    if chunk_rows < width:
        raise ValueError("chunk_rows must be at least the window width")
    keys = list(keys)
    p0 = F.col(pos) - 1
    own = (p0 / F.lit(chunk_rows)).cast("long")
    context = F.pmod(p0, F.lit(chunk_rows)) >= F.lit(chunk_rows - (width - 1))
    chunked = df.withColumn("_own_chunk", own).withColumn(
        "_chunk", F.explode(F.when(context, F.array(own, own + 1)).otherwise(F.array(own)))
    )
    w = Window.partitionBy(*keys, "_chunk").orderBy(pos).rowsBetween(-(width - 1), 0)
    out = chunked.select("*", *[build(w).alias(name) for name, build in aggregates.items()])
    return out.where(F.col("_chunk") == F.col("_own_chunk")).drop("_chunk", "_own_chunk")


def following(
    df: DataFrame, keys: Sequence[str], ts: str, out: str, carry: Sequence[str] = (), bucket: str = BUCKET
) -> DataFrame:
    """Add ``out``: the next row's ``ts`` in the series (NULL for the series' last row).

    Each column in ``carry`` also gets the next row's value as ``<out>_<column>``.
    """
    keys = list(keys)
    nxt_row = F.struct(F.col(ts).alias("ts"), *[F.col(c).alias(c) for c in carry])
    df = df.withColumn("_lead", F.lead(nxt_row).over(bucket_window(keys, ts, bucket=bucket)))
    summary = df.groupBy(*keys, bucket).agg(F.min(nxt_row).alias("_first"))
    later = Window.partitionBy(*keys).orderBy(bucket)
    nxt = summary.select(*keys, bucket, F.lead("_first").over(later).alias("_next_bucket"))
    out_df = df.join(nxt, [*keys, bucket]).withColumn("_next", F.coalesce("_lead", "_next_bucket"))
    out_df = out_df.withColumn(out, F.col("_next.ts"))
    for c in carry:
        out_df = out_df.withColumn(f"{out}_{c}", F.col(f"_next.{c}"))
    return out_df.drop("_lead", "_next_bucket", "_next")


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, bucket: str = BUCKET
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the series' rows strictly before each row."""
    keys = list(keys)
    before = bucket_window(keys, order, bucket=bucket).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in", F.max(value).over(before))
    summary = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, bucket, F.max("_bmax").over(earlier).alias("_out"))
    return (
        df.join(carry, [*keys, bucket])
        .withColumn(out, F.greatest("_in", "_out"))
        .drop("_in", "_out")
    )
