"""Register values: latest writes, asset register reads, holding-register
encoding, and resampling of register series onto a regular clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions.registers import is_wind_id, node_number
from fleetlens.functions.time import MICROS_PER_SECOND, bucket_number, ceil_ts, floor_ts
from fleetlens.operators import series

SERIES_KEYS = ["node_id", "register"]

# Holding registers: 1-based protocol addresses 1-500, unsigned 16-bit words,
# values published in tenths.
HOLDING_ADDRESS_RANGE = (1, 500)
HOLDING_WORD_RANGE = (0, 65535)
HOLDING_SCALE = 10


def latest_values(updates: DataFrame, as_of=None) -> DataFrame:
    """Last write per (node_id, register): greatest ts, then greatest update_id.

    ``updates`` counts distinct update_ids, so redelivered messages count once.
    ``as_of`` (a timestamp) restricts to writes made at or before it.
    """
    if as_of is not None:
        updates = updates.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    last = F.max(F.struct("ts", "update_id", "value"))
    return updates.groupBy(*SERIES_KEYS).agg(
        last["ts"].alias("ts"), last["value"].alias("value"), F.count_distinct("update_id").alias("updates")
    )


def asset_register_reads(assets: DataFrame, latest: DataFrame) -> DataFrame:
    """Every catalogue register of every active numbered asset, 0.0 where never written.

    A node whose number puts its registers beyond the INT range has none."""
    nodes = assets.where(F.col("status") == "active").select("node_id", node_number("node_id").alias("_num"))
    highest = (2**31 - 1 - max(catalog.SOLAR_BASES)) // catalog.REGISTER_STRIDE
    nodes = nodes.where(F.col("_num") <= highest)
    bases = F.when(is_wind_id("node_id"), F.array(*[F.lit(b) for b in catalog.WIND_BASES])).otherwise(
        F.array(*[F.lit(b) for b in catalog.SOLAR_BASES])
    )
    regs = nodes.select("node_id", "_num", F.explode(bases).alias("_base")).select(
        "node_id",
        (F.col("_base") + F.lit(catalog.REGISTER_STRIDE) * (F.col("_num") - 1)).cast("int").alias("register"),
    )
    held = latest.select(*SERIES_KEYS, "value", F.lit(True).alias("written"))
    j = regs.join(held, SERIES_KEYS, "left")
    written = F.coalesce(F.col("written"), F.lit(False))
    return j.select(
        *SERIES_KEYS, F.when(written, F.col("value")).otherwise(F.lit(0.0)).alias("value"), written.alias("written")
    )


def holding_registers(latest: DataFrame) -> DataFrame:
    """Encode each latest value as a holding-register word at its protocol address.

    address = register + 1; word = value x 10 truncated toward zero; ``in_range`` when
    both fit the protocol (address 1-500, word 0-65535).
    """
    word = (F.col("value") * F.lit(float(HOLDING_SCALE))).try_cast("long")
    address = F.col("register") + 1
    in_range = (
        address.between(*HOLDING_ADDRESS_RANGE) & word.between(*HOLDING_WORD_RANGE)
    )
    return latest.select(
        *SERIES_KEYS, address.cast("int").alias("address"), word.alias("word"),
        F.coalesce(in_range, F.lit(False)).alias("in_range"),
    )


def sample_and_hold(
    points: DataFrame,
    interval_seconds: int,
    end: dt.datetime | None = None,
    bucket_seconds: int = series.DAY_SECONDS,
) -> DataFrame:
    """Resample each series onto the epoch-aligned clock of ``interval_seconds``.

    ``points`` has one row per (node_id, register, ts).  Each tick from the first
    at or after a series' first point through ``end`` (default: the last tick not
    after the latest point of all series) holds the value of the latest point at
    or before it, however old.  Ticks are generated per (series, day), so a value
    held for a long time is expanded by many tasks.
    """
    if end is None:
        latest = points.agg(F.max("ts")).first()[0]
        if latest is None:
            return points.select("ts", *SERIES_KEYS, "value").limit(0)
        end = latest
    end_tick = floor_ts(F.lit(end).cast("timestamp"), interval_seconds)
    p = series.with_bucket(points, "ts", bucket_seconds)
    p = series.following(p, SERIES_KEYS, "ts", "_next_ts")
    first_tick = ceil_ts("ts", interval_seconds)
    # Last tick before the next point, or the end tick for the series' last point.
    before_next = floor_ts(F.timestamp_micros(F.unix_micros("_next_ts") - 1), interval_seconds)
    last_tick = F.when(F.col("_next_ts").isNull() | (before_next > end_tick), end_tick).otherwise(before_next)
    spans = p.select(*SERIES_KEYS, "value", first_tick.alias("_lo"), last_tick.alias("_hi")).where(
        F.col("_lo") <= F.col("_hi")
    )
    day_lo = bucket_number("_lo", bucket_seconds)
    day_hi = bucket_number("_hi", bucket_seconds)
    days = spans.withColumn("_day", F.explode(F.sequence(day_lo, day_hi))).repartition(*SERIES_KEYS, "_day")
    day_start = F.timestamp_micros(F.col("_day") * F.lit(bucket_seconds * MICROS_PER_SECOND))
    day_end = F.timestamp_micros((F.col("_day") + 1) * F.lit(bucket_seconds * MICROS_PER_SECOND) - 1)
    lo = F.greatest(F.col("_lo"), ceil_ts(day_start, interval_seconds))
    hi = F.least(F.col("_hi"), floor_ts(day_end, interval_seconds))
    step = F.expr(f"make_dt_interval(0, 0, 0, {interval_seconds})")
    ticks = days.where(lo <= hi).select(
        *SERIES_KEYS, "value", F.explode(F.sequence(lo, hi, step)).alias("ts")
    )
    return ticks.select("ts", *SERIES_KEYS, "value")
