"""KPI snapshots, their roll-ups over time, sites and kinds, and daily energy.

Roll-ups pre-aggregate per (node, period) first: the per-node partial sums are
tiny, so joins with the asset register and regrouping by site or kind move
partials rather than frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions import kpi
from fleetlens.functions.time import MICROS_PER_SECOND, day_micros, utc_date, utc_month
from fleetlens.operators import series

KPI_COLUMNS = ["performance_ratio", "capacity_factor", "availability"]


def kpi_snapshots(
    frames: DataFrame, window_minutes: int = catalog.WINDOW_MINUTES, flags: Column | None = None
) -> DataFrame:
    """One metric snapshot per frame: KPIs rounded half up to 4 places and a flag list
    (``flags``, or an empty list).

    ``window_minutes`` is a label only: the KPIs describe the single frame.
    """
    return frames.select(
        "ts",
        "node_id",
        F.lit(window_minutes).cast("int").alias("window_minutes"),
        *[kpi.round_half_up(c, 4).alias(c) for c in KPI_COLUMNS],
        (flags if flags is not None else F.array().cast("array<string>")).alias("anomaly_flags"),
    )


def _partials(frames: DataFrame, keys: list[str | Column], extra: list[Column] | None = None) -> DataFrame:
    aggs = [F.count("*").alias("frames")]
    for c in KPI_COLUMNS:
        aggs += [F.sum(c).alias(f"_sum_{c}"), F.count(c).alias(f"_n_{c}")]
    return frames.groupBy(*keys).agg(*aggs, *(extra or []))


def _means(prefix: str = "mean_") -> list[Column]:
    return [
        (F.col(f"_sum_{c}") / F.when(F.col(f"_n_{c}") > 0, F.col(f"_n_{c}"))).alias(prefix + c)
        for c in KPI_COLUMNS
    ]


def windowed_kpis(frames: DataFrame, window_minutes: int = catalog.WINDOW_MINUTES) -> DataFrame:
    """Per node and tumbling epoch-aligned window: frame count and mean unrounded KPIs."""
    w = F.window("ts", f"{window_minutes} minutes")
    return frames.groupBy("node_id", w.alias("w")).agg(
        F.count("*").alias("frames"), *[F.avg(c).alias("mean_" + c) for c in KPI_COLUMNS]
    ).select(
        "node_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "frames",
        *["mean_" + c for c in KPI_COLUMNS],
    )


def site_daily_kpis(frames: DataFrame, assets: DataFrame) -> DataFrame:
    """Per site (NULL for unregistered nodes) and UTC day: nodes, frames and mean KPIs."""
    per_node = _partials(frames, ["node_id", utc_date("ts").alias("day")])
    sites = assets.select("node_id", "site")
    joined = per_node.join(sites, "node_id", "left")
    return joined.groupBy("site", "day").agg(
        F.count("*").alias("nodes"),
        F.sum("frames").alias("frames"),
        *[F.sum(f"_sum_{c}").alias(f"_sum_{c}") for c in KPI_COLUMNS],
        *[F.sum(f"_n_{c}").alias(f"_n_{c}") for c in KPI_COLUMNS],
    ).select("site", "day", "nodes", "frames", *_means())


def fleet_kpis_by_kind(frames: DataFrame, window_minutes: int = catalog.WINDOW_MINUTES) -> DataFrame:
    """Per kind and window: nodes reporting, frames, mean KPIs and total measured power."""
    w = F.window("ts", f"{window_minutes} minutes")
    per_node = _partials(
        frames,
        ["kind", "node_id", w.start.alias("window_start")],
        [F.sum("power").alias("_power"), F.count("power").alias("_n_power")],
    )
    return per_node.groupBy("kind", "window_start").agg(
        F.count("*").alias("nodes"),
        F.sum("frames").alias("frames"),
        *[F.sum(f"_sum_{c}").alias(f"_sum_{c}") for c in KPI_COLUMNS],
        *[F.sum(f"_n_{c}").alias(f"_n_{c}") for c in KPI_COLUMNS],
        F.sum("_power").alias("total_power_kw"),
    ).select("kind", "window_start", "nodes", "frames", *_means(), "total_power_kw")


def underperforming_nodes(frames: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` nodes with the lowest mean performance ratio (ties by node_id)."""
    per_node = frames.groupBy("node_id", "kind").agg(
        F.count("*").alias("frames"), F.avg("performance_ratio").alias("mean_performance_ratio")
    )
    order = [F.col("mean_performance_ratio").asc_nulls_last(), F.col("node_id").asc()]
    top = per_node.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "node_id", "kind", "frames", "mean_performance_ratio",
    )


def energy_by_node_day(frames: DataFrame, max_interval_hours: float = 2.0) -> DataFrame:
    """Per node and UTC day: energy produced (kWh) by the trapezoid rule over consecutive frames.

    Each interval between a frame and the node's next frame counts when both carry a
    measured power and the interval is at most ``max_interval_hours`` long (longer
    intervals are outages in the record, not production); it is credited to the day
    the interval starts.  Also reports frames, counted intervals and mean power.
    Frames need ``power``; ordering runs per (node, day) with a per-day summary, so a
    fast-polled node is spread over many tasks.
    """
    f = series.with_bucket(frames.select("node_id", "ts", "power"), "ts")
    f = series.following(f, ["node_id"], "ts", "next_ts", carry=["power"])
    hours = (F.unix_micros("next_ts") - F.unix_micros("ts")) / F.lit(3_600_000_000.0)
    counted = F.col("power").isNotNull() & F.col("next_ts_power").isNotNull() & (hours <= max_interval_hours)
    energy = F.when(counted, (F.col("power") + F.col("next_ts_power")) / F.lit(2.0) * hours)
    return f.groupBy("node_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(energy).alias("intervals"),
        F.coalesce(F.sum(energy), F.lit(0.0)).alias("energy_kwh"),
        F.avg("power").alias("mean_power_kw"),
    )


def availability_by_node_month(frames: DataFrame, bucket_seconds: int = series.DAY_SECONDS) -> DataFrame:
    """Per node and UTC calendar month: polls, hours they stand for, hours in operation and their share.

    A frame stands for the time to the node's next frame and is in operation if its ``power`` is
    above zero.  Time that crosses the start of a month is divided there, so a month within a
    long gap gets its hours too, without a poll.
    """
    f = series.with_bucket(frames.select("node_id", "ts", "power"), "ts", bucket_seconds)
    f = series.following(f, ["node_id"], "ts", "next_ts")
    start, end = F.unix_micros("ts"), F.coalesce(F.unix_micros("next_ts"), F.unix_micros("ts"))
    # The month that holds the last microsecond before the next frame, or the frame itself.
    last = utc_month(F.timestamp_micros(F.greatest(start, end - 1)))
    f = f.select(
        "node_id", start.alias("start"), end.alias("end"), utc_month("ts").alias("own"), (F.coalesce(F.col("power"), F.lit(0.0)) > 0).alias("operating"),
        F.explode(F.sequence(utc_month("ts"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    part = F.least("end", day_micros(F.add_months("month", 1))) - F.greatest("start", day_micros(F.col("month")))
    hours = F.lit(3600.0 * MICROS_PER_SECOND)
    per_month = f.groupBy("node_id", "month").agg(
        F.count(F.when(F.col("month") == F.col("own"), 1)).alias("polls"),
        (F.sum(F.when(F.col("operating"), part).otherwise(0)) / hours).alias("operating_hours"),
        (F.sum(part) / hours).alias("observed_hours"),
    )
    return per_month.withColumn("availability", F.when(F.col("observed_hours") > 0, F.col("operating_hours") / F.col("observed_hours")))


def site_peer_comparison(frames: DataFrame, assets: DataFrame, window_minutes: int = catalog.WINDOW_MINUTES) -> DataFrame:
    """Per node: its mean hourly capacity factor beside that of the other nodes of its site and kind.

    Frames need ``kind`` and ``capacity_factor``.  Each node is averaged per hour first.  The peers'
    value is the sum over site, kind and hour without the node's own part, so no pairs of nodes
    are formed.  Only hours in which a node and at least one peer have a value count.
    """
    hour = F.window("ts", f"{window_minutes} minutes").start
    hourly = frames.where("capacity_factor IS NOT NULL").groupBy("node_id", "kind", hour.alias("hour")).agg(F.avg("capacity_factor").alias("own"))
    group = Window.partitionBy("site", "kind", "hour")
    peers = F.count("own").over(group) - 1
    compared = hourly.join(assets.select("node_id", "site"), "node_id").select(
        "node_id", "site", "kind", "own", F.when(peers > 0, (F.sum("own").over(group) - F.col("own")) / peers).alias("peer")
    )
    return compared.where("peer IS NOT NULL").groupBy("node_id", "site", "kind").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("own").alias("own_capacity_factor"), F.avg("peer").alias("peer_capacity_factor")
    ).withColumn("gap", F.col("own_capacity_factor") - F.col("peer_capacity_factor"))
