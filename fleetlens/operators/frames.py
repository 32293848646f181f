"""Frames: one row per (node_id, ts) with one column per catalogue signal.

The pivot is a single grouped aggregate with ten conditional aggregates, so it
pre-aggregates on the map side and shuffles by (node_id, ts), a key that spreads
even a fast-polled node evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions import kpi
from fleetlens.functions.registers import base, is_wind_id

FRAME_KEYS = ["node_id", "ts"]


def pivot_first_delivered(readings: DataFrame, stride: int | None = catalog.REGISTER_STRIDE) -> DataFrame:
    """Frames from raw readings: each signal is the non-null value with the lowest ``seq``.

    Rows of other bases only make the frame exist.
    """
    b = base("register", stride)
    aggs = [
        F.min_by("value", F.when((b == code) & F.col("value").isNotNull(), F.col("seq"))).alias(name)
        for code, (name, _) in sorted(catalog.SIGNALS.items())
    ]
    return readings.groupBy(*FRAME_KEYS).agg(*aggs)


def pivot_clean(clean: DataFrame, stride: int | None = catalog.REGISTER_STRIDE) -> DataFrame:
    """Frames from clean readings: copies count once and differing copies give the smallest value."""
    b = base("register", stride)
    aggs = [
        F.min(F.when(b == code, F.col("value"))).alias(name)
        for code, (name, _) in sorted(catalog.SIGNALS.items())
    ]
    return clean.groupBy(*FRAME_KEYS).agg(*aggs)


def classify_by_id(frames: DataFrame) -> DataFrame:
    """Kind and default rating from the id: ``wind...`` is wind (2000 kW), anything else solar (1500 kW)."""
    wind = is_wind_id("node_id")
    return frames.withColumn("kind", F.when(wind, "wind").otherwise("solar")).withColumn(
        "rated_kw",
        F.when(wind, F.lit(catalog.DEFAULT_RATED_KW["wind"])).otherwise(F.lit(catalog.DEFAULT_RATED_KW["solar"])),
    )


def asset_kind(asset_kind_text: Column) -> Column:
    """The asset register's kind, trimmed and lower-cased, when it is wind or solar."""
    k = F.lower(F.trim(asset_kind_text))
    return F.when(k.isin("wind", "solar"), k)


def classify_nodes(nodes: DataFrame, assets: DataFrame | None = None) -> DataFrame:
    """Kind and rated capacity per node, preferring the asset register over the id rule.

    ``nodes`` has a ``node_id`` column (any number of rows per node).  Adds ``kind``,
    ``rated_kw`` and ``registered``.  The asset register, one row per node, is joined
    on the exact id as a dimension.
    """
    if assets is None:
        return classify_by_id(nodes).withColumn("registered", F.lit(False))
    a = assets.select(
        "node_id",
        asset_kind(F.col("kind")).alias("_asset_kind"),
        F.col("rated_kw").alias("_asset_rated"),
        F.lit(True).alias("_registered"),
    )
    joined = nodes.join(a, "node_id", "left")
    kind = F.coalesce(F.col("_asset_kind"), F.when(is_wind_id("node_id"), "wind").otherwise("solar"))
    default = F.when(kind == "wind", F.lit(catalog.DEFAULT_RATED_KW["wind"])).otherwise(
        F.lit(catalog.DEFAULT_RATED_KW["solar"])
    )
    return (
        joined.withColumn("kind", kind)
        .withColumn("rated_kw", F.when(F.col("_asset_rated") > 0, F.col("_asset_rated")).otherwise(default))
        .withColumn("registered", F.coalesce(F.col("_registered"), F.lit(False)))
        .drop("_asset_kind", "_asset_rated", "_registered")
    )


def with_power(frames: DataFrame) -> DataFrame:
    """Add measured ``power`` and ``expected_power`` for each frame's kind and rating.

    Frames need ``kind`` and ``rated_kw``.
    """
    wind = F.col("kind") == "wind"
    return frames.withColumn(
        "power", F.when(wind, F.col("wind_power")).otherwise(F.col("solar_power"))
    ).withColumn(
        "expected_power",
        F.when(wind, kpi.expected_wind_power(F.col("wind_speed"), F.col("rated_kw"))).otherwise(
            kpi.expected_solar_power(F.col("irradiance"), F.col("rated_kw"))
        ),
    )


def with_kpis(frames: DataFrame) -> DataFrame:
    """Add the unrounded KPIs and the uncapped power ratio (frames need ``kind`` and ``rated_kw``)."""
    f = with_power(frames)
    return (
        f.withColumn("performance_ratio", kpi.performance_ratio("power", "expected_power"))
        .withColumn("power_ratio", kpi.power_ratio("power", "expected_power"))
        .withColumn("capacity_factor", kpi.capacity_factor("power", F.col("rated_kw")))
        .withColumn("availability", kpi.availability("power"))
    )
