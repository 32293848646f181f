"""Anomaly detection on frames: the rolling power ratio, the rolling rotor-speed
z-score, seven rules, and the combined flag string."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions import flags as rules
from fleetlens.operators import series

NODE_KEYS = ["node_id"]


def with_rolling(
    frames: DataFrame,
    width: int = catalog.ROLLING_WINDOW,
    chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
    bucket_seconds: int = series.DAY_SECONDS,
) -> DataFrame:
    """Add ``rolling_ratio`` (mean of non-null ``power_ratio``) and ``rpm_z`` over each frame
    and the node's ``width - 1`` previous frames by ts.

    ``rpm_z`` is NULL with fewer than 3 rotor speeds in the window or a missing own
    speed, 0 when they do not vary, else (rpm - mean) / sample deviation.
    """
    f = series.with_bucket(frames, "ts", bucket_seconds)
    f = series.number_rows(f, NODE_KEYS, ["ts"])

    def mean_ratio(w: WindowSpec):
        return F.avg("power_ratio").over(w)

    def rpm_n(w: WindowSpec):
        return F.count("rotor_rpm").over(w)

    def rpm_mean(w: WindowSpec):
        return F.avg("rotor_rpm").over(w)

    def rpm_sd(w: WindowSpec):
        return F.stddev_samp("rotor_rpm").over(w)

    out = series.rolling(
        f,
        NODE_KEYS,
        width,
        {"rolling_ratio": mean_ratio, "_rpm_n": rpm_n, "_rpm_mean": rpm_mean, "_rpm_sd": rpm_sd},
        chunk_rows=chunk_rows,
    )
    rpm = F.col("rotor_rpm")
    rpm_z = (
        F.when(rpm.isNull() | (F.col("_rpm_n") < 3), F.lit(None).cast("double"))
        .when(F.col("_rpm_sd") == 0, F.lit(0.0))
        .otherwise((rpm - F.col("_rpm_mean")) / F.col("_rpm_sd"))
    )
    return out.withColumn("rpm_z", rpm_z).drop("_rpm_n", "_rpm_mean", "_rpm_sd", "pos", series.BUCKET)


def rule_columns(threshold: float = catalog.POWER_RATIO_THRESHOLD) -> list[tuple[str, object]]:
    """(flag name, fires) for the seven rules, in flag order; wind rules need wind frames."""
    wind = F.col("kind") == "wind"
    solar = ~wind
    return [
        ("LOW_POWER_RATIO", rules.low_power_ratio("rolling_ratio", threshold)),
        ("LOW_RPM_UNDER_LOAD", wind & rules.low_rpm_under_load("wind_speed", "rotor_rpm", "power")),
        ("HIGH_NACELLE_TEMP", wind & rules.high_nacelle_temp("nacelle_temp")),
        ("VOLTAGE_SWING", wind & rules.voltage_swing("grid_voltage")),
        ("HIGH_CELL_TEMP", solar & rules.high_cell_temp("cell_temp")),
        ("THERMAL_MISMATCH", solar & rules.thermal_mismatch("irradiance", "cell_temp")),
        ("STRING_FAILURE", solar & rules.string_failure("irradiance", "string_current")),
    ]


def with_flags(frames: DataFrame, threshold: float = catalog.POWER_RATIO_THRESHOLD) -> DataFrame:
    """Add ``flags``: fired rule names joined by ';' ('' when none).  Frames need
    ``kind``, ``power`` and ``rolling_ratio``."""
    return frames.withColumn("flags", rules.combine_flags(*rule_columns(threshold)))


def with_rolling_flags(
    frames: DataFrame, width: int = catalog.ROLLING_WINDOW, threshold: float = catalog.POWER_RATIO_THRESHOLD
) -> DataFrame:
    """``with_rolling`` and ``with_flags`` in one.  Rules on single frames are settled first, so that the
    rolling windows move no signals that only those rules need."""
    (name, _), *single = rule_columns(threshold)
    f = with_rolling(frames.withColumn("_single", rules.combine_flags(*single)), width)
    low = F.when(rules.low_power_ratio("rolling_ratio", threshold), name)
    return f.withColumn("flags", F.concat_ws(";", low, F.when(F.col("_single") != "", F.col("_single")))).drop("_single")


def detect(frames: DataFrame, threshold: float = catalog.POWER_RATIO_THRESHOLD) -> DataFrame:
    """Flagged frames only: (node_id, ts, flags)."""
    return with_flags(frames, threshold).where(F.col("flags") != "").select("node_id", "ts", "flags")


def alarm_setting_trials(
    frames: DataFrame,
    rolling_windows: tuple[int, ...],
    thresholds: tuple[float, ...],
    chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
    bucket_seconds: int = series.DAY_SECONDS,
) -> DataFrame:
    """Low-power alarms that every pair of rolling window and threshold would raise, per kind.

    Frames need ``kind`` and ``power_ratio``.  All settings are tried in one pass.  A run of alarms
    starts where a frame alarms and the node's frame before does not; what that frame saw is the
    same window one row earlier.
    """
    f = series.with_bucket(frames.select("node_id", "ts", "kind", "power_ratio"), "ts", bucket_seconds)
    f = series.number_rows(f, NODE_KEYS, ["ts"])
    seen = {}
    for n in rolling_windows:
        seen[f"now_{n}"] = lambda w, n=n: F.avg("power_ratio").over(w.rowsBetween(1 - n, 0))
        seen[f"before_{n}"] = lambda w, n=n: F.avg("power_ratio").over(w.rowsBetween(-n, -1))
    f = series.rolling(f, NODE_KEYS, max(rolling_windows) + 1, seen, chunk_rows=chunk_rows)
    settings = [(n, t) for n in rolling_windows for t in thresholds]
    counts = []
    for i, (n, t) in enumerate(settings):
        now = F.coalesce(rules.low_power_ratio(f"now_{n}", t), F.lit(False))
        before = F.coalesce(rules.low_power_ratio(f"before_{n}", t), F.lit(False))
        counts += [F.count(F.when(now, 1)).alias(f"alarms_{i}"), F.count(F.when(now & ~before, 1)).alias(f"runs_{i}")]
    per_node = f.groupBy("kind", "node_id").agg(F.count(F.lit(1)).alias("frames"), *counts)
    totals = [F.sum("frames").alias("frames")]
    for i in range(len(settings)):
        totals += [F.sum(f"alarms_{i}").alias(f"alarms_{i}"), F.count(F.when(F.col(f"alarms_{i}") > 0, 1)).alias(f"nodes_{i}"), F.sum(f"runs_{i}").alias(f"runs_{i}")]
    rows = F.array(*(
        F.struct(
            F.lit(n).alias("rolling_window"), F.lit(t).alias("threshold"), F.col("frames"),
            F.col(f"alarms_{i}").alias("alarm_frames"), F.col(f"nodes_{i}").alias("alarm_nodes"), F.col(f"runs_{i}").alias("incidents"),
        )
        for i, (n, t) in enumerate(settings)
    ))
    return per_node.groupBy("kind").agg(*totals).select("kind", F.explode(rows).alias("trial")).select("kind", "trial.*")
