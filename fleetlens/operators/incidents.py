"""Fault incidents: runs of consecutive frames of a node that fire the same rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import hours_between
from fleetlens.operators import series

NODE = ["node_id"]
NODE_RULE = ["node_id", "rule"]


def fault_incidents(flagged: DataFrame, assets: DataFrame, bucket_seconds: int = series.DAY_SECONDS) -> DataFrame:
    """One row per longest run of consecutive frames of a node whose flags hold the same rule.

    ``flagged`` has every frame, one per (node_id, ts), with ``flags``, ``power`` and
    ``expected_power``.  Frames are numbered per node, and the frames that fired a rule are
    numbered per node and rule; within a run both numbers rise together, so their difference
    names the run.  Both are counted per day and moved on by a summary of days, so neither a busy
    node nor an alarm that never ends meets in one task.

    ``lost_kwh`` adds up expected minus measured power, where positive, times the hours to the
    node's next frame.  ``cleared_at`` is NULL while the last frame still fires.
    """
    frames = series.with_bucket(flagged.select("node_id", "ts", "flags", "power", "expected_power"), "ts", bucket_seconds)
    frames = series.following(series.number_rows(frames, NODE, ["ts"], pos="frame"), NODE, "ts", "next_ts")
    missing = F.col("expected_power") - F.col("power")
    lost = F.when(missing > 0, missing * hours_between("ts", "next_ts"))
    fired = frames.where(F.col("flags") != "").select(
        "node_id", "ts", "next_ts", "frame", series.BUCKET, lost.alias("lost"), F.explode(F.split("flags", ";")).alias("rule")
    )
    runs = series.number_rows(fired, NODE_RULE, ["ts"], pos="firing").groupBy(*NODE_RULE, (F.col("frame") - F.col("firing")).alias("run")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_seen_at"),
        F.max_by("next_ts", "frame").alias("cleared_at"),
        F.count(F.lit(1)).alias("frames"),
        F.coalesce(F.sum("lost"), F.lit(0.0)).alias("lost_kwh"),
    )
    return runs.join(assets.select("node_id", "site"), "node_id", "left").select(
        "node_id", "rule", "site", "started_at", "last_seen_at", "cleared_at", "frames", "lost_kwh"
    )
