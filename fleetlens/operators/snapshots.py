"""Stored metric snapshots: loading, flag histograms, latest KPIs and merging
anomaly events into the stored flag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.flags import parse_flag_list
from fleetlens.functions.time import utc_date

KPI_COLUMNS = ["performance_ratio", "capacity_factor", "availability"]
METRIC_COLUMNS = ["ts", "node_id", "window_minutes", *KPI_COLUMNS, "anomaly_flags"]


def load(metric_text: DataFrame) -> DataFrame:
    """Stored snapshots with the JSON flag text parsed into a list (NULL when not a list of strings)."""
    return metric_text.withColumn("anomaly_flags", parse_flag_list("anomaly_flags"))


def flagged(metrics: DataFrame) -> DataFrame:
    """Snapshots whose flag list has at least one entry; NULL and empty lists are not flagged."""
    return metrics.where(F.coalesce(F.size("anomaly_flags") > 0, F.lit(False)))


def sample_anomalies(metric_text: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct flagged snapshots by (ts, node_id, flag text), numbered from 1."""
    rows = metric_text.distinct()
    rows = rows.where(F.coalesce(F.size(parse_flag_list("anomaly_flags")) > 0, F.lit(False)))
    order = [F.col("ts"), F.col("node_id"), F.col("anomaly_flags")]
    top = rows.select("ts", "node_id", "anomaly_flags").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "ts", "node_id", "anomaly_flags"
    )


def flag_combination_counts(metric_text: DataFrame) -> DataFrame:
    """Occurrences of each stored flag entry (a combination counts as itself) over distinct rows."""
    entries = load(metric_text.distinct()).select(F.explode("anomaly_flags").alias("flag"))
    return entries.where(F.col("flag") != "").groupBy("flag").agg(F.count(F.lit(1)).alias("occurrences"))


def single_flag_counts(metric_text: DataFrame) -> DataFrame:
    """Occurrences of each single flag: entries split on ';', over distinct rows."""
    entries = load(metric_text.distinct()).select(F.explode("anomaly_flags").alias("entry"))
    pieces = entries.select(F.explode(F.split("entry", ";")).alias("flag"))
    return pieces.where(F.col("flag") != "").groupBy("flag").agg(F.count(F.lit(1)).alias("occurrences"))


def anomaly_counts_by_node_day(metric_text: DataFrame) -> DataFrame:
    """Per node and UTC day: distinct snapshots, those flagged, and the flagged share."""
    m = load(metric_text)
    per_snapshot = m.groupBy("node_id", "ts").agg(
        F.max(F.coalesce(F.size("anomaly_flags") > 0, F.lit(False)).cast("int")).alias("_flagged")
    )
    return per_snapshot.groupBy("node_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("_flagged").cast("long").alias("flagged")
    ).withColumn("flagged_share", F.col("flagged") / F.col("snapshots"))


def latest_kpis(metrics: DataFrame) -> DataFrame:
    """Per node: latest ts, and each KPI's value at the latest ts where it is non-null
    (greatest value on ties), so one row can mix times."""
    aggs = [F.max("ts").alias("latest_ts")]
    for c in KPI_COLUMNS:
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("ts"), F.col(c).alias("v"))))["v"].alias(c))
    return metrics.groupBy("node_id").agg(*aggs)


def event_lists(events: DataFrame) -> DataFrame:
    """Distinct flag strings per (node_id, ts), in ascending order."""
    return events.groupBy("node_id", "ts").agg(F.array_sort(F.collect_set("flags")).alias("_new"))


def merge_events(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """Append each matching event's flag string to a snapshot's list unless already present.

    Matching is on equal node_id and exactly equal ts.  A matched NULL list starts
    empty; an unmatched row keeps its list.  New strings are added in ascending
    order; events without a snapshot are dropped.  Merging again changes nothing.
    """
    joined = metrics.join(event_lists(events), ["node_id", "ts"], "left")
    base = F.coalesce(F.col("anomaly_flags"), F.array().cast("array<string>"))
    added = F.filter("_new", lambda x: ~F.array_contains(base, x))
    merged = F.when(F.col("_new").isNull(), F.col("anomaly_flags")).otherwise(F.concat(base, added))
    return joined.withColumn("anomaly_flags", merged).select(*METRIC_COLUMNS)


def unmatched_events(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """Events with no snapshot of equal node_id and ts, with how many copies of each.

    The event keys (usually far fewer than snapshots) pick out the matched snapshot
    keys first, so the snapshot table is filtered in place rather than shuffled whole.
    """
    event_keys = events.select("node_id", "ts").distinct()
    matched = metrics.select("node_id", "ts").join(event_keys, ["node_id", "ts"], "left_semi").distinct()
    lost = events.join(matched, ["node_id", "ts"], "left_anti")
    return lost.groupBy("node_id", "ts", "flags").agg(F.count(F.lit(1)).alias("copies"))
