"""Jobs for operators and maintenance crews: incidents, availability, peers, temperatures and alarm settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import anomaly, frames as fr, incidents, kpis, thermal
from fleetlens.operators.cleaning import scrub
from fleetlens.plans.fleet import clean_frames, flagged_frames
from fleetlens.session import job_dir
from fleetlens.sources import sinks
from fleetlens.sources.tables import Tables

TRIED_WINDOWS = (10, 20, 40)
TRIED_THRESHOLDS = (0.5, 0.6, 0.7)
TEMPERATURES = "node_id STRING, ts TIMESTAMP, kind STRING, measured DOUBLE, expected DOUBLE, residual DOUBLE"


def fault_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work list: each run of frames that fired a rule, with site, times and lost energy."""
    return incidents.fault_incidents(flagged_frames(spark, tables_dir), Tables(spark, tables_dir).assets())


def availability_by_node_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of time in operation per node and month, over stored and newly cleaned readings."""
    t = Tables(spark, tables_dir)
    clean = t.scrubbed_history().unionByName(scrub(t.readings()))
    return kpis.availability_by_node_month(fr.with_power(fr.classify_by_id(fr.pivot_clean(clean))))


def site_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's capacity factor beside that of its neighbours in the same hours."""
    t = Tables(spark, tables_dir)
    frames = fr.with_kpis(fr.classify_nodes(fr.pivot_clean(t.scrubbed_history()), t.assets()))
    return kpis.site_peer_comparison(frames, t.assets())


def alarm_setting_trials(
    spark: SparkSession,
    tables_dir: str,
    rolling_windows: tuple[int, ...] = TRIED_WINDOWS,
    thresholds: tuple[float, ...] = TRIED_THRESHOLDS,
) -> DataFrame:
    """How many low-power alarms each pair of settings would have raised."""
    return anomaly.alarm_setting_trials(clean_frames(spark, tables_dir), rolling_windows, thresholds)


def component_temperature_watch(spark: SparkSession, tables_dir: str, days: int = 7, out: str | None = None) -> DataFrame:
    """Score the last ``days`` of component temperatures against what each node's past makes of its load.

    The scores are stored by UTC date, and the stored table is returned."""
    out = out or job_dir(spark, tables_dir, "component_temperatures")
    frames = fr.classify_by_id(fr.pivot_clean(Tables(spark, tables_dir).scrubbed_history()))
    latest = frames.agg(F.max("ts")).first()[0]
    with sinks.kept_while_used(thermal.temperatures(frames)) as rows:
        recent = F.col("ts") > F.lit(latest) - F.make_dt_interval(days=F.lit(days))
        sinks.replace_by_date(thermal.residuals(rows.where(recent), thermal.healthy_lines(rows.where(~recent))), out)
    return sinks.read_back(spark, out, TEMPERATURES)
