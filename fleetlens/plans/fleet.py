"""Frame-level jobs over stored clean readings: KPIs, rolling ratios, rule hits,
roll-ups and model residuals.

Every job here starts from the same plan: pivot ``scrubbed_history`` into frames
(one grouped aggregate), classify nodes by id and add the unrounded KPIs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions import flags as rules
from fleetlens.functions.registers import is_wind_id
from fleetlens.operators import anomaly, frames as fr, kpis, physics
from fleetlens.session import job_dir
from fleetlens.sources import sinks
from fleetlens.sources.tables import Tables


def clean_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames of the stored clean readings with kind, rating, power and unrounded KPIs."""
    frames = fr.pivot_clean(Tables(spark, tables_dir).scrubbed_history())
    return fr.with_kpis(fr.classify_by_id(frames))


def flagged_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean frames with the rolling ratio, rotor-speed z-score and combined flags."""
    return anomaly.with_flags(anomaly.with_rolling(clean_frames(spark, tables_dir)))


def kpi_snapshot_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store one rounded metric snapshot per clean frame, partitioned by UTC date.

    The table follows its input: a rerun replaces it.  Returns the stored table.
    """
    out = out or job_dir(spark, tables_dir, "metric_snapshots")
    sinks.replace_by_date(kpis.kpi_snapshots(clean_frames(spark, tables_dir)), out)
    return sinks.read_back(spark, out, catalog.METRICS)


def frame_power_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean frame: expected power, both power ratios, capacity factor and availability."""
    return clean_frames(spark, tables_dir).select(
        "node_id", "ts", "kind", "expected_power", "performance_ratio", "power_ratio",
        "capacity_factor", "availability",
    )


def rolling_power_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean frame: the power ratio and its mean over the node's last twenty frames."""
    return anomaly.with_rolling(clean_frames(spark, tables_dir)).select(
        "node_id", "ts", "kind", "power_ratio", "rolling_ratio"
    )


def rolling_rpm_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wind frame: rotor speed and its signed z-score within the node's last twenty frames."""
    f = clean_frames(spark, tables_dir).where(is_wind_id("node_id"))
    return anomaly.with_rolling(f).select("node_id", "ts", "rotor_rpm", "rpm_z")


def low_power_ratio_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose rolling power ratio (rounded to nine places) is below 0.6."""
    f = anomaly.with_rolling(clean_frames(spark, tables_dir))
    return f.where(rules.low_power_ratio("rolling_ratio")).select("node_id", "ts", "kind", "rolling_ratio")


def low_rpm_under_load_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind frames with strong wind and power but a nearly still rotor."""
    f = clean_frames(spark, tables_dir).where(is_wind_id("node_id"))
    return f.where(rules.low_rpm_under_load("wind_speed", "rotor_rpm", "wind_power")).select(
        "node_id", "ts", "wind_speed", "rotor_rpm", F.col("wind_power").alias("power")
    )


def high_nacelle_temp_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind frames with nacelle temperature above 50 °C."""
    f = clean_frames(spark, tables_dir).where(is_wind_id("node_id"))
    return f.where(rules.high_nacelle_temp("nacelle_temp")).select("node_id", "ts", "nacelle_temp")


def voltage_swing_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind frames with grid voltage outside 470-490 V."""
    f = clean_frames(spark, tables_dir).where(is_wind_id("node_id"))
    return f.where(rules.voltage_swing("grid_voltage")).select("node_id", "ts", "grid_voltage")


def high_cell_temp_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar frames with cell temperature above 65 °C."""
    f = clean_frames(spark, tables_dir).where(~is_wind_id("node_id"))
    return f.where(rules.high_cell_temp("cell_temp")).select("node_id", "ts", "cell_temp")


def thermal_mismatch_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar frames that are hot although irradiance is low."""
    f = clean_frames(spark, tables_dir).where(~is_wind_id("node_id"))
    return f.where(rules.thermal_mismatch("irradiance", "cell_temp")).select(
        "node_id", "ts", "irradiance", "cell_temp"
    )


def string_failure_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar frames with irradiance but almost no string current."""
    f = clean_frames(spark, tables_dir).where(~is_wind_id("node_id"))
    return f.where(rules.string_failure("irradiance", "string_current")).select(
        "node_id", "ts", "irradiance", "string_current"
    )


def anomaly_events(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Evaluate the seven rules on every clean frame; store and return the flagged frames."""
    out = out or job_dir(spark, tables_dir, "anomaly_events")
    events = anomaly.detect(anomaly.with_flags(anomaly.with_rolling(clean_frames(spark, tables_dir))))
    sinks.replace_by_date(events, out)
    return sinks.read_back(spark, out, "node_id STRING, ts TIMESTAMP, flags STRING")


def node_flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and rule that fired: frames that fired it, the node's frames and the share."""
    f = flagged_frames(spark, tables_dir)
    per_node = f.groupBy("node_id").agg(
        F.count("*").alias("frames"),
        *[F.count(F.when(F.array_contains(F.split("flags", ";"), name), 1)).alias(name) for name in catalog.FLAG_ORDER],
    )
    stacked = per_node.select(
        "node_id", "frames",
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("fired")) for n in catalog.FLAG_ORDER])).alias("r"),
    )
    return stacked.where(F.col("r.fired") > 0).select(
        "node_id", "r.rule", "r.fired", "frames", (F.col("r.fired") / F.col("frames")).alias("share")
    )


def windowed_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and hour: frames and mean unrounded KPIs."""
    return kpis.windowed_kpis(clean_frames(spark, tables_dir))


def site_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: nodes, frames and mean unrounded KPIs."""
    return kpis.site_daily_kpis(clean_frames(spark, tables_dir), Tables(spark, tables_dir).assets())


def fleet_kpis_by_kind_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind and hour: nodes, frames, mean KPIs and total measured power."""
    return kpis.fleet_kpis_by_kind(clean_frames(spark, tables_dir))


def underperforming_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nodes with the lowest mean performance ratio."""
    return kpis.underperforming_nodes(clean_frames(spark, tables_dir))


def kpi_snapshots_rated_by_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean frame, KPIs with each node's kind and rating from the asset register."""
    t = Tables(spark, tables_dir)
    frames = fr.pivot_clean(t.scrubbed_history())
    f = fr.with_kpis(fr.classify_nodes(frames, t.assets()))
    return f.select("node_id", "ts", "kind", "rated_kw", "performance_ratio", "capacity_factor", "availability")


def wind_model_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wind frame: modelled rpm, power and nacelle temperature, and residuals."""
    f = fr.pivot_clean(Tables(spark, tables_dir).scrubbed_history()).where(is_wind_id("node_id"))
    return physics.wind_model_residuals(f)


def solar_model_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per solar frame: modelled temperature, power, voltage and current, and residuals."""
    f = fr.pivot_clean(Tables(spark, tables_dir).scrubbed_history()).where(~is_wind_id("node_id"))
    return physics.solar_model_residuals(f)


def wind_power_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wind node and 1 m/s wind-speed bin: frames, mean measured and modelled power."""
    f = fr.pivot_clean(Tables(spark, tables_dir).scrubbed_history()).where(is_wind_id("node_id"))
    return physics.wind_power_curve(f)


def energy_by_node_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and UTC day: energy (kWh) integrated over consecutive clean frames."""
    return kpis.energy_by_node_day(clean_frames(spark, tables_dir))
