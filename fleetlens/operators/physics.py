"""Reference turbine and array models, and measured-minus-modelled residuals.

The models are the deterministic curves of the fleet's reference assets
(noise left out), evaluated from each frame's measured wind speed or irradiance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions.kpi import cap, expected_wind_power

# Turbine: cut-in and cut-out wind speeds (m/s), rated rotor speed (rpm) reached
# 9 m/s above cut-in, nacelle temperature 20 °C plus 15 °C at full load.
CUT_IN_MS = 3.0
CUT_OUT_MS = 25.0
RATED_RPM = 18.0
RPM_RAMP_MS = 9.0
NACELLE_BASE_C = 20.0
NACELLE_RISE_C = 15.0

# Array: cell temperature 25 °C plus 0.03 °C per W/m², 0.4 %/°C power loss above
# 25 °C, 600 V open DC voltage.
CELL_BASE_C = 25.0
CELL_RISE_PER_WM2 = 0.03
LOSS_PER_C = 0.004
DC_VOLTAGE_V = 600.0


def _resid(measured: str, model: Column) -> Column:
    return F.col(measured) - model


def wind_model_residuals(frames: DataFrame, rated_kw: float = catalog.DEFAULT_RATED_KW["wind"]) -> DataFrame:
    """Modelled rotor speed, power and nacelle temperature from measured wind speed, and residuals."""
    v = F.col("wind_speed")
    running = (v >= CUT_IN_MS) & (v <= CUT_OUT_MS)
    rpm = F.when(v.isNull(), F.lit(None).cast("double")).when(
        running, F.lit(RATED_RPM) * cap((v - F.lit(CUT_IN_MS)) / F.lit(RPM_RAMP_MS), 1.0)
    ).otherwise(F.lit(0.0))
    power = F.when(v.isNull(), F.lit(None).cast("double")).when(
        running, expected_wind_power(v, rated_kw)
    ).otherwise(F.lit(0.0))
    f = frames.withColumn("model_rpm", rpm).withColumn("model_power", power)
    f = f.withColumn(
        "model_nacelle_temp",
        F.lit(NACELLE_BASE_C) + F.lit(NACELLE_RISE_C) * F.col("model_power") / F.lit(rated_kw),
    )
    return f.select(
        "node_id", "ts", "model_rpm", "model_power", "model_nacelle_temp",
        _resid("rotor_rpm", F.col("model_rpm")).alias("rpm_residual"),
        _resid("wind_power", F.col("model_power")).alias("power_residual"),
        _resid("nacelle_temp", F.col("model_nacelle_temp")).alias("nacelle_temp_residual"),
    )


def solar_model_residuals(frames: DataFrame, rated_kw: float = catalog.DEFAULT_RATED_KW["solar"]) -> DataFrame:
    """Modelled cell temperature, power, DC voltage and current from irradiance, and residuals."""
    g = F.col("irradiance")
    temp = F.lit(CELL_BASE_C) + F.lit(CELL_RISE_PER_WM2) * g
    loss = F.lit(1.0) - F.lit(LOSS_PER_C) * (F.col("model_cell_temp") - F.lit(CELL_BASE_C))
    raw_power = g * F.lit(rated_kw) * F.col("_loss") / F.lit(1000.0)
    power = F.when(raw_power < 0, F.lit(0.0)).when(raw_power > rated_kw, F.lit(rated_kw)).otherwise(raw_power)
    f = frames.withColumn("model_cell_temp", temp).withColumn("_loss", loss)
    f = f.withColumn("model_power", power).withColumn("model_voltage", F.lit(DC_VOLTAGE_V) * F.col("_loss"))
    f = f.withColumn(
        "model_current",
        F.when(F.col("model_voltage").isNull(), F.lit(None).cast("double"))
        .when(F.col("model_voltage") > 0, F.lit(1000.0) * F.col("model_power") / F.col("model_voltage"))
        .otherwise(F.lit(0.0)),
    )
    return f.select(
        "node_id", "ts", "model_cell_temp", "model_power", "model_voltage", "model_current",
        _resid("cell_temp", F.col("model_cell_temp")).alias("cell_temp_residual"),
        _resid("solar_power", F.col("model_power")).alias("power_residual"),
        _resid("dc_voltage", F.col("model_voltage")).alias("voltage_residual"),
        _resid("string_current", F.col("model_current")).alias("current_residual"),
    )


def wind_power_curve(frames: DataFrame, bin_width: float = 1.0, rated_kw: float = catalog.DEFAULT_RATED_KW["wind"]) -> DataFrame:
    """Measured power curve per wind node: frames binned by wind speed, with mean measured
    power, mean modelled power and their difference per bin.

    Bins are ``[k * bin_width, (k + 1) * bin_width)``; frames without a wind speed are left out.
    """
    v = F.col("wind_speed")
    running = (v >= CUT_IN_MS) & (v <= CUT_OUT_MS)
    model_power = F.when(running, expected_wind_power(v, rated_kw)).otherwise(F.lit(0.0))
    f = frames.select("node_id", "wind_speed", "wind_power", model_power.alias("model_power"))
    f = f.where(F.col("wind_speed").isNotNull()).withColumn(
        "speed_bin", F.floor(F.col("wind_speed") / F.lit(bin_width)).cast("double") * F.lit(bin_width)
    )
    return f.groupBy("node_id", "speed_bin").agg(
        F.count(F.lit(1)).alias("frames"),
        F.avg("wind_power").alias("mean_power"),
        F.avg("model_power").alias("mean_model_power"),
        F.avg(F.col("wind_power") - F.col("model_power")).alias("mean_power_residual"),
    )
