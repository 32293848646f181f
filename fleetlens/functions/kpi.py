"""Per-frame power and KPI expressions.

Every function is a Column expression so that it stays inside whole-stage
code generation.  Missing inputs propagate as NULL; the fallbacks for zero or
missing expected power are those of the analytics: 0 for the capped
performance ratio, 1 for the uncapped power ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.catalog import PERFORMANCE_RATIO_CAP, WIND_POWER_COEF


def _c(col: Column | str | float) -> Column:
    if isinstance(col, Column):
        return col
    return F.col(col) if isinstance(col, str) else F.lit(col)


def cap(x: Column, limit: Column | float) -> Column:
    """``min(x, limit)`` that keeps NULL (``least`` would skip a NULL ``x``)."""
    lim = _c(limit)
    return F.when(x > lim, lim).otherwise(x)


def expected_wind_power(speed: Column | str, rated_kw: Column | float = 2000.0) -> Column:
    """Power the reference turbine extracts at ``speed`` m/s, capped at the rating (kW)."""
    v = _c(speed)
    return cap(F.lit(WIND_POWER_COEF) * (v * v * v) / F.lit(1000.0), rated_kw)


def expected_solar_power(irradiance: Column | str, rated_kw: Column | float = 1500.0) -> Column:
    """Array power at ``irradiance`` W/m²: irradiance * rated / 1000, uncapped (kW)."""
    return _c(irradiance) * _c(rated_kw) / F.lit(1000.0)


def performance_ratio(power: Column | str, expected: Column | str) -> Column:
    """Measured over expected power, capped at 1.5; 0 when expected power is not positive."""
    p, e = _c(power), _c(expected)
    return F.when(e > 0, cap(p / e, PERFORMANCE_RATIO_CAP)).otherwise(F.lit(0.0))


def power_ratio(power: Column | str, expected: Column | str) -> Column:
    """Measured over expected power, uncapped; 1 when expected power is not positive."""
    p, e = _c(power), _c(expected)
    return F.when(e > 0, p / e).otherwise(F.lit(1.0))


def capacity_factor(power: Column | str, rated_kw: Column | float) -> Column:
    """Measured power as a share of the rating; NULL when power is missing."""
    r = _c(rated_kw)
    return F.when(r != 0, _c(power) / r)


def availability(power: Column | str) -> Column:
    """1 when the asset produces (power above 0), else 0, also for missing power."""
    return F.when(_c(power) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def round_half_up(x: Column | str, places: int) -> Column:
    """Half-up rounding, ``floor(x * 10^p + 0.5) / 10^p``, identical across SQL engines."""
    scale = float(10**places)
    return F.floor(_c(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
