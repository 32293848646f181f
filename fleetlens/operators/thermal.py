"""Healthy component temperatures, learnt per node from its own past.

A node's temperature is taken to follow its load in a straight line: the nacelle of a turbine
wind speed and power, the cells of an array irradiance.  The line is fitted by repeated weighted
least squares, where a frame counts less the further off the last line it lies: a quarter at
``TOLERANCE`` degrees and next to nothing well beyond, so that past faults hardly move the line.
Each fit needs only sums per node, which tasks add up before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 2.0
FITS = 8
# Keeps the fit defined where a node's load never changed.
DAMPING = 1e-6


def temperatures(frames: DataFrame) -> DataFrame:
    """``node_id``, ``ts``, ``kind``, ``measured`` temperature and the loads ``x`` and ``y``, each of
    the order of one.  Frames need ``kind``; those without a temperature are left out."""
    wind = F.col("kind") == "wind"
    return frames.select(
        "node_id", "ts", "kind",
        F.when(wind, F.col("nacelle_temp")).otherwise(F.col("cell_temp")).alias("measured"),
        F.when(wind, F.col("wind_speed") / 10).otherwise(F.col("irradiance") / 1000).alias("x"),
        F.when(wind, F.col("wind_power") / 1000).otherwise(F.lit(0.0)).alias("y"),
    ).where("measured IS NOT NULL")


def expected_temperature() -> Column:
    """Temperature on the line ``level + slope_x * x + slope_y * y``; NULL without a line or a load."""
    return F.col("level") + F.col("slope_x") * F.col("x") + F.col("slope_y") * F.col("y")


def _fit(rows: DataFrame) -> DataFrame:
    """The weighted least-squares line of every node, from sums over rows with a ``weight``."""
    w, x, y, t = (F.col(c) for c in ("weight", "x", "y", "measured"))
    products = {"x": x, "y": y, "t": t, "xx": x * x, "yy": y * y, "xy": x * y, "xt": x * t, "yt": y * t}
    total = F.sum(w)
    means = rows.groupBy("node_id").agg(*((F.sum(w * p) / total).alias(name) for name, p in products.items()))
    x, y, t = F.col("x"), F.col("y"), F.col("t")
    xx, yy = F.col("xx") - x * x + DAMPING, F.col("yy") - y * y + DAMPING
    xy, xt, yt = F.col("xy") - x * y, F.col("xt") - x * t, F.col("yt") - y * t
    area = xx * yy - xy * xy
    lines = means.select("node_id", "x", "y", "t", ((yy * xt - xy * yt) / area).alias("slope_x"), ((xx * yt - xy * xt) / area).alias("slope_y"))
    return lines.select("node_id", (t - F.col("slope_x") * x - F.col("slope_y") * y).alias("level"), "slope_x", "slope_y")


def healthy_lines(history: DataFrame, tolerance: float = TOLERANCE, fits: int = FITS) -> DataFrame:
    """``node_id`` with ``level``, ``slope_x`` and ``slope_y`` of its healthy temperature."""
    complete = history.where("x IS NOT NULL AND y IS NOT NULL")
    lines = _fit(complete.withColumn("weight", F.lit(1.0)))
    for _ in range(fits - 1):
        off = (F.col("measured") - expected_temperature()) / tolerance
        lines = _fit(complete.join(lines, "node_id").withColumn("weight", F.pow(1 + off * off, -2.0)))
    return lines


def residuals(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Measured and expected temperature of every row, and how much hotter it is than expected."""
    scored = rows.join(lines, "node_id", "left").withColumn("expected", expected_temperature())
    return scored.select("node_id", "ts", "kind", "measured", "expected", (F.col("measured") - F.col("expected")).alias("residual"))
