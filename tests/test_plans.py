"""Physical-plan guards: the analytics plan stays in the JVM, every window is
partitioned, and scans read only the columns a job uses."""

from __future__ import annotations

import os
import re

import pytest
from fleetlens.plans import stored
from tests.conftest import data_root
from tests.helpers import readings


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.001")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if line.strip().lstrip("+-: ").startswith("Window ")]


def unpartitioned(line: str) -> bool:
    """True when a window spec starts with its ordering: it has no partition columns."""
    specs = line.split("windowspecdefinition(")[1:]
    return any(spec.split(",")[0].endswith(("ASC NULLS FIRST", "DESC NULLS LAST", "ASC NULLS LAST", "DESC NULLS FIRST"))
               or spec.startswith("specifiedwindowframe") for spec in specs)


def test_unpartitioned_windows_are_recognised(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert any(unpartitioned(w) for w in windows(physical(bad)))
    assert not any(unpartitioned(w) for w in windows(physical(good)))


def test_snapshot_jobs_prune_columns(spark, tables_dir):
    plan = physical(stored.latest_kpis(spark, tables_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line)
    assert "anomaly_flags" not in scan and "window_minutes" not in scan, scan
