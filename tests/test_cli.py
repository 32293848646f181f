"""The command line lists the jobs and runs one into a folder."""

from __future__ import annotations

import os

from fleetlens import cli
from tests.conftest import data_root


def test_run_writes_the_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "kpis")
    assert cli.main(["run", "windowed_kpis", os.path.join(data_root(), "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_lists_are_text_in_csv(spark, scratch_dir):
    out = os.path.join(scratch_dir, "flagged")
    assert cli.main(["run", "flagged_snapshots", os.path.join(data_root(), "sf0.001"), out, "--format", "csv"]) == 0
    assert spark.read.csv(out, header=True, escape='"').where("anomaly_flags LIKE '[\"%\"]'").count() > 0
