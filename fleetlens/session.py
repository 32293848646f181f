"""Session helpers: where jobs keep checkpoints and the tables they write.

Lineage is cut with tables written under the shared folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared storage;
only a local session without it gets a private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "fleetlens.output.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed.

    A local session with no setting gets a fresh private folder; a cluster
    session without one is refused, because executors cannot share a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="fleetlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs that are not given an explicit path.

    ``fleetlens.output.dir`` wins; otherwise a ``tables`` folder beside the
    session's checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/fleetlens-tables"


def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A stable folder for one job over one input folder, so reruns land on the same tables."""
    place = source_dir.rstrip("/") if ":" in source_dir else os.path.abspath(source_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{key}/{job}"


def fresh_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A new, unused folder for one run of a job (streaming checkpoints and sinks)."""
    return f"{job_dir(spark, source_dir, job)}/run-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
