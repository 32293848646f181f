"""Ingest of gateway snapshots and site-logger text exports into raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import parse_utc_text
from fleetlens.sources.tables import nan_to_null

SNAPSHOT_KEYS = ["snap_id", "node_id", "register"]


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """One reading per (snapshot row, node entry, register entry), sharing the snapshot's ts.

    Empty node or register lists give no rows; NULL and NaN values give NULL; quality is 0.
    """
    nodes = snapshots.select("snap_id", "ts", F.explode("nodes").alias("n"))
    regs = nodes.select("snap_id", "ts", F.col("n.node_id").alias("node_id"), F.explode("n.registers").alias("r"))
    rows = regs.select(
        "snap_id", "ts", "node_id",
        F.col("r.register").alias("register"),
        nan_to_null(F.col("r.value")).alias("value"),
        F.lit(0).alias("quality"),
    )
    return rows


def flatten_snapshot_maps(snapshots: DataFrame) -> DataFrame:
    """Readings from snapshots kept as maps: ``nodes`` is node_id -> (register -> value).

    One reading per inner entry, sharing the snapshot's ts, with quality 0.
    """
    nodes = snapshots.select("ts", F.explode("nodes").alias("node_id", "registers"))
    regs = nodes.select("ts", "node_id", F.explode("registers").alias("register", "value"))
    return regs.select("ts", "node_id", "register", nan_to_null(F.col("value")).alias("value"), F.lit(0).alias("quality"))


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Readings of all snapshots, where resent snapshots (same snap_id) and repeated
    entries count once."""
    return explode_snapshots(snapshots).dropDuplicates(SNAPSHOT_KEYS)


# Text-export field formats.
_REGISTER = r"^[0-9]+\z"
_VALUE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_QUALITY = r"^[0-9]+\z"


def validate_export(export: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type each text-export row, or name the first field that fails.

    Checks, in order: timestamp (ISO date-time in UTC, 'T' or a space, up to six
    fraction digits, +00:00 or +0000), node_id (non-empty once trimmed), register
    (digits fitting INT), value (signed decimal with optional exponent), quality
    (empty, NULL or digits fitting INT; empty and NULL mean 0).  ``keep_text`` also
    keeps the original text fields as ``text_<field>`` for quarantine tables.
    """
    ts = parse_utc_text("timestamp")
    node = F.trim(F.col("node_id"))
    register = F.when(F.col("register").rlike(_REGISTER), F.col("register").try_cast("int"))
    value = F.when(F.col("value").rlike(_VALUE), F.col("value").try_cast("double"))
    q = F.col("quality")
    quality = F.when(q.isNull() | (q == ""), F.lit(0)).when(q.rlike(_QUALITY), q.try_cast("int"))
    checks = [
        ("timestamp", ts.isNotNull()),
        ("node_id", F.coalesce(node != "", F.lit(False))),
        ("register", register.isNotNull()),
        ("value", value.isNotNull()),
        ("quality", quality.isNotNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    text = [F.col(c).alias(f"text_{c}") for c in ["timestamp", "node_id", "register", "value", "quality"]]
    typed = export.select(
        "row_id",
        *(text if keep_text else []),
        ts.alias("_ts"), node.alias("_node"), register.alias("_register"), value.alias("_value"),
        quality.alias("_quality"), reason.alias("reason"),
    )
    valid = F.col("reason").isNull()
    return typed.select(
        "row_id",
        *[F.when(valid, F.col(f"_{c}")).alias(c if c != "node" else "node_id") for c in ["ts", "node", "register", "value", "quality"]],
        valid.alias("valid"),
        "reason",
        *([f"text_{c}" for c in ["timestamp", "node_id", "register", "value", "quality"]] if keep_text else []),
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """The readings among validated export rows."""
    return checked.where("valid").select("row_id", "ts", "node_id", "register", "value", "quality")


def malformed_rows(checked: DataFrame) -> DataFrame:
    """The other export rows, with their text fields (validated with ``keep_text``) and the reason."""
    text = [c for c in checked.columns if c.startswith("text_")]
    return checked.where(~F.col("valid")).select("row_id", *text, "reason")
