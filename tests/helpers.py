"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def readings(spark, rows):
    """rows: (seq, seconds, node_id, register, value[, quality])."""
    full = [(r[0], at(r[1]), r[2], r[3], None if r[4] is None else float(r[4]), r[5] if len(r) > 5 else 0) for r in rows]
    return spark.createDataFrame(full, "seq BIGINT, ts TIMESTAMP, node_id STRING, register INT, value DOUBLE, quality INT")


def series(spark, values, node="wind_01", register=0, step=60.0):
    """One raw series with one reading every ``step`` seconds."""
    return readings(spark, [(i + 1, i * step, node, register, v) for i, v in enumerate(values)])


def frames(spark, rows):
    """rows: dicts with node_id, seconds and any frame signals."""
    from fleetlens.catalog import FRAME_SIGNALS

    out = []
    for r in rows:
        out.append((r["node_id"], at(r["seconds"]), *[None if r.get(s) is None else float(r[s]) for s in FRAME_SIGNALS]))
    return spark.createDataFrame(out, "node_id STRING, ts TIMESTAMP, " + ", ".join(f"{s} DOUBLE" for s in FRAME_SIGNALS))
