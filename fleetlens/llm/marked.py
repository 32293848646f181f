"""Marked stretches of a text: ``array<struct<start, rank, end, kind, base>>``.

``start`` and ``end`` count characters, ``rank`` orders kinds that start together, and
``base`` tells spans that fixed patterns give from those that a method adds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, rank: int, end: int, kind: string, base: boolean>>"


def of_kind(spans: str, kind: str) -> Column:
    """Number of base spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def as_text(spans: Column | str) -> Column:
    """``kind:start:end`` of all spans in order, joined by commas."""
    ordered = F.array_sort(spans)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_digest(spans: str) -> Column:
    """SHA-256 of the text form of the base spans."""
    return F.sha2(as_text(F.filter(spans, lambda s: s["base"])), 256)
