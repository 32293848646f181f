"""How rare tokens are, and which keys exist, in tables of fixed size.

Both are built by grouped aggregates over all rows.  Their sizes do not depend on the data, so
they can be sent to every task.  Different tokens may share a place: then a rarity is too high
or a key is looked up in vain, which costs time and never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import utf8

BUCKET_BITS = 19
FILTER_BITS = 26
_BLOCK = 1 << 15  # bits in one row of Spark's bitmap functions
_COUNT_BITS = 12
_COUNTS = 1 << _COUNT_BITS  # counts in one row


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    """The place of each token in the table of counts."""
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _blocks(used: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Neighbouring counts packed into one row each, as a row for every count takes longer than the counting."""
    packed = [counts[b * _COUNTS : (b + 1) * _COUNTS].tobytes() for b in used.tolist()]
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(packed, pa.binary())], ["block", "n"])


def bucket_counts(docs: DataFrame, tokens: Callable[[list[bytes]], Iterator[np.ndarray]]) -> np.ndarray:
    """Occurrences of the tokens of all texts by bucket; ``tokens`` gives hashes of some texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for hashes in tokens(utf8(batch.column("text"))):
                counts += np.bincount(bucket_of(hashes), minlength=len(counts))
        yield _blocks(np.flatnonzero(counts.reshape(-1, _COUNTS).any(axis=1)), counts)

    def add(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(n, np.int64) for n in table["n"].to_pylist())
        return pa.table([table["block"][:1], pa.array([counts.tobytes()])], ["block", "n"])

    schema = "block int, n binary"
    summed = docs.select("text").mapInArrow(run, schema).groupBy("block").applyInArrow(add, schema).toArrow()
    counts = np.zeros((1 << BUCKET_BITS >> _COUNT_BITS, _COUNTS), np.int64)
    for block, n in zip(summed["block"].to_pylist(), summed["n"].to_pylist()):
        counts[block] = np.frombuffer(n, np.int64)
    return counts.reshape(-1)


@dataclass(frozen=True)
class KeyFilter:
    """A bitmap of ``2 ** FILTER_BITS`` bits that tells which keys certainly do not exist."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyFilter:
        place = F.shiftrightunsigned(F.col(key), 64 - FILTER_BITS) + 1
        rows = (
            df.select(place.alias("place"))
            .groupBy(F.expr("bitmap_bucket_number(place)").alias("block"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits"))
            .collect()
        )
        bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for row in rows:
            start = (row.block - 1) * _BLOCK // 8
            bits[start : start + _BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
        return cls(bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
