"""Whole texts as UTF-8 bytes, and words found and hashed by numpy without a loop per word.

Jobs read texts in Arrow batches.  ``groups`` cuts a batch into runs of a few megabytes, so
working memory follows the longest single text and not the batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir, table_path

GROUP_BYTES = 1 << 21
SEGMENT_BYTES = 1 << 18

# Byte classes: white space ends a word of running text; for matching passages only
# digits, lower-case letters and everything beyond ASCII belong to words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def new_folder(spark: SparkSession, name: str = "corpus") -> str:
    """Path of a folder not used before, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes, at the end, the folders that ``stored`` makes inside; only ``lasting`` ones stay."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, lasting: bool = False) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder and read back.

    What follows reads the files, so a lost executor costs no earlier work."""
    spark = df.sparkSession
    path = new_folder(spark)
    if _temporary and not lasting:
        _temporary[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (NULL becomes empty), and no other column but those asked for."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def utf8(column: pa.Array) -> list[bytes]:
    """The strings of a column as bytes; NULL is empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def groups(texts: list[bytes], limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of neighbouring texts of about ``limit`` bytes, each with its first index."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, a line feed after each, and where each text starts."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return data, starts


def spans(data: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes that belong to a class."""
    inside = np.zeros(len(data) + 2, bool)
    np.take(member, data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that any of their bits can serve as a key."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        steps = [np.full(max(n, SEGMENT_BYTES * 2), b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
        for step in steps:
            step[0] = 1
        _powers = tuple(np.cumprod(step) for step in steps)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans in order, equal for equal bytes wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + SEGMENT_BYTES)))
        low, high = int(starts[at]), int(ends[stop - 1])
        power, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=sums[1:])
        a, b = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mixed((sums[b] - sums[a]) * inverse[a])
        at = stop
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring words; empty if there are fewer."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mixed(out)


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of a value per byte over each text."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(sums[starts])
