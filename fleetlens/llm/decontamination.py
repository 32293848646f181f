"""Benchmark passages in documents: a prefix-filtered set join with exact containment.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words; a shorter item is one
window.  A document holds a window only if it holds all its shingles (runs of up to five
words), so the rarest one is a sufficient prefix.  Rarity comes from counts over all
documents, kept in a table of fixed size.  Documents are searched for prefix shingles alone;
each find joins the windows it may belong to, must have enough words on either side
(positional and length bounds), and is verified word by word.

Defined results: a NULL or empty text has no words, is never hit and never a window.  Items
without an id hit words but are not listed.  Repeated rows of documents give equal rows, and
repeated items count once.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rarity import KeyFilter, bucket_counts, bucket_of
from fleetlens.llm.text import ALPHANUMERIC, groups, joined, keyed_texts, run_hashes, span_hashes, spans, stored, utf8

WINDOW = 10
SHINGLE = 5

_FOUND = "array<struct<key: long, left: int, at: int, words: array<string>>>"


class _Words:
    """Words of some texts, lower-cased in ASCII, with hashes and shingle hashes."""

    def __init__(self, texts: list[bytes]):
        self.data, starts = joined([t.lower() for t in texts])
        self.begin, self.end = spans(self.data, ALPHANUMERIC)
        self.edge = np.searchsorted(self.begin, starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.edge))
        self.hashes = span_hashes(self.data, self.begin, self.end)
        self.raw = self.data.tobytes()

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words, and which of them lie within one text."""
        runs = run_hashes(self.hashes, length)
        return runs, self.text[: len(runs)] == self.text[length - 1 :][: len(runs)]

    def strings(self, first: int, stop: int) -> list[str]:
        return [self.raw[a:b].decode(errors="replace") for a, b in zip(self.begin[first:stop], self.end[first:stop])]


def _shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    for _, some in groups(texts):
        runs, within = _Words(some).shingles(SHINGLE)
        yield runs[within]


def windows(benchmark: DataFrame, counts: np.ndarray) -> DataFrame:
    """Every different window of every item, under the rarest of its shingles.

    ``offset`` is the place of that shingle in the window, ``size`` the words of a shingle."""
    given = benchmark.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("item_id")
            for first, some in groups(utf8(batch.column("text"))):
                words, rows = _Words(some), []
                for size in range(1, SHINGLE + 1):
                    hashes, _ = words.shingles(size)
                    # A shorter item's shingles stand for themselves: common ones are only slower.
                    rare = given.value[bucket_of(hashes)] if size == SHINGLE else np.zeros(len(hashes))
                    for i in range(len(some)):
                        start, stop = int(words.edge[i]), int(words.edge[i + 1])
                        length = min(WINDOW, stop - start)
                        if length == 0 or min(SHINGLE, length) != size:
                            continue
                        for at in range(start, stop - length + 1):
                            offset = int(np.argmin(rare[at : at + length - size + 1]))
                            text = " ".join(words.strings(at, at + length))
                            rows.append((items[first + i].as_py(), text, length, size, offset, int(hashes[at + offset].astype(np.int64))))
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
                    ["item_id", "words", "length", "size", "offset", "key"],
                )

    schema = "item_id string, words string, length int, size int, offset int, key long"
    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(run, schema).distinct()


def find_prefixes(docs: DataFrame, sizes: list[int], keys: KeyFilter) -> DataFrame:
    """Per document its number of words and the shingles that may be prefixes, with their surroundings."""
    given = docs.sparkSession.sparkContext.broadcast(keys)
    found_type = pa.list_(
        pa.struct([("key", pa.int64()), ("left", pa.int32()), ("at", pa.int32()), ("words", pa.list_(pa.string()))])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in groups(utf8(batch.column("text"))):
                words = _Words(some)
                found: list[list] = [[] for _ in some]
                for size in sizes:
                    hashes, within = words.shingles(size)
                    for p in np.flatnonzero(within & given.value.may_hold(hashes)).tolist():
                        i = int(words.text[p])
                        low = max(int(words.edge[i]), p - WINDOW + size)
                        around = words.strings(low, min(int(words.edge[i + 1]), p + WINDOW))
                        found[i].append((int(hashes[p].astype(np.int64)), p - low, p - int(words.edge[i]), around))
                rows = slice(first, first + len(some))
                counts = pa.array(np.diff(words.edge), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], batch.column("same")[rows], counts, pa.array(found, found_type)],
                    ["doc_id", "same", "n_words", "found"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, same long, n_words long, found {_FOUND}"
    return keyed_texts(docs, F.xxhash64("text").alias("same")).mapInArrow(run, schema)


def match_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``hits`` (start and end of matched words) and ``items``."""
    index = stored(windows(benchmark, bucket_counts(keyed_texts(docs), _shingles)))
    sizes = [r.size for r in index.select("size").distinct().collect()]
    read = stored(find_prefixes(docs, sizes, KeyFilter.of(index, "key")))
    found = read.select("doc_id", "same", F.explode("found").alias("f")).select("doc_id", "same", "f.*")
    inside = (F.col("left") >= F.col("offset")) & (F.col("left") - F.col("offset") + F.col("length") <= F.size("words"))
    passage = F.array_join(F.slice(F.col("words"), F.col("left") - F.col("offset") + 1, F.col("length")), " ")
    start = F.col("at") - F.col("offset")
    verified = (
        found.join(index.withColumnRenamed("words", "window"), "key")
        .where(inside)
        .where(passage == F.col("window"))
        .select("doc_id", "same", "item_id", F.struct(start.alias("start"), (start + F.col("length")).alias("end")).alias("hit"))
    )
    hits = verified.groupBy(F.col("doc_id").alias("hit_id"), F.col("same").alias("hit_same")).agg(
        F.sort_array(F.collect_set("hit")).alias("hits"), F.sort_array(F.collect_set("item_id")).alias("items")
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("same") == F.col("hit_same"))
    return read.drop("found").join(hits, same, "left").select(
        "doc_id", "same", "n_words",
        F.coalesce("hits", F.array().cast("array<struct<start: int, end: int>>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def words_hit(hits: str = "hits") -> F.Column:
    """Number of words that lie in at least one of the sorted spans."""
    seen = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to"))
    step = lambda s, h: F.struct(
        (s["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], s["to"]))).alias("n"), F.greatest(s["to"], h["end"]).alias("to")
    )
    return F.aggregate(hits, seen, step, lambda s: s["n"])
