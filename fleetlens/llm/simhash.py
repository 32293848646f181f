"""Near-duplicate documents by SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most two bits agree in at least six of their eight
bytes.  The index lists every different fingerprint under each choice of six byte positions
and their values, so two fingerprints meet in a list exactly if the tally of bytes they share
reaches that minimum.  A list holds at most 65,536 fingerprints, whatever the corpus.  Within a
list, every fingerprint is set down at the points one bit away from it; fingerprints at a
common point are at most two bits apart and are linked to the smallest there, after the
distance is verified.  That keeps all groups whole without writing out all pairs.

Defined results: texts without words, NULL and empty ones among them, have fingerprint zero
and are linked like any other.  Texts with fewer words than a shingle are one shingle.
Repeated rows are copies of each other.  Documents without an id are grouped with the others,
and a group of such documents alone has no id.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlens.llm.components import connected
from fleetlens.llm.text import keyed_texts, stored, utf8

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2

# The two byte positions left out of each choice of six.
LEFT_OUT = list(combinations(range(8), 2))
_POINTS = np.concatenate(([0], 1 << np.arange(16)))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of every bit over the hashes of all word shingles, ties and no words giving 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return keyed_texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def _list_links(choice: np.ndarray, key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links inside whole index lists whose rows are sorted by choice, key and fingerprint."""
    new = np.concatenate(([True], (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])))
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    number, prints = number[shared], prints[shared]
    if not len(prints):
        return prints, prints
    out = np.array(LEFT_OUT)[choice[shared]].astype(np.uint64) * np.uint64(8)
    value = prints.view(np.uint64)
    rest = (((value >> out[:, 0]) & np.uint64(255)) << np.uint64(8)) | ((value >> out[:, 1]) & np.uint64(255))
    point = ((number[:, None] << 16) | (rest.astype(np.int64)[:, None] ^ _POINTS)).ravel()
    order = np.argsort(point, kind="stable")
    first = np.concatenate(([True], point[order][1:] != point[order][:-1]))
    leader = order[np.flatnonzero(first)][np.cumsum(first) - 1] // len(_POINTS)
    node, near = prints[order // len(_POINTS)], prints[leader]
    linked = (node != near) & (np.bitwise_count((node ^ near).view(np.uint64)) <= MAX_BITS)
    pairs = np.unique(np.stack((node[linked], near[linked]), axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints (column ``print``, each once) at most two bits apart."""
    masks = [int(~np.uint64(255 << 8 * a | 255 << 8 * b).view(np.int64)) for a, b in LEFT_OUT]
    lists = prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "key"))
    by_list = lists.repartition("choice", "key").sortWithinPartitions("choice", "key", "print")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in (*batches, None):
            rows = held if batch is None else [np.concatenate((h, batch.column(c).to_numpy())) for h, c in zip(held, ("choice", "key", "print"))]
            if not len(rows[0]):
                continue
            # The last list may go on in the next batch.
            last = len(rows[0]) if batch is None else int(np.flatnonzero((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]))[0])
            held = [r[last:] for r in rows]
            if last:
                node, near = _list_links(*(r[:last] for r in rows))
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(near)], ["node", "near"])

    return by_list.mapInArrow(run, "node long, near long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id of the document's group."""
    marked = stored(fingerprints(docs, shingle_words))
    different = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected(links(different.select("print")))
    placed = different.join(roots, different["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(groups, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")
