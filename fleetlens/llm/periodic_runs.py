"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a longest stretch of neighbouring words with smallest period ``q`` (words ``q`` apart
are equal) that is at least ``max(LEAST_WORDS, LEAST_TURNS * q)`` words long.  The search is exact:

1. In such a run every three neighbouring words occur three times in the text.  Words in no
   such triple belong to no run and only part the stretches that are left.
2. Suffix trees of these stretches and of their reversal tell how far any two places agree,
   to the right and to the left.
3. Every run holds, at some place, a Lyndon word as long as its period: the longest one that
   starts there, in the order of the words or in the reverse order.  Its end is the next smaller
   or next greater suffix.  Each such word is extended in both directions and gives a run, or none.

Defined results: a NULL or empty text has no words and no runs.  Repeated rows are searched one
by one, and other columns are ignored.  Memory follows the longest text: a few hundred bytes for
each of its words that lie in triples found three times, and a few bytes for the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.suffix_tree import SuffixTree
from fleetlens.llm.text import NOT_SPACE, groups, joined, keyed_texts, mixed, run_hashes, span_hashes, spans, utf8

LEAST_WORDS = 6
LEAST_TURNS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _next_beyond(rank: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every place, the next one with a smaller and with a greater rank (or the end)."""
    size = len(rank)
    smaller, greater = [size] * size, [size] * size
    rising, falling = [], []
    for at, value in enumerate(rank):
        while rising and rank[rising[-1]] > value:
            smaller[rising.pop()] = at
        while falling and rank[falling[-1]] < value:
            greater[falling.pop()] = at
        rising.append(at)
        falling.append(at)
    return np.array(smaller), np.array(greater)


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in a sequence of integers from 0, by start and period."""
    size = len(symbols)
    if size < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    ahead = SuffixTree([*symbols.tolist(), -1])
    places = np.arange(size)
    ends = _next_beyond(ahead.rank.tolist())
    start = np.concatenate([places, places])
    second = np.concatenate([end[:size] for end in ends])
    start, second = start[second < size], second[second < size]
    right = ahead.common(start, second)
    del ahead
    behind = SuffixTree([*symbols[::-1].tolist(), -1])
    # The reversal's suffix size - i is what stands before place i, read backwards.
    left = behind.common(size - start, size - second)
    period = second - start
    length = left + period + right
    found = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
    return np.unique(np.column_stack([start - left, period, length])[found], axis=0)[:, [0, 2, 1]]


def _in_repeated_triples(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which words lie in three neighbouring words that their text holds three times or more."""
    inside = np.zeros(len(words), bool)
    whole = np.flatnonzero(text_of[2:] == text_of[:-2])
    if not len(whole):
        return inside
    key = run_hashes(words, 3)[whole] ^ mixed(text_of[whole].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    key = key[order]
    edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
    often = whole[order[np.repeat(np.diff(edges) >= 3, np.diff(edges))]]
    for k in range(3):
        inside[often + k] = True
    return inside


def word_runs(words: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Runs of one text, given hashes of its words and which of them can lie in a run."""
    places = np.flatnonzero(inside)
    if len(places) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    _, symbols = np.unique(words[places], return_inverse=True)
    # Between stretches stands a symbol of its own, so that nothing matches across.
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    symbols = np.insert(symbols, gaps, np.arange(len(gaps)) + len(places))
    places = np.insert(places, gaps, -1)
    found = runs_of(symbols)
    found[:, 0] = places[found[:, 0]]
    return found


def _collapsed(data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray, text_of: np.ndarray) -> list[bytes]:
    """Each text's words that are left, joined by single spaces."""
    last = np.concatenate((text_of[1:] != text_of[:-1], [True]))[: len(text_of)]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[begin] += 1
    edge[end + ~last] -= 1
    kept = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    spaced = data.copy()
    spaced[end] = 0x20
    out = spaced[kept].tobytes()
    cuts = np.concatenate(([0], np.cumsum(kept)))[starts].tolist()
    return [out[a:b] for a, b in zip(cuts, cuts[1:])]


def _search(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    data, starts = joined(texts)
    begin, end = spans(data, NOT_SPACE)
    text_of = np.searchsorted(starts, begin, "right") - 1
    words = span_hashes(data, begin, end)
    inside = _in_repeated_triples(words, text_of)
    runs: list[list[dict]] = [[] for _ in texts]
    kept = np.ones(len(words), bool)
    first = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for text in np.unique(text_of[inside]).tolist():
        low, high = first[text], first[text + 1]
        found = word_runs(words[low:high], inside[low:high])
        runs[text] = [{"start": s, "length": n, "period": q} for s, n, q in found.tolist()]
        for run_start, length, period in found.tolist():
            kept[low + run_start + period : low + run_start + length] = False
    return runs, _collapsed(data, starts, begin[kept], end[kept], text_of[kept])


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start in words, length and period, by start and period) and
    ``collapsed``, the text without the words that repeat a run's first period."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in groups(utf8(batch.column("text"))):
                runs, collapsed = _search(texts)
                columns = [
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array(runs, pa.list_(RUN)),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return keyed_texts(docs).mapInArrow(run, schema)
