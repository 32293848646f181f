"""Toxic passages by a linear-chain conditional random field over words.

Each word is described by itself and by its beginnings, hashed into a table of weights; two
states, toxic and not, follow each other along the text.  Forward-backward marginals above one
half mark the offending spans.  A document's score weighs its strongest marginal, the expected
number of toxic words and their share.

Training labels words from labelled documents: cues are words or beginnings of words that stand
in toxic documents, hardly ever in others, and too often for chance.  The sample is bounded by
``SAMPLE_TEXTS`` texts of at most ``SAMPLE_CHARACTERS`` characters, weights by
``SAMPLE_CHAINS``; of near copies in it, one is used.  Scoring reads whole texts, in chains of
``CHAIN`` words.

Defined results: a NULL or empty text has no spans and the score of a text without toxic
words.  Without labelled texts all scores are 0.  Repeated rows give equal rows, repeated or
NULL labels count once or not at all, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import ALPHANUMERIC, groups, joined, keyed_texts, mixed, run_hashes, span_hashes, spans, utf8

SAMPLE_TEXTS = 6000
SAMPLE_CHARACTERS = 8000
SAMPLE_CHAINS = 4000
COPY_WORDS = 5
MIN_HASHES = 4
TABLE_BITS = 20
BEGINNINGS = (4, 5, 6, 7, 8, 9)
CHAIN = 64
BLOCK = 4096  # chains worked on at a time
# Of the surroundings of a cue, at least this share is toxic; by chance, one training in a hundred would find one.
LEAST_PURE = 0.7
CHANCE = 0.01
ROUNDS = 60
RATE = 0.5


@dataclass
class Tagger:
    """Weights of word features, of the four state changes, and of the document score."""

    features: np.ndarray
    changes: np.ndarray
    document: np.ndarray


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places in the weight table (words, features), the text of each word, and where words lie."""
    data, starts = joined([t.lower() for t in texts])
    begin, end = spans(data, ALPHANUMERIC)
    places = np.empty((len(begin), 1 + len(BEGINNINGS)), np.int32)
    places[:, 0] = span_hashes(data, begin, end) >> np.uint64(64 - TABLE_BITS)
    for i, n in enumerate(BEGINNINGS, 1):
        places[:, i] = (span_hashes(data, begin, np.minimum(begin + n, end)) + np.uint64(n << 60)) >> np.uint64(64 - TABLE_BITS)
    return places, np.searchsorted(starts, begin, side="right") - 1, begin, end, data


def without_copies(texts: list[bytes]) -> np.ndarray:
    """Which texts to keep so that near copies hardly remain: those that share no min-hash with an earlier one."""
    kept, seen = np.ones(len(texts), bool), set()
    for first, some in groups(texts):
        data, starts = joined([t.lower() for t in some])
        begin, end = spans(data, ALPHANUMERIC)
        edge = np.searchsorted(begin, starts)
        words = span_hashes(data, begin, end)
        for i, (a, b) in enumerate(zip(edge, edge[1:])):
            runs = run_hashes(words[a:b], COPY_WORDS)
            if len(runs):
                least = {(k, int(mixed(runs * np.uint64(2 * k + 1)).min())) for k in range(MIN_HASHES)}
                kept[first + i] = not least & seen
                seen |= least
    return kept


def find_cues(places: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that stand almost only in toxic texts, and too often for chance.

    What counts is in how many different surroundings (next words) a feature occurs, so that
    near copies of one toxic text prove no more than one.  Chance is a likelihood-ratio test
    against the share of toxic surroundings, strict enough for the number of features."""
    size = 1 << TABLE_BITS
    following = np.append(places[1:, 0], 0).astype(np.int64) * size
    bad, clean = np.zeros(size), np.zeros(size)
    for counts, own in ((bad, toxic[text]), (clean, ~toxic[text])):
        for column in places.T:
            counts += np.bincount(np.unique(following[own] + column[own]) % size, minlength=size)
    share, total = (bad.sum() + 1) / (bad.sum() + clean.sum() + 2), np.maximum(bad + clean, 1)
    surprise = bad * np.log(np.maximum(bad, 1) / (total * share)) + clean * np.log(np.maximum(clean, 1) / (total * (1 - share)))
    return np.flatnonzero((bad >= LEAST_PURE * total) & (surprise > math.log(size / CHANCE)))


def chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as columns of up to ``CHAIN`` neighbours of one text, and which places are filled."""
    new = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else np.zeros(0, int)
    sizes = np.diff(np.concatenate((new, [len(text)])))
    parts = -(-sizes // CHAIN)
    first = np.repeat(new, parts) + CHAIN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.minimum(first + CHAIN, np.repeat(new + sizes, parts))
    at = first + np.arange(CHAIN)[:, None]
    return np.minimum(at, max(0, len(text) - 1)), at < stop


def marginals(scores: np.ndarray, filled: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state at each place, and expected state changes, summed up.

    ``scores`` (places, chains) favours the toxic state; messages are normalised at each step."""
    steps, count = scores.shape
    weight = np.exp(changes)
    local = np.stack((np.ones_like(scores), np.exp(np.clip(scores, -30, 30))), axis=2)
    ahead, behind = np.ones((steps, count, 2)), np.ones((steps, count, 2))
    for t in range(steps):
        ahead[t] = local[t] * (ahead[t - 1] @ weight if t else 1.0)
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        message = (behind[t + 1] * local[t + 1]) @ weight.T
        behind[t] = np.where(filled[t + 1][:, None], message / message.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    toxic = both[..., 1] / both.sum(axis=2)
    joint = ahead[:-1, :, :, None] * weight * (local[1:] * behind[1:])[:, :, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return toxic * filled, (joint * filled[1:, :, None, None]).sum(axis=(0, 1))


def summaries(probability: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """What a document's score is made of: its largest marginal, expected toxic words, and their share."""
    most = np.full(count, 1e-6)
    np.maximum.at(most, text, probability)
    most = np.clip(most, 1e-6, 1 - 1e-6)
    expected = np.bincount(text, probability, minlength=count)
    share = expected / np.maximum(np.bincount(text, minlength=count), 1)
    return np.stack((np.log(most / (1 - most)), np.log(expected + 0.1), np.log(share + 1e-3), np.ones(count)), axis=1)


def word_probabilities(tagger: Tagger, places: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marginal probability of the toxic state for each word."""
    if not len(text):
        return np.zeros(0)
    at, filled = chains(text)
    scores = sum(tagger.features[column] for column in places.T)
    out = np.zeros(len(text))
    for first in range(0, at.shape[1], BLOCK):
        own, shown = at[:, first : first + BLOCK], filled[:, first : first + BLOCK]
        out[own[shown]] = marginals(scores[own], shown, tagger.changes)[0][shown]
    return out


def fit_tagger(texts: list[str], toxic: list[bool]) -> Tagger:
    """A tagger fitted by gradient ascent on the likelihood of the word labels."""
    tagger = Tagger(np.zeros(1 << TABLE_BITS), np.zeros((2, 2)), np.array([0.0, 0.0, 0.0, -30.0]))
    encoded = [t.encode() for t in texts]
    kept = without_copies(encoded)
    encoded, truth = [t for t, k in zip(encoded, kept) if k], np.array(toxic, bool)[kept]
    if not truth.any():
        return tagger
    places, text, *_ = word_features(encoded)
    is_cue = np.zeros(1 << TABLE_BITS, bool)
    is_cue[find_cues(places, text, truth)] = True
    labels = is_cue[places].any(axis=1)
    at, filled = chains(text)
    # Equal numbers of chains with and without a toxic word, drawn at random.
    positive = (labels[at] & filled).any(axis=0)
    random = np.random.default_rng(0)
    chosen = np.concatenate([random.permutation(np.flatnonzero(own))[: SAMPLE_CHAINS // 2] for own in (positive, ~positive)])
    at, filled = at[:, chosen], filled[:, chosen]
    words, known = places[at[filled]], labels[at] & filled
    scores = np.zeros(at.shape)
    both = filled[1:]
    seen = np.array([[(both & (known[:-1] == a) & (known[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    squares, change_squares = np.full(1 << TABLE_BITS, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(ROUNDS):
        scores[filled] = tagger.features[words].sum(axis=1)
        probability, changes = marginals(scores, filled, tagger.changes)
        error = (known - probability)[filled]
        slope = np.bincount(words.ravel(), np.repeat(error, places.shape[1]), minlength=1 << TABLE_BITS) - 1e-3 * tagger.features
        squares += slope * slope
        tagger.features += RATE * slope / np.sqrt(squares)
        slope = seen - changes - 1e-3 * tagger.changes
        change_squares += slope * slope
        tagger.changes += RATE * slope / np.sqrt(change_squares)
    # The document score is a logistic function of the document's summaries.
    design = summaries(word_probabilities(tagger, places, text), text, len(encoded))
    line = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (truth - p) - 0.1 * line
        line += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(line)), slope)
    tagger.document = line
    return tagger


def tag_texts(tagger: Tagger, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Score of each text, and its toxic spans in characters."""
    scores, found = [], []
    for _, some in groups(texts):
        places, text, begin, end, data = word_features(some)
        probability = word_probabilities(tagger, places, text)
        x = summaries(probability, text, len(some)) @ tagger.document
        scores.append(1 / (1 + np.exp(-np.clip(x, -30, 30))))
        marked: list[list[tuple[int, int]]] = [[] for _ in some]
        toxic = np.flatnonzero(probability >= 0.5)
        if len(toxic):
            characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in some])))
            before = -2
            for w in toxic.tolist():
                base = int(characters[starts[text[w]]])
                span = (int(characters[begin[w]]) - base, int(characters[end[w]]) - base)
                own = marked[text[w]]
                if own and before == w - 1:
                    span = (own.pop()[0], span[1])
                own.append(span)
                before = w
        found += marked
    return np.concatenate(scores) if scores else np.zeros(0), found


def sample_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``SAMPLE_TEXTS`` different labelled texts, toxic ones first up to one half."""
    docs = docs.select("doc_id", "text")
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").alias("toxic"))
    short = docs.where(F.length("text").between(1, SAMPLE_CHARACTERS)).select("doc_id", F.xxhash64("text").alias("same"))
    drawn = short.join(known, F.col("doc_id") == F.col("labelled")).groupBy("same").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("chosen"))
    halves = [drawn.where(F.col("toxic") == t).orderBy("same").limit(SAMPLE_TEXTS // 2) for t in (0, 1)]
    chosen = halves[0].union(halves[1]).select("chosen", "toxic")
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("text", "toxic")


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` (start and end in characters) for every document.

    Learns from texts of ``labelled`` whose ``doc_id`` has a 0 or 1 in ``toxic`` of ``labels``."""
    sample = sample_labelled(labelled, labels).limit(2 * SAMPLE_TEXTS).collect()
    given = docs.sparkSession.sparkContext.broadcast(fit_tagger([r.text for r in sample], [r.toxic == 1 for r in sample]))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = tag_texts(given.value, utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(found, span)], ["doc_id", "score", "spans"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, spans array<struct<start: int, end: int>>"
    return keyed_texts(docs).mapInArrow(run, schema)
