"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network reads words (stretches between white space, lower-cased in ASCII, at most
``STEPS`` bytes at a time) forwards and backwards, and gives every byte a probability for each
language.  A document's probabilities are the means over all its bytes.  Equal words get equal
labels, so each different word of a group of texts is read once.

The network is fitted in numpy, by backpropagation through time, on a sample whose size is
bounded by ``SAMPLE_TEXTS`` and ``SAMPLE_CHARACTERS``; languages are drawn in equal parts.

Defined results: a text that is NULL or has no letter (signs such as ``²`` are none) is ``und`` with score 0, and so is every
text if no labelled text exists.  Repeated rows give equal rows, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import NOT_SPACE, groups, joined, keyed_texts, span_hashes, spans, utf8

UNKNOWN = "und"
SAMPLE_TEXTS = 2000
SAMPLE_CHARACTERS = 4000
STEPS = 16
UNITS = 12
ROUNDS = 300
BATCH = 256
RATE = 0.015
GROUP_BYTES = 1 << 23


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Network:
    """Weights by name; ``f`` and ``b`` mark the forward and the backward reading."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], random: np.random.Generator) -> Network:
        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * 0.3).astype(np.float32)

        weights = {}
        for way in "fb":
            weights |= {f"input_{way}": draw(256, 3 * UNITS), f"state_{way}": draw(UNITS, 3 * UNITS), f"out_{way}": draw(UNITS, len(languages))}
        return cls(languages, weights | {"out": np.zeros(len(languages), np.float32)})

    def read(self, codes: np.ndarray, filled: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each byte (steps, words, units), and what the way back needs."""
        w, u = self.weights[f"input_{way}"], self.weights[f"state_{way}"]
        h = np.zeros((codes.shape[1], UNITS), np.float32)
        states, kept = np.zeros((*codes.shape, UNITS), np.float32), []
        for t in range(len(codes)) if way == "f" else range(len(codes) - 1, -1, -1):
            from_input, from_state = w[codes[t]], h @ u
            gates = _sigmoid(from_input[:, : 2 * UNITS] + from_state[:, : 2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(from_input[:, 2 * UNITS :] + reset * from_state[:, 2 * UNITS :])
            kept.append((t, h, keep, reset, new, from_state[:, 2 * UNITS :]))
            h = np.where(filled[t][:, None], new + keep * (h - new), h)
            states[t] = h
        return states, kept

    def labels(self, codes: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte."""
        forward, backward = self.read(codes, filled, "f")[0], self.read(codes, filled, "b")[0]
        return _softmax(forward @ self.weights["out_f"] + backward @ self.weights["out_b"] + self.weights["out"])

    def gradients(self, codes: np.ndarray, filled: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over filled positions, by backpropagation through time."""
        passes = {way: self.read(codes, filled, way) for way in "fb"}
        logits = sum(passes[way][0] @ self.weights[f"out_{way}"] for way in "fb") + self.weights["out"]
        error = _softmax(logits)
        error[:, np.arange(len(truth)), truth] -= 1
        error *= (filled / filled.sum())[:, :, None]
        out = {"out": error.sum(axis=(0, 1))}
        for way, (states, kept) in passes.items():
            u = self.weights[f"state_{way}"]
            out[f"out_{way}"] = np.tensordot(states, error, ([0, 1], [0, 1]))
            to_state = error @ self.weights[f"out_{way}"].T
            to_input, to_u = np.zeros((256, 3 * UNITS), np.float32), np.zeros_like(u)
            carried = np.zeros_like(states[0])
            for t, before, keep, reset, new, recalled in reversed(kept):
                total = carried + to_state[t]
                active = np.where(filled[t][:, None], total, 0)
                d_new = active * (1 - keep) * (1 - new * new)
                d_keep = active * (before - new) * keep * (1 - keep)
                d_reset = d_new * recalled * reset * (1 - reset)
                np.add.at(to_input, codes[t], np.concatenate((d_keep, d_reset, d_new), axis=1))
                d_from_state = np.concatenate((d_keep, d_reset, d_new * reset), axis=1)
                to_u += before.T @ d_from_state
                carried = total - active + active * keep + d_from_state @ u.T
            out[f"input_{way}"], out[f"state_{way}"] = to_input, to_u
        return out


def cut_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as columns of at most ``STEPS`` bytes, which positions are filled, and each column's word."""
    parts = -(-(end - begin) // STEPS)
    word = np.repeat(np.arange(len(begin)), parts)
    part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    at = begin[word] + part * STEPS + np.arange(STEPS)[:, None]
    filled = at < end[word]
    return data[np.minimum(at, len(data) - 1)] * filled, filled, word


def fit_network(texts: list[str], languages: list[str]) -> Network:
    """A network fitted to labelled texts by stochastic gradient steps with Adam's scaling."""
    names = sorted(set(languages))
    random = np.random.default_rng(0)
    network = Network.new(names, random)
    data, starts = joined([t.encode().lower() for t in texts])
    begin, end = spans(data, NOT_SPACE)
    text = np.searchsorted(starts, begin, side="right") - 1
    codes, filled, word = cut_words(data, begin, end)
    truth = np.array([names.index(x) for x in languages])[text[word]] if len(word) else np.zeros(0, int)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, ROUNDS + 1 if len(word) else 1):
        chosen = random.integers(0, len(word), BATCH)
        rate = RATE * (1 - step / (ROUNDS + 1))
        for name, slope in network.gradients(codes[:, chosen], filled[:, chosen], truth[chosen]).items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope * slope - second[name])
            scale = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8
            network.weights[name] -= (rate * first[name] / (1 - 0.9**step) / scale).astype(np.float32)
    return network


def document_probabilities(network: Network, texts: list[bytes]) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; zeros for a text without words."""
    out = np.zeros((len(texts), len(network.languages)))
    for offset, some in groups(texts, GROUP_BYTES) if network.languages else ():
        data, starts = joined([t.lower() for t in some])
        begin, end = spans(data, NOT_SPACE)
        _, which, same = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
        codes, filled, word = cut_words(data, begin[which], end[which])
        # Longest first, so that each step touches only words that still have bytes.
        order = np.argsort(-filled.sum(axis=0), kind="stable")
        sums = np.zeros((len(which), len(network.languages)))
        for block in np.array_split(order, len(order) // 8192 + 1):
            if len(block):
                steps = int(filled[:, block[0]].sum())
                shown = filled[:steps, block]
                labels = network.labels(codes[:steps, block], shown) * shown[:, :, None]
                np.add.at(sums, word[block], labels.sum(axis=0))
        text = np.searchsorted(starts, begin, side="right") - 1
        for k in range(out.shape[1]):
            out[offset : offset + len(some), k] = np.bincount(text, sums[same, k], minlength=len(some))
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)


def sample_labelled(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``texts`` labelled texts, at most, in equal parts for each language."""
    labelled = labelled.select("doc_id", "text", "lang")
    counts = labelled.where("lang is not null").groupBy(F.col("lang").alias("known")).agg(F.count("*").alias("n"))
    languages = F.greatest(F.lit(1), F.lit(counts.count()))
    place = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 30)) / float(1 << 30)
    drawn = labelled.join(counts, F.col("lang") == F.col("known")).where(place * F.col("n") * languages < texts)
    return drawn.select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"), "lang").limit(2 * texts)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, learnt from ``doc_id``, ``text`` and ``lang`` of ``labelled``."""
    sample = [r for r in sample_labelled(labelled).collect() if r.text]
    network = fit_network([r.text for r in sample], [r.lang for r in sample])
    given = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*given.value.languages, UNKNOWN], object)
        for batch in batches:
            shares = document_probabilities(given.value, utf8(batch.column("text")))
            shares = np.concatenate((shares, np.full((len(shares), 1), 1e-12)), axis=1)
            lettered = np.array([any(map(str.isalpha, t.as_py())) for t in batch.column("text")], bool)
            best = np.where(lettered, shares.argmax(axis=1), len(names) - 1)
            score = np.where(best < len(names) - 1, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return keyed_texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
