"""The trained models: gradients and marginals against direct computation, and held-out accuracy."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import language_id, toxicity
from tests.llm.made import documents, table


def test_gradients_match_finite_differences():
    random = np.random.default_rng(1)
    network = language_id.Network.new(["de", "en", "fr"], random)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    codes = random.integers(97, 103, (5, 4)).astype(np.uint8)
    filled = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    truth = np.array([0, 1, 2, 1])

    def loss():
        shares = network.labels(codes, filled)
        return -(np.log(shares[:, np.arange(4), truth]) * filled).sum() / filled.sum()

    slopes = network.gradients(codes, filled, truth)
    for name, weights in network.weights.items():
        places = np.argwhere(np.abs(slopes[name]) > 1e-4)
        for place in map(tuple, places[:: max(1, len(places) // 5)]):
            before = weights[place]
            weights[place] = before + 1e-3
            above = loss()
            weights[place] = before - 1e-3
            below = loss()
            weights[place] = before
            assert abs((above - below) / 2e-3 - slopes[name][place]) < 1e-4, (name, place)


def test_languages_of_held_out_documents(spark):
    docs = table(spark, "sf0.01", "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, docs.where(~held_out)).alias("f").join(docs.where(held_out), "doc_id")
    lettered = found.where("lang is not null and text rlike '[a-zA-Z].*[a-zA-Z]' and f.lang_pred <> 'und'")
    right, total = lettered.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.93, right / total


def test_texts_without_letters_are_unknown(spark):
    texts = ["12 34 !?", "", None, "der Hund und die Katze", "the dog and the cat", "10 ² ½"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 4, "de").otherwise("en"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, docs).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 6)] == ["und"] * 4
    assert found[4].lang_pred == "de" and found[5].lang_pred == "en" and 0 <= found[4].score <= 1


def test_marginals_match_enumeration():
    random = np.random.default_rng(2)
    scores, changes = random.normal(size=(5, 3)), random.normal(size=(2, 2))
    filled = np.arange(5)[:, None] < np.array([5, 2, 4])
    found, _ = toxicity.marginals(scores, filled, changes)
    for c, size in enumerate((5, 2, 4)):
        weights = {}
        for path in product((0, 1), repeat=size):
            energy = sum(scores[t, c] * s for t, s in enumerate(path)) + sum(changes[a, b] for a, b in zip(path, path[1:]))
            weights[path] = np.exp(energy)
        for t in range(size):
            exact = sum(w for p, w in weights.items() if p[t]) / sum(weights.values())
            assert abs(found[t, c] - exact) < 1e-9
        assert not found[size:, c].any()


def test_toxicity_of_held_out_documents(spark):
    docs, labels = table(spark, "sf0.1", "documents"), table(spark, "sf0.1", "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = toxicity.score_toxicity(docs, docs.where(~held_out), labels).join(labels, "doc_id").where(held_out).where("toxic is not null")
    rows = [(r.score >= 0.5, r.toxic == 1) for r in found.select("score", "toxic").collect()]
    true = sum(a and b for a, b in rows)
    precision, recall = true / max(1, sum(a for a, _ in rows)), true / max(1, sum(b for _, b in rows))
    assert precision > 0.85 and recall > 0.85, (precision, recall)


def test_toxic_spans_lie_on_the_words(spark):
    # Made-up insults: invented words stand in for real ones.
    words = [f"{a}{b}" for a in "bcdfg" for b in ("ald", "end", "ing", "ost", "ump", "yrn", "ark", "elm")]
    insults = [f"Ärger: you {a} blorgface {b} and go" for a, b in zip(words, words[1:] + words)]
    clean = [f"Später we {a} the garden {b} and go" for a, b in zip(words, words[2:] + words)]
    docs = documents(spark, insults + clean)
    labels = docs.select("doc_id", (F.col("doc_id") <= len(insults)).cast("int").alias("toxic"))
    rows = toxicity.score_toxicity(docs, docs, labels).join(docs.select("doc_id", "text"), "doc_id").collect()
    for r in rows:
        marked = " ".join(r.text[s.start : s.end] for s in r.spans)
        assert (r.score >= 0.5) == (r.doc_id <= len(insults)) == bool(marked), (r.text, r.score, marked)
