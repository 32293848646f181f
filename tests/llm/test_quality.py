"""Text counts against plain loops, and robust outliers on made-up sources."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from fleetlens.llm import quality
from tests.llm.made import SCHEMA, documents, noise, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_loops(spark):
    texts = noise(["a", "b ", " c", "é ", "\n", "\t", "# ", "x y z ", "\x0b", " ", "\x00", "same line again here\n"], 1500, 60)
    texts += [r.text or "" for r in table(spark, "sf0.001", "documents").collect()] + ["w " * 200_000]
    rows = {r.doc_id: r for r in quality.judge_documents(documents(spark, texts)).collect()}
    wrong = []
    for i, t in enumerate(texts, 1):
        expected, r = _plain(t), rows[i]
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        if tuple(r[c] for c in quality.COUNTS[:5]) != expected or r.base_failed != failed or (failed and r.kept):
            wrong.append((t[:60], expected, r))
    assert not wrong, wrong[:2]


def test_outliers_go_and_ordinary_texts_stay(spark):
    source = random.Random(5)
    common = ["wind", "turns", "the", "large", "rotor", "slowly", "over", "green", "hills", "today"]
    prose = [" ".join(source.choices(common, k=source.randint(30, 200))).capitalize() + "." for _ in range(400)]
    odd = ["|".join(source.choices(common, k=5)) + " # $ % & " * 30 for _ in range(8)]
    odd = [" ".join(f"{w}#{source.random()}" for w in o.split()) for o in odd]
    rows = [(i, t, "en", "a" if i % 3 else None) for i, t in enumerate(prose + odd)]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(kept[i] for i in range(400)) >= 398
    assert not any(kept[i] for i in range(400, 408))


def test_estimates_of_groups_of_any_size_match_numpy(spark):
    source = np.random.default_rng(2)
    names, size = [f"x{i}" for i in range(len(quality.FLOORS))], len(quality.FLOORS)
    groups = {("a", "en"): 400, ("b", "en"): 10, ("c", "en"): 1, ("d", "de"): 90}
    rows = {part: source.normal(i, 0.3, (n, size)) for i, (part, n) in enumerate(groups.items())}
    vectors = spark.createDataFrame([(*part, *map(float, x)) for part, xs in rows.items() for x in xs], ["part", "language", *names])

    def at(values, share):
        return np.sort(values, axis=0)[max(math.ceil(share * len(values)) - 1, 0)]

    floor = np.diag(np.square(quality.FLOORS))
    centre = {p: at(x, 0.5) for p, x in rows.items()}
    inverse = {p: np.diag(1 / (((at(x, 0.75) - at(x, 0.25)) / 1.349) ** 2 + np.diag(floor))) for p, x in rows.items()}
    for _ in range(quality.STEPS):
        core = {}
        for part, x in rows.items():
            d = np.einsum("ni,ij,nj->n", x - centre[part], inverse[part], x - centre[part])
            core[part] = x[d <= at(d, quality.CORE_SHARE)]

        def blend(x, wider):
            share = len(x) / (len(x) + quality.PRIOR_TEXTS)
            return tuple(share * own + (1 - share) * wide for own, wide in zip((x.mean(axis=0), np.cov(x.T, bias=True)), wider))

        corpus = np.concatenate(list(core.values()))
        corpus = corpus.mean(axis=0), np.cov(corpus.T, bias=True)
        for part in rows:
            language = blend(np.concatenate([x for p, x in core.items() if p[1] == part[1]]), corpus)
            centre[part], spread = blend(core[part], language)
            inverse[part] = np.linalg.inv(spread * quality.CORE_FACTOR + floor)
    for row in quality.robust_estimates(vectors).collect():
        part = row.part, row.language
        assert np.allclose(row.centre, centre[part]) and np.allclose(row.inverse, inverse[part].ravel())
