"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

from fleetlens.llm.periodic_runs import find_runs
from tests.llm.made import documents


def plain_runs(words):
    """All runs by comparing words ``q`` apart, for every ``q``."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for at, equal in enumerate(same):
            if equal and start is None:
                start = at
            elif not equal and start is not None:
                length = at + q - start
                stretch = words[start : at + q]
                shorter = any(stretch[r:] == stretch[: length - r] for r in range(1, q))
                if length >= max(6, 4 * q) and not shorter:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def expected(text):
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w] if text else []
    runs = plain_runs(words)
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def found(spark, texts):
    rows = find_runs(documents(spark, texts)).orderBy("doc_id").collect()
    return [([tuple(r) for r in row.runs], row.collapsed) for row in rows]


def test_runs_equal_a_plain_search(spark):
    source = random.Random(5)
    texts = []
    for _ in range(400):
        unit = source.choices("abc", k=source.randint(1, 5))
        words = source.choices("abcdef", k=source.randint(0, 8)) + unit * source.randint(1, 9) + source.choices("ab", k=source.randint(0, 20))
        texts.append(source.choice([" ", "  ", "\n", "\t"]).join(words) + source.choice(["", " "]))
    assert found(spark, texts) == [expected(t) for t in texts]


def test_odd_texts(spark):
    texts = [None, "", " \n ", "no repeats here", "é " * 7, "one two " * 50_000, "one two " * 3]
    got = found(spark, texts)
    assert got[:4] == [([], ""), ([], ""), ([], ""), ([], "no repeats here")]
    assert got[4:] == [([(0, 7, 1)], "é"), ([(0, 100_000, 2)], "one two"), ([], "one two one two one two")]


def test_equal_texts_and_equal_ids_stand_for_themselves(spark):
    docs = documents(spark, ["x " * 6] * 3).selectExpr("1L as doc_id", "text", "'a' as runs")
    assert [len(r.runs) for r in find_runs(docs).collect()] == [1, 1, 1]
    assert find_runs(docs.limit(0)).count() == 0
