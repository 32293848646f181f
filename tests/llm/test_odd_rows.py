"""Every operator and pipeline stage on empty tables, odd rows and tables with clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import decontamination, language_id, line_dedup, personal_data, pieces, quality, secret_scan, simhash, token_counts, toxicity
from tests.llm.made import SCHEMA, vocabulary

LINE = "one line with quite a few words that stands in many texts"
ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (None, f"{LINE}\nand text without an id", None, "web"),
    (None, None, None, None),
    (3, f"{LINE}\nshort", "en", "web"),
    (3, f"{LINE}\nshort", "en", "web"),
    (3, "same id, other text, which is not very long either", "de", "web"),
    (4, "x" * 300_000, "en", "web"),
    (5, "\x00   \U0001f600 \n\r\n", "en", "web"),
    (6, "long " * 60_000, "en", "web"),
]
CLASHING = ("same", "key", "word", "line", "print", "root", "hits", "items", "found", "lines", "part", "own", "known", "whole_row", "size", "first", "place", "labelled", "f", "toxic", "chosen", "n")


def _items(spark):
    return spark.createDataFrame([("q1", LINE), (None, LINE), ("q2", None)], "item_id string, text string")


def _labels(spark):
    return spark.createDataFrame([(3, 1), (3, 1), (4, 0), (5, None), (None, 1)], "doc_id long, toxic int")


OPERATORS = {
    "token counts": lambda s, d: token_counts.count_tokens(d, vocabulary(token_counts.TOKENIZER_FILE)),
    "personal data": lambda s, d: personal_data.find_personal_data(d),
    "repeated lines": lambda s, d: line_dedup.remove_repeated_lines(d),
    "secrets": lambda s, d: secret_scan.scan_secrets(d),
    "languages": lambda s, d: language_id.identify_languages(d, d),
    "near duplicates": lambda s, d: simhash.near_duplicates(d),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, d, _labels(s)),
    "quality": lambda s, d: quality.judge_documents(d),
    "benchmark": lambda s, d: decontamination.match_benchmark(d, _items(s)),
    "pieces": lambda s, d: pieces.encode_documents(d, vocabulary(pieces.MODEL_FILE)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, name):
    operator, docs = OPERATORS[name], spark.createDataFrame(ROWS, SCHEMA)
    assert operator(spark, docs.limit(0)).count() == 0
    rows = operator(spark, docs)
    plain = sorted(map(str, rows.collect()))
    assert len(plain) == len(ROWS)
    wide = docs.select("*", *(F.lit(i).alias(c) for i, c in enumerate(CLASHING)))
    assert sorted(map(str, operator(spark, wide).select(*rows.columns).collect())) == plain


def test_repeated_lines_of_odd_rows(spark):
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(ROWS, SCHEMA)).collect()
    texts = sorted((r.doc_id or 0, r.text[:12] if r.text is not None else "-") for r in rows if r.doc_id in (None, 1, 2, 3))
    assert texts == [(0, "-"), (0, LINE[:12]), (1, "-"), (2, ""), (3, "same id, oth"), (3, "short"), (3, "short")]


def _tables(spark, folder):
    _items(spark).write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_rows(spark, scratch_dir, name, stage):
    _tables(spark, scratch_dir)
    docs = spark.createDataFrame(ROWS, SCHEMA).select("*", *(F.lit(i).alias(c) for i, c in enumerate(CLASHING)))
    assert stage(spark, docs.limit(0), scratch_dir).count() == 0
    out = stage(spark, docs, scratch_dir)
    assert out.count() <= len(ROWS)
    if stage is not corpus_pipeline.encode:
        assert out.columns == docs.columns


def test_pipeline(spark, scratch_dir):
    def prose(seed, words=60):
        return " ".join(f"{'abcdefghij'[(seed * 7 + i * i) % 10]}{(seed * 31 + i * 17) % 97}" for i in range(words))

    passage = " ".join(f"item{i}" for i in range(15))
    texts = {1: prose(1), 2: prose(1), 3: prose(2), 4: prose(3) + " " + passage, 5: "too short", 6: prose(4) + "\n" + prose(2), 7: None}
    spark.createDataFrame([(i, t, "en", "web") for i, t in texts.items()], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    # 2 loses its only line, which 1 has too, and stays as an empty text.
    assert sorted(out) == [1, 2, 3, 6] and list(out[2].ids) == [] and all(r.round_trip for r in out.values())


def test_stages_decide_by_row_where_ids_are_missing_or_repeated(spark, scratch_dir):
    _tables(spark, scratch_dir)
    stages = dict(corpus_pipeline.STAGES)
    prose = " ".join(f"{'abcdefghij'[i * i % 10]}{i * 17 % 97}" for i in range(60))
    texts = [prose, prose, "too short", f"{prose} {LINE}"]

    def left(name, ids):
        docs = spark.createDataFrame([(i, t, "en", "web") for i, t in zip(ids, texts)], SCHEMA)
        return sorted(r.text for r in stages[name](spark, docs, scratch_dir).collect())

    for ids in ([None] * 4, [7] * 4):
        assert left("quality rules", ids) == sorted([prose, prose, texts[3]])
        assert left("line dedup", ids).count(prose) + left("line dedup", ids).count(texts[3]) == 1
        assert left("near-duplicate documents", ids).count(prose) == 1
        assert left("benchmark decontamination", ids) == sorted(texts[:3])
