"""Token files against the tokenizer library, and the packed form against its own reading."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import token_files
from fleetlens.llm.text import new_folder
from tests.llm.made import documents, noise, vocabulary

PARTS = ["the ", "The", " 123", "é", "漢字", "😀", "\n\n", "   ", "'s", "<|endoftext|>", "zq", "\x00", "．", " ½"]


@pytest.fixture(scope="module")
def definition():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def written(spark, docs, definition):
    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs, definition, path)
    return path, token_files.read_token_files(spark, path)


def test_files_hold_what_the_library_gives(spark, definition):
    texts = [None, "", *noise(PARTS, 300, 60), "a long text " * 40_000]
    _, read = written(spark, documents(spark, texts).repartition(7), definition)
    library, start = Tokenizer.from_str(definition), 0
    for row, text in zip(read.orderBy("doc_id").collect(), texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_frequent_tokens_take_one_byte(spark, definition):
    path, _ = written(spark, documents(spark, ["the cat", "the dog", "the the the"]), definition)
    first = spark.read.parquet(f"{path}/documents").orderBy("doc_id").first()
    assert len(first["bytes"]) == first.n_tokens and bytes(first.control) == b"\x00"


def test_any_rank_comes_back():
    source = np.random.default_rng(0)
    sizes = np.array([0, 1, 2, 3, 4, 5, 0, 1000])
    ranks = (source.integers(0, 1 << 32, sizes.sum(), np.uint32) >> source.integers(0, 32, sizes.sum(), np.uint32)).astype("<u4")
    control, data = token_files.pack(ranks, sizes)
    assert [len(c) for c in control] == [0, 1, 1, 1, 1, 2, 0, 250]
    assert (token_files.unpack(control, data, sizes) == ranks).all()


def test_repeated_and_missing_ids_and_no_documents(spark, definition):
    docs = documents(spark, ["x", "y y", "z"]).withColumn("doc_id", F.when(F.col("text") != "z", 5)).withColumn("start", F.lit("clash"))
    _, read = written(spark, docs, definition)
    assert [r.doc_id for r in read.orderBy("start").collect()] == [None, 5, 5]
    assert read.agg(F.sum("n_tokens")).first()[0] == 7
    assert written(spark, docs.limit(0), definition)[1].count() == 0
