"""Turns raw documents into token ids for training, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns what goes on.  ``run`` writes each
result to the shared checkpoint folder as Parquet and reads it again, so later stages never
repeat earlier ones.  All stages but the last return the columns of ``docs``, whatever these
are.  An empty table passes through.  Every row is a document of its own, also where ids are
missing or repeated: stages store their input with a key for each row, and decide by that key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, line_dedup, pieces, quality, simhash
from fleetlens.llm.text import read_table, stored


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents, stored as ``whole_row`` with a number of their own in ``row_key``."""
    return stored(docs.select(F.struct("*").alias("whole_row"), F.monotonically_increasing_id().alias("row_key")))


def _texts(rows: DataFrame, key: Column) -> DataFrame:
    """What the operators read, with a key in place of the id."""
    return rows.select(key.alias("doc_id"), "whole_row.text", "whole_row.lang", "whole_row.source")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is in the only column of ``kept``."""
    return rows.join(kept.toDF("row_key"), "row_key", "left_semi").select("whole_row.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    rows = _keyed(docs)
    return _only(rows, quality.judge_documents(_texts(rows, F.col("row_key"))).where("kept").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without lines that match an earlier line; a document left without lines stays, empty."""
    return line_dedup.remove_lines_of_rows(_keyed(docs).select("whole_row", F.xxhash64("row_key").alias("same")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near duplicates, only the document with the smallest id; one without an id comes last."""
    rows = _keyed(docs)
    doc_id = F.col("whole_row.doc_id")
    order = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), F.col("row_key").alias("row_key"))
    found = simhash.near_duplicates(_texts(rows, order), simhash.SHINGLE_WORDS)
    return _only(rows, found.where("doc_id = component_id").select("doc_id.row_key"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that hold a passage of a benchmark item."""
    rows = _keyed(docs)
    found = decontamination.match_benchmark(_texts(rows, F.col("row_key")), read_table(spark, tables_dir, "benchmark"))
    return _only(rows, found.where("size(hits) = 0").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
