"""The corpus jobs over a folder of tables, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import centroids, decontamination, language_id, line_dedup, marked, personal_data, pieces, quality
from fleetlens.llm import secret_scan, simhash, token_files, toxicity
from fleetlens.llm import token_counts as tokens
from fleetlens.llm.text import new_folder, read_table


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> F.Column:
    """The part of the documents that a row belongs to, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer_file(tokens.TOKENIZER_FILE))


def _digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    counts = [marked.of_kind("spans", k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, marked.base_digest("spans").alias("base_sha256"), marked.as_text("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind."""
    return _digest(personal_data.find_personal_data(read_table(spark, tables_dir, "documents")), personal_data.BASE_KINDS)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind."""
    return _digest(secret_scan.scan_secrets(read_table(spark, tables_dir, "documents")), secret_scan.BASE_KINDS)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that match an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(5) == 0
    found = toxicity.score_toxicity(docs, docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    found = quality.judge_documents(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *quality.COUNTS[:5], "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    found = decontamination.match_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = decontamination.words_hit().cast("long")
    listed = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        listed.alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"), _tokenizer_file(pieces.MODEL_FILE))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to compact files and reports what they hold."""
    path = new_folder(spark, "tokens")
    with open(_tokenizer_file(tokens.TOKENIZER_FILE), encoding="utf-8") as file:
        token_files.write_token_files(read_table(spark, tables_dir, "documents"), file.read(), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding vector."""
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", seed=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
