"""Token ids of a corpus in compact files, in the order of the documents.

A folder written here holds two tables:

- ``vocabulary``: every token id with its rank by frequency in the corpus (0: most frequent).
- ``documents``: one row for each document, in ascending order of ids over all files.  A token is
  stored as its rank, in as few whole bytes as the rank needs, lowest byte first, in ``bytes``.
  ``control`` has two bits for each token, its number of bytes less one, four tokens to a byte
  from the lowest bits up.  ``shard`` counts the files and ``start`` the tokens before the
  document in its shard.

Readers look up the four lengths of each control byte in a table and find all tokens of many
documents at once.

Defined results: a NULL or empty text has only the end token.  Missing ids come first; documents
that share an id keep the order in which they are read.  An empty table gives empty tables.  A long
text is encoded whole.  Other columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import groups, keyed_texts, stored
from fleetlens.llm.token_counts import PIECES, SPELLING

END_ID = 2
ID = np.dtype("<u4")
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def _byte_strings(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens as bytes with their ids, and special tokens, of a byte-level tokenizer file.

    Merging by the smallest id is merging by the file's own order only if ids follow that order."""
    read = json.loads(definition)
    vocabulary = read["model"]["vocab"]
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in read["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of merges")
    to_byte = {chr(spelled): byte for byte, spelled in SPELLING.items()}
    special = {token["content"]: token["id"] for token in read["added_tokens"]}
    plain = {bytes(to_byte.get(c, ord(c) & 255) for c in token): i for token, i in vocabulary.items() if token not in special}
    return plain, special


@lru_cache(maxsize=1)
def _encoder(definition: str) -> tiktoken.Encoding:
    plain, special = _byte_strings(definition)
    return tiktoken.Encoding("corpus", pat_str=PIECES.pattern, mergeable_ranks=plain, special_tokens=special)


def id_type(definition: str, end_id: int = END_ID) -> np.dtype:
    """The smallest unsigned integers, lowest byte first, that hold all ids of a tokenizer file."""
    plain, special = _byte_strings(definition)
    return np.min_scalar_type(max(end_id, *plain.values(), *special.values())).newbyteorder("<")


def encode_texts(docs: DataFrame, definition: str, kind: np.dtype, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of each text and ``end_id``, as integers of type ``kind``."""
    given = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(given.value), np.array([end_id], kind).tobytes()
        for batch in batches:
            ids = [encoder.encode_to_numpy(text.as_py(), allowed_special="all").astype(kind).tobytes() + end for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return keyed_texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def frequency_ranks(encoded: DataFrame, kind: np.dtype) -> np.ndarray:
    """Ids by frequency, the most frequent first; equally frequent ones by id.

    Each task sends one count for each id it met, so the vocabulary bounds what is moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for _, ids in groups(batch.column("ids").to_pylist()):
                new = np.bincount(np.frombuffer(b"".join(ids), kind))
                if len(new) > len(counts):
                    new, counts = counts, new.astype(np.int64)
                counts[: len(new)] += new
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(counts[met], pa.int64())], ["id", "uses"])

    counts = encoded.select("ids").mapInArrow(run, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    return np.array([i for i, _ in sorted(counts.collect(), key=lambda r: (-r[1], r[0]))], ID)


def pack(ranks: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of documents with ``sizes`` tokens each."""
    width = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype(ID).view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]].tobytes()
    ends = np.concatenate(([0], np.cumsum(sizes)))
    cuts = np.concatenate(([0], np.cumsum(width, dtype=np.int64)))[ends].tolist()
    control_sizes = -(-sizes // 4)
    control_ends = np.concatenate(([0], np.cumsum(control_sizes)))
    codes = np.zeros(4 * control_ends[-1], np.uint8)
    codes[np.arange(len(ranks)) + np.repeat(4 * control_ends[:-1] - ends[:-1], sizes)] = width - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()
    at = control_ends.tolist()
    return [control[a:b] for a, b in zip(at, at[1:])], [data[a:b] for a, b in zip(cuts, cuts[1:])]


def unpack(control: list[bytes], data: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The ranks of all tokens of documents that ``pack`` wrote."""
    width = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].reshape(-1)
    spare = -sizes % 4
    ends = np.cumsum(sizes + spare)
    filled = np.ones(len(width), bool)
    for k in (1, 2, 3):
        filled[ends[spare >= k] - k] = False
    width = width[filled]
    raw = np.frombuffer(b"".join(data) + bytes(3), np.uint8)
    at = np.cumsum(width, dtype=np.int64) - width
    ranks = raw[at].astype(ID)
    for k in (1, 2, 3):
        longer = np.flatnonzero(width > k)
        ranks[longer] |= raw[at[longer] + k].astype(ID) << ID.type(8 * k)
    return ranks


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode every document with a tokenizer file's content and write the folder ``path``."""
    kind = id_type(definition, end_id)
    encoded = stored(encode_texts(docs, definition, kind, end_id).withColumn("row", F.monotonically_increasing_id()))
    by_rank = frequency_ranks(encoded, kind)
    spark = docs.sparkSession
    ranked = spark.createDataFrame(list(enumerate(by_rank.tolist())), "rank long, id long")
    ranked.coalesce(1).write.parquet(f"{path}/vocabulary")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, ID)
    ranks[by_rank] = np.arange(len(by_rank), dtype=ID)
    given = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, shard = 0, TaskContext.get().partitionId()
        for batch in batches:
            for first, ids in groups(batch.column("ids").to_pylist()):
                sizes = np.array([len(i) // kind.itemsize for i in ids])
                control, data = pack(given.value[np.frombuffer(b"".join(ids), kind)], sizes)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(ids)), pa.array([shard] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                    ["doc_id", "shard", "start", "n_tokens", "control", "bytes"],
                )

    ordered = encoded.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shard int, start long, n_tokens long, control binary, bytes binary"
    ordered.select("doc_id", "ids").mapInArrow(run, schema).write.option("compression", "zstd").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``ids``, four bytes each, lowest byte first."""
    packed = spark.read.parquet(f"{path}/documents")
    # One number for each file is all that the start of a shard needs.
    sizes = sorted(packed.groupBy("shard").agg(F.max(F.col("start") + F.col("n_tokens"))).collect())
    offsets = dict(zip([shard for shard, _ in sizes], accumulate([0, *(n for _, n in sizes)])))
    vocabulary = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").select("id").collect()
    given = spark.sparkContext.broadcast((offsets, np.array([i for i, in vocabulary], ID)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, ids_by_rank = given.value
        for batch in batches:
            control, sizes = batch.column("control").to_pylist(), batch.column("n_tokens").to_numpy()
            start = [before[shard] + at for shard, at in zip(batch.column("shard").to_pylist(), batch.column("start").to_pylist())]
            for first, data in groups(batch.column("bytes").to_pylist()):
                part = slice(first, first + len(data))
                ids = ids_by_rank[unpack(control[part], data, sizes[part])].tobytes()
                cuts = np.concatenate(([0], np.cumsum(sizes[part] * ID.itemsize))).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(data)), pa.array(start[part], pa.int64()), pa.array(sizes[part], pa.int64()),
                     pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return packed.mapInArrow(run, f"doc_id {packed.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids binary")
