"""Repeated lines across a corpus, by an exact set-similarity join.

A line stands for its set of words (lower-cased in ASCII).  A line of at least ``MIN_WORDS``
words, repeated ones included, or ``MIN_CHARACTERS`` characters is removed if an earlier one, in
the order of ``doc_id`` and line number, has a Jaccard similarity of ``SIMILARITY`` or more with
it.  Shorter lines always stay.  White space between words counts as one character, and a
Chinese, Japanese or Korean character as three, as it says about as much as three letters.

Equal sets are first joined into one, stored with one of its lines; sets of up to three words can match
no others.  The words of each set are ordered by rarity in these lines.  Two similar sets share a
word among the first fifth (prefix filter), so sets are listed under those words only, and not under
words that occur once.  Along each list, a set is compared with earlier ones by length, by the places
of the shared word, and by the least number of words in which they must differ: each set carries, for
128 classes of words, whether it has an odd number of them.  What passes is verified on the words
themselves.  Texts are read once to find the sets, and once to cut them.

A text keeps its short lines and those where a set without an earlier match comes first.

A set needs one earlier match, not all of them.  So each list hands on a few
candidates of a set, and compares it with a bounded number of earlier sets.  The few sets that had
more to compare, and match none of their candidates, are then joined with their whole lists.  Groups of thousands of
near copies thus give a few pairs for each line.

Defined results: a NULL or empty text stays as it is.  Rows that repeat a ``doc_id`` and text
are one document and are treated alike, unless the caller tells rows apart; documents without an
id come first.  A text keeps
its other lines in order, and is empty if none is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType

from fleetlens.llm.rarity import KeyFilter, bucket_counts, bucket_of
from fleetlens.llm.text import NOT_SPACE, groups, joined, mixed, span_hashes, spans, stored, temporary_tables, utf8

MIN_WORDS = 5
MIN_CHARACTERS = 30
SIMILARITY = 0.8  # the integer bounds below hold for this value: 4/5, and 4/9 of both lengths
# What one list does for a set before the set is left to the comparison with whole lists.  A candidate
# that differs by half of what is allowed, or less, is likely to match and counts as ``CLOSE`` others.
EARLIER = 2048
HANDED_ON = 64
CLOSE = 16

# Characters that the first byte of one counts as; U+3000 to U+DFFF and U+10000 to U+3FFFF count as three.
_WIDTH = np.ones(256, np.uint8)
_WIDTH[0x80:0xC0] = 0
_WIDTH[[*range(0xE3, 0xEE), 0xF0]] = 3


def _sums(values: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values, each up to the next of some places."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[upto], prepend=0)


class _Lines:
    """Where the lines and words of some texts are, and which lines are long enough to compare."""

    def __init__(self, texts: list[bytes]):
        self.data, starts = joined(texts)
        self.begin, self.end = spans(self.data, NOT_SPACE)
        breaks = np.flatnonzero(self.data == 10)
        upto = np.searchsorted(self.begin, breaks)
        words = np.diff(upto, prepend=0)
        self.line_of_word = np.repeat(np.arange(len(breaks)), words)
        # Bytes of the words with a space between; those beyond ASCII count for less or more than one character.
        beyond = np.flatnonzero(self.data >= 0x80)
        characters = _sums(self.end - self.begin + 1, upto) - 1
        characters += _sums(_WIDTH[self.data[beyond]].astype(np.int64) - 1, np.searchsorted(beyond, breaks))
        self.long = (words >= MIN_WORDS) | (characters >= MIN_CHARACTERS)
        self.breaks = breaks
        self.text = np.searchsorted(starts, breaks, side="right") - 1
        self.number = np.arange(len(breaks)) - np.searchsorted(breaks, starts)[self.text]


class _Sets:
    """The sets of words of all long lines of some texts."""

    def __init__(self, texts: list[bytes], same: np.ndarray):
        lines = _Lines([t.lower() for t in texts])
        used = lines.long[lines.line_of_word]
        words, line = span_hashes(lines.data, lines.begin[used], lines.end[used]), lines.line_of_word[used]
        # By line, then by as much of the hash as fits beside it.
        bits = np.uint64(max(1, len(lines.long).bit_length()))
        order = np.argsort((line.astype(np.uint64) << (np.uint64(64) - bits)) | (words >> bits), kind="stable")
        words, line = words[order], line[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
        self.words, line = words[new], line[new]
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.size = np.diff(self.first, append=len(line))
        sums = np.add.reduceat(mixed(self.words ^ np.uint64(0x5851F42D4C957F2D)), self.first) if len(line) else self.words
        self.key = mixed(sums + self.size.astype(np.uint64))
        line = line[self.first]
        self.text, self.line = lines.text[line], lines.number[line]
        self.line_end = lines.breaks[line]
        self.line_start = np.concatenate(([0], lines.breaks + 1))[line]
        self.data = lines.data
        self.same = same[self.text]


def _scan(docs: DataFrame, columns: str, build: Callable[[_Sets], tuple[np.ndarray, list]]) -> DataFrame:
    """Rows made from the sets of all long lines.

    ``build`` returns which set each row comes from, and its columns after ``doc_id``."""
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = batch.column("same").to_numpy()
            for offset, some in groups(utf8(batch.column("text"))):
                sets = _Sets(some, same[offset : offset + len(some)])
                row, arrays = build(sets)
                ids = batch.column("doc_id").take(pa.array(offset + sets.text[row]))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, arrays)], names)

    return docs.select("doc_id", "same", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def _first_lines(docs: DataFrame) -> DataFrame:
    """The ``key`` of each set, where it comes ``first``, and the ``text`` of one of its lines, lower-cased.

    Sets come in the order of their first ``doc_id`` and line, then of their keys, in lists and comparisons
    alike.  Sets of up to three words are not compared, so their text is NULL."""

    def lines(sets: _Sets) -> tuple[np.ndarray, list]:
        data = sets.data.tobytes()
        ends = zip(sets.line_start.tolist(), sets.line_end.tolist(), (sets.size > 3).tolist())
        text = pa.array([data[a:b] if compared else None for a, b, compared in ends], pa.string())
        return np.arange(len(sets.key)), [sets.same, sets.line.astype(np.int32), sets.key.view(np.int64), text]

    found = _scan(docs, "same long, line int, key long, text string", lines)
    return found.groupBy("key").agg(F.min(F.struct("doc_id", "line", "same")).alias("first"), F.first("text").alias("text"))


def _compared(first: DataFrame) -> DataFrame:
    """The sets that can match others: ``key``, ``text``, ``doc_id`` and ``line``."""
    return first.where("text is not null").select("key", "text", "first.doc_id", "first.line")


def _words(texts: list[bytes]) -> Iterator[np.ndarray]:
    for _, some in groups(texts):
        data, _ = joined(some)
        yield span_hashes(data, *spans(data, NOT_SPACE))


def _with_any(batch: pa.RecordBatch, wanted: KeyFilter) -> pa.RecordBatch:
    """The rows of a batch whose text may hold a wanted word."""
    found = np.zeros(batch.num_rows, bool)
    for offset, some in groups(utf8(batch.column("text"))):
        data, starts = joined(some)
        begin, end = spans(data, NOT_SPACE)
        held = begin[wanted.may_hold(span_hashes(data, begin, end))]
        found[offset + np.searchsorted(starts, held, side="right") - 1] = True
    return batch.filter(pa.array(found))


def _lists(sets: DataFrame, counts: Broadcast, only: KeyFilter | None = None) -> DataFrame:
    """Sets under each word of their prefix that may occur elsewhere; ``at`` is the word's place in the set.

    Half of a word's hash is enough: lists that share a number only give more to compare."""
    wanted = sets.sparkSession.sparkContext.broadcast(only)
    columns = "line int, size int, at int, key long, odd_a long, odd_b long, word int"
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted.value is not None:
                batch = _with_any(batch, wanted.value)
            for offset, some in groups(utf8(batch.column("text"))):
                found = _Sets(some, np.zeros(len(some), np.int64))
                words, first, size, text = found.words, found.first, found.size, found.text
                if wanted.value is not None:
                    listed = np.logical_or.reduceat(wanted.value.may_hold(words), first)
                    if not listed.any():
                        continue
                    words, size, text = words[np.repeat(listed, size)], size[listed], text[listed]
                    first = np.cumsum(size) - size
                bit, half = np.uint64(1) << (words & np.uint64(63)), (words >> np.uint64(6)) & np.uint64(1)
                odd = [np.bitwise_xor.reduceat(bit * (half == i), first).view(np.int64) for i in (0, 1)]
                held = counts.value[bucket_of(words)]
                # The words of a set are in the order of their hashes, which decides between equally rare ones.
                order = np.argsort((np.repeat(np.arange(len(size)), size) << 40) + np.minimum(held, (1 << 40) - 1), kind="stable")
                prefix = size - (4 * size + 4) // 5 + 1
                row = np.repeat(np.arange(len(size)), prefix)
                at = np.arange(len(row)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
                index = order[first[row] + at]
                kept = held[index] > 1
                if wanted.value is not None:
                    kept &= wanted.value.may_hold(words[index])
                row, at, word = row[kept], at[kept], (words[index[kept]] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                doc_id, line, key = (batch.column(c).take(pa.array(offset + text[row])) for c in ("doc_id", "line", "key"))
                small = [pa.array(x.astype(np.int32)) for x in (size[row], at)]
                yield pa.RecordBatch.from_arrays([doc_id, line, *small, key, *(pa.array(x[row]) for x in odd), pa.array(word)], names)

    texts = sets.select("doc_id", "line", "key", "text")
    return texts.mapInArrow(run, f"doc_id {sets.schema['doc_id'].dataType.simpleString()}, {columns}")


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``rows`` rows, as each step along the lists has a cost of its own."""
    some = []
    for batch in batches:
        some.append(batch)
        if sum(b.num_rows for b in some) >= rows:
            yield pa.Table.from_batches(some)
            some = []
    if some:
        yield pa.Table.from_batches(some)


def _word_and_id(listed: DataFrame) -> Column:
    """The word and, where ids are whole numbers, the id as far as it fits beside it.

    Rows sorted by one such number first seldom need their other columns compared."""
    word = F.shiftleft(F.col("word").cast("long"), 32)
    if not isinstance(listed.schema["doc_id"].dataType, IntegralType):
        return word
    return word + F.greatest(F.lit(0), F.least(F.lit((1 << 32) - 1), F.coalesce("doc_id", F.lit(0))))


def _first_candidates(listed: DataFrame) -> DataFrame:
    """Pairs (key, earlier) with the share of words in which they seem to ``differ``, and the ``word`` of their list.

    ``earlier`` is NULL for a set with more to compare in that list.  No comparison is lost: such a set goes on to ``_pairs_in_whole_lists``, unless one of its pairs matches."""
    names = ("word", "key", "size", "at", "odd_a", "odd_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * (len(names) + 1)  # the end of the list that the last batch ended in
        for batch in _gathered(batches):
            numbers = batch.column("numbers").combine_chunks().flatten().to_numpy().reshape(-1, len(names))
            new = [*numbers.T, np.zeros(batch.num_rows, np.int64)]
            word, key, size, at, odd_a, odd_b, rank = (np.concatenate(p) for p in zip(held, new))
            known = len(held[0])
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            own = np.arange(len(word)) - np.repeat(starts, np.diff(np.concatenate((starts, [len(word)]))))
            # Ranks go on from those of the list's held end.
            before = int(rank[0]) if known else 0
            rank = own + np.where(word == word[0], before, 0)
            handed = np.zeros(len(word), np.int64)
            later, earlier, apart = [], [], []
            active = np.flatnonzero((own > 0) & (np.arange(len(word)) >= known))
            for back in range(1, EARLIER + 1):
                active = active[(own[active] >= back) & (handed[active] < HANDED_ON)]
                if not len(active):
                    break
                # Most pairs fail by their lengths, so the rest is computed for few.
                mine, other = size[active], size[active - back]
                x = active[(5 * mine >= 4 * other) & (5 * other >= 4 * mine)]
                y = x - back
                both = size[x] + size[y]
                # A similar pair is found in the list of its first common word, so words before it are not shared.
                shared = np.minimum(size[x] - at[x], size[y] - at[y])
                differ = sum(np.bitwise_count((odd[x] ^ odd[y]).view(np.uint64)).astype(np.int64) for odd in (odd_a, odd_b))
                found = (9 * shared >= 4 * both) & (9 * differ <= both)
                x, y, differ, both = x[found], y[found], differ[found], both[found]
                later.append(x)
                earlier.append(key[y])
                apart.append(differ / both)
                handed[x] += np.where(18 * differ <= both, CLOSE, 1)
            more = (handed >= HANDED_ON) | (rank > EARLIER)
            more[:known] = False
            more = np.flatnonzero(more)
            missing = np.repeat([False, True], [sum(map(len, earlier)), len(more)])
            later, earlier, apart = (np.concatenate(a) for a in ([*later, more], [*earlier, key[more]], [*apart, np.ones(len(more))]))
            last = slice(max(int(starts[-1]), len(word) - EARLIER), len(word))
            held = [a[last] for a in (word, key, size, at, odd_a, odd_b, rank)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[later]), pa.array(earlier, mask=missing), pa.array(apart), pa.array(word[later].astype(np.int32))],
                ["key", "earlier", "differ", "word"],
            )

    ordered = listed.repartition("word").sortWithinPartitions(_word_and_id(listed), "doc_id", "line", "key")
    # One column of all numbers reaches Python sooner, as Spark measures every column after each row.
    numbers = F.array(*(F.col(c).cast("long") for c in names)).alias("numbers")
    return ordered.select(numbers).mapInArrow(run, "key long, earlier long, differ double, word int")


def kept_lines(docs: DataFrame) -> DataFrame:
    """Places of the long lines without an earlier match: ``doc_id``, ``same`` and ``line``.

    ``same`` is a hash in ``docs``, equal for rows that are one document."""
    with temporary_tables(docs.sparkSession):
        return stored(_sets_without_match(docs), lasting=True)


def _sets_without_match(docs: DataFrame) -> DataFrame:
    docs = docs.where("text is not null").select("doc_id", "same", "text")
    first = stored(_first_lines(docs))
    sets = _compared(first)
    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(sets, _words))

    candidates = stored(_first_candidates(_lists(sets, counts)))
    pairs = candidates.where("earlier is not null").select("key", "earlier", "differ")
    texts = stored(_texts_of(sets, pairs))
    # One match is enough, so the likeliest pair of each set comes first and the others only where it fails.
    matched = stored(_similar_pairs(texts, pairs.groupBy("key").agg(F.min_by("earlier", "differ").alias("earlier"))))
    matched = stored(matched.union(_similar_pairs(texts, pairs.join(matched, "key", "left_anti").select("key", "earlier"))))
    rest = stored(candidates.where("earlier is null").select("key", "word").distinct().join(matched, "key", "left_anti"))
    if not rest.isEmpty():
        matched = matched.union(_verified(sets, _pairs_in_whole_lists(sets, counts, rest)))
    return first.join(matched, "key", "left_anti").select("first.doc_id", "first.same", "first.line")


def _pairs_in_whole_lists(sets: DataFrame, counts: Broadcast, rest: DataFrame) -> DataFrame:
    """The sets in ``rest``, each with every earlier set that passes the filters in one of their lists.

    If ``rest`` has a ``word`` beside the ``key``, only these lists of a set are searched."""
    x = stored(_lists(sets.join(rest, "key", "left_semi"), counts).join(rest, rest.columns, "left_semi"))
    word = x.select(F.shiftleft(F.col("word").cast("long"), 32).alias("word"))
    y = _lists(sets, counts, KeyFilter.of(word, "word"))
    y = y.select("word", *(F.col(c).alias(f"earlier_{c}") for c in ("key", "size", "at", "odd_a", "odd_b", "doc_id", "line")))
    both = F.col("size") + F.col("earlier_size")
    shared = F.least(F.col("size") - F.col("at"), F.col("earlier_size") - F.col("earlier_at"))
    differ = [F.bit_count(F.col(odd).bitwiseXOR(F.col(f"earlier_{odd}"))) for odd in ("odd_a", "odd_b")]
    pairs = (
        x.join(y, "word")
        .where(5 * F.least("size", "earlier_size") >= 4 * F.greatest("size", "earlier_size"))
        .where(9 * shared >= 4 * both)
        .where(9 * (differ[0] + differ[1]) <= both)
        .where(F.struct("earlier_doc_id", "earlier_line") <= F.struct("doc_id", "line"))
        .where("key <> earlier_key")
    )
    return pairs.select("key", F.col("earlier_key").alias("earlier")).distinct()


def _texts_of(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Text and ``place`` of the sets in some pairs."""
    either = pairs.select("key").union(pairs.select("earlier")).distinct()
    return sets.join(either, "key", "left_semi").select("key", "text", F.struct("doc_id", "line", "key").alias("place"))


@F.pandas_udf(BooleanType())
def _similar(texts: pd.Series, others: pd.Series) -> pd.Series:
    """Whether the sets of words of two lines are similar."""
    pairs = ((set(a.split()), set(b.split())) for a, b in zip(texts, others))  # bytes are split at ASCII white space only
    return pd.Series([9 * len(a & b) >= 4 * (len(a) + len(b)) for a, b in pairs], dtype=bool)


def _similar_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keys of sets that are similar to the other set of a pair, if that one comes first."""
    x, y = (texts.toDF(c, f"{c}_text", f"{c}_place") for c in ("key", "earlier"))
    both = pairs.join(x, "key").join(y, "earlier").where("earlier_place < key_place")
    return both.where(_similar(F.col("key_text").cast("binary"), F.col("earlier_text").cast("binary"))).select("key").distinct()


def _verified(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``_similar_pairs`` for pairs of any sets."""
    pairs = stored(pairs)
    return _similar_pairs(stored(_texts_of(sets, pairs)), pairs)


@F.pandas_udf(StringType())
def _without_others(texts: pd.Series, kept: pd.Series) -> pd.Series:
    """Each text with its short lines and the long ones that are kept."""
    out = texts.to_numpy(object, copy=True)
    others = []  # lines that go if they are long
    for i, (text, stay) in enumerate(zip(out, kept)):
        stay = () if stay is None else set(stay)
        others += [(i, n, line.encode()) for n, line in enumerate((text or "").split("\n")) if line and n not in stay]
    gone = defaultdict(set)
    for offset, some in groups([line for _, _, line in others]):
        for at in np.flatnonzero(_Lines(some).long).tolist():
            i, n, _ = others[offset + at]
            gone[i].add(n)
    for i, numbers in gone.items():
        out[i] = "\n".join(line for n, line in enumerate(out[i].split("\n")) if n not in numbers)
    return pd.Series(out, dtype=object)


def remove_lines_of_rows(rows: DataFrame) -> DataFrame:
    """The documents in ``whole_row`` without lines that have an earlier match; see ``kept_lines`` for ``same``."""
    kept = kept_lines(rows.select("whole_row.doc_id", "same", "whole_row.text"))
    kept = kept.groupBy("doc_id", "same").agg(F.collect_set("line").alias("lines")).toDF("kept_id", "kept_same", "kept_lines")
    same = F.col("whole_row.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("same") == F.col("kept_same"))
    text = _without_others("whole_row.text", "kept_lines")
    names = rows.schema["whole_row"].dataType.names
    return rows.join(kept, same, "left").select(*(text.alias(c) if c == "text" else F.col(f"whole_row.`{c}`") for c in names))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without lines that have an earlier match."""
    return remove_lines_of_rows(docs.select(F.struct("*").alias("whole_row"), F.xxhash64("doc_id", "text").alias("same")))
