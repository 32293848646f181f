"""Quality rules: fixed text rules, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics.  For every (language, source) a
minimum-covariance-determinant estimate is found by concentration steps: start from medians
and quartiles, keep the three quarters of the texts nearest to the centre, re-estimate centre
and covariance from them, repeat.  Texts whose Mahalanobis distance exceeds a fixed cut-off
are rejected.  Every step is a grouped aggregate over one narrow stored table, so a source
that holds a third of all texts is summed in many tasks.

A group's centre and covariance are blended with those of its language, and these with those of
the whole corpus, as if ``PRIOR_TEXTS`` texts of the wider group belonged to the narrower one.  So a
source of a few texts is judged mostly by its language, and a large one by itself.

Defined results: a NULL or empty text has no words and fails the fixed rules.  NULL languages
or sources form groups like any other value.  A group in which all texts fail the fixed rules has
no estimate and needs none.  Repeated rows are judged one by one, and an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import (
    NOT_SPACE, groups, joined, keyed_texts, mixed, per_text, run_hashes, span_hashes, spans, stored, utf8,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:"

PRIOR_TEXTS = 60
CORE_SHARE = 0.75
STEPS = 4
# Squared distance beyond which a vector is an outlier.  The statistics have heavier tails than a
# normal distribution, for which 99.9 % of vectors of five would lie below 21.
CUT_OFF = 35.0
# A covariance over the nearest 75 % of normal vectors of length five is too small by this factor.
CORE_FACTOR = 1.41
# Least standard deviation of each statistic, so that a source of uniform texts rejects no small change.
FLOORS = (0.08, 0.10, 0.15, 0.10, 0.08)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
_STATS = [f"x{i}" for i in range(len(FLOORS))]


def _member(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL, _MARK = _member(SYMBOLS), _member(MARKS)
_CAPITAL = _member(bytes(range(0x41, 0x5B)))


def repeated_words(data: np.ndarray, starts: np.ndarray, length: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words that lie in some run of ``length`` words found twice or more in it."""
    begin, end = spans(data, NOT_SPACE)
    text = np.searchsorted(starts, begin, side="right") - 1
    runs = run_hashes(span_hashes(data, begin, end), length)
    whole = text[: len(runs)] == text[length - 1 :] if len(runs) else np.zeros(0, bool)
    keys = mixed(runs + text[: len(runs)].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    ordered = np.sort(keys[whole])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    edge = np.zeros(len(begin) + 1, np.int64)
    if len(twice):
        hit = np.flatnonzero(whole & np.isin(keys, twice))
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + length, -1)
    return np.bincount(text, np.cumsum(edge[:-1]) > 0, minlength=len(starts) - 1).astype(np.int64)


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    parts = []
    for _, some in groups(texts):
        data, starts = joined(some)
        filled = NOT_SPACE[data]
        begin, _ = spans(data, NOT_SPACE)
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in some]
        parts.append(
            (
                np.diff(np.searchsorted(begin, starts)),
                per_text(filled & ((data & 0xC0) != 0x80), starts),
                per_text(_SYMBOL[data], starts),
                np.array([len(x) - len(set(x)) for x in lines]),
                repeated_words(data, starts),
                np.array([len(x) for x in lines]),
                per_text(_CAPITAL[data], starts),
                per_text(_MARK[data], starts),
            )
        )
    return {name: np.concatenate([p[i] for p in parts] or [np.zeros(0)]).astype(np.int64) for i, name in enumerate(COUNTS)}


def count_texts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, language and source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(utf8(batch.column("text")))
            arrays = [batch.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays(
                [*arrays, *(pa.array(counts[c]) for c in COUNTS)], ["doc_id", "lang", "source", *COUNTS]
            )

    kept = keyed_texts(docs, F.col("lang").cast("string"), F.col("source").cast("string"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, source string, "
    return kept.mapInArrow(run, schema + ", ".join(f"{c} long" for c in COUNTS))


def _statistics() -> list[Column]:
    """Statistics of comparable spread; ten words of prior keep short texts near the ordinary."""
    words = F.col("n_words") + 10.0

    def share(part: str, usual: float) -> Column:
        return F.sqrt((F.col(part) + 10.0 * usual) / words)

    return [
        F.log((F.col("word_chars") + 50.0) / words),
        share("n_symbols", 0.0),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 4.0)),
        share("n_capitals", 0.1),
        share("n_marks", 0.15),
    ]


def _distance() -> Column:
    """Squared Mahalanobis distance from the columns ``centre`` and ``inverse``."""
    size = len(_STATS)
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(_STATS)]
    terms = [off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def _moments(frame: pd.DataFrame, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and covariance of each row's count, sums and sums of products."""
    size = len(_STATS)
    n = frame[f"{prefix}n"].to_numpy(float)
    centre = np.array(frame[f"{prefix}first"].tolist(), float).reshape(-1, size) / n[:, None]
    second = np.array(frame[f"{prefix}second"].tolist(), float).reshape(-1, size, size) / n[:, None, None]
    return n, centre, second - centre[:, :, None] * centre[:, None, :]


def blended(own: tuple[np.ndarray, ...], wider: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Estimates (count, centre, covariance) with ``PRIOR_TEXTS`` texts of a wider group added to each."""
    n, centre, spread = own
    weight = n / (n + PRIOR_TEXTS)
    mean = weight[:, None] * centre + (1 - weight)[:, None] * wider[1]
    return n, mean, weight[:, None, None] * spread + (1 - weight)[:, None, None] * wider[2]


def _totals(sums: DataFrame, *keys: str) -> DataFrame:
    size = len(_STATS)
    return sums.groupBy(*keys).agg(
        F.sum("n").alias("wide_n"),
        F.array(*(F.sum(F.col("first")[i]) for i in range(size))).alias("wide_first"),
        F.array(*(F.sum(F.col("second")[i]) for i in range(size * size))).alias("wide_second"),
    )


def _estimates(sums: DataFrame) -> DataFrame:
    """Blended centre and inverse covariance of each group from its count, sums and sums of products."""
    size = len(_STATS)
    floor = np.diag(np.square(FLOORS))
    corpus = _moments(_totals(sums).where("wide_n > 0").toPandas(), "wide_")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            _, centre, spread = blended(_moments(frame), blended(_moments(frame, "wide_"), corpus))
            inverse = np.linalg.inv(spread * CORE_FACTOR + floor)
            yield pd.DataFrame({"part": frame["part"], "language": frame["language"], "centre": list(centre), "inverse": list(inverse.reshape(-1, size * size))})

    with_language = sums.join(_totals(sums, "language"), "language")
    return with_language.mapInPandas(run, "part string, language string, centre array<double>, inverse array<double>")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance for each value of ``part``, a part of a ``language``.

    Everything joined to the vectors is stored first: a row for each group, small enough for Spark to
    send it to the vectors, which stay where they are."""
    size = len(_STATS)
    quartiles = vectors.groupBy("part", "language").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in _STATS))
    spread = [F.pow((F.col(x)[2] - F.col(x)[0]) / 1.349, 2) + f * f for x, f in zip(_STATS, FLOORS)]
    current = quartiles.select(
        "part", "language",
        F.array(*(F.col(x)[1] for x in _STATS)).alias("centre"),
        F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size))).alias("inverse"),
    )
    for _ in range(STEPS):
        current = stored(current)
        near = vectors.join(current.drop("language"), "part").withColumn("d", _distance())
        edge = stored(near.groupBy("part").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("edge")))
        core = near.join(edge, "part").where("d <= edge")
        products = [F.sum(F.col(a) * F.col(b)) for a in _STATS for b in _STATS]
        sums = core.groupBy("part", "language").agg(
            F.count("*").alias("n"), F.array(*(F.sum(x) for x in _STATS)).alias("first"), F.array(*products).alias("second")
        )
        current = _estimates(stored(sums))
    return stored(current)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts of every document with ``base_failed``, ``distance`` (squared) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(count_texts(docs).withColumn("base_failed", failed))
    group = {"part": F.to_json(F.struct("lang", "source")), "language": F.to_json(F.struct("lang"))}
    vectors = counted.where(~F.col("base_failed")).select(*(c.alias(n) for n, c in group.items()), *(x.alias(n) for x, n in zip(_statistics(), _STATS)))
    estimates = robust_estimates(vectors).drop("language")
    judged = counted.withColumns(dict(zip(_STATS, _statistics())) | {"part": group["part"]}).join(estimates, "part", "left")
    distance = F.when(~F.col("base_failed"), _distance())
    kept = ~F.col("base_failed") & F.coalesce(distance <= CUT_OFF, F.lit(True))
    return judged.select("doc_id", "lang", "source", *COUNTS, "base_failed", distance.alias("distance"), kept.alias("kept"))
