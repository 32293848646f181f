"""Secrets in texts: fixed patterns, and a battery of randomness tests for other strings.

A candidate is a long run of encoding characters that mixes letters and digits.  Its encoding
(hexadecimal, base 32, base 36 or base 64) is inferred from its characters.  Three tests ask
whether it could be random in that encoding: chi-squared uniformity over the alphabet, the
number of runs above and below the middle, and the correlation of neighbours.  Strings for
which randomness is rejected are ordinary text.  Rejections follow the Benjamini-Hochberg rule
over the whole corpus, in classes of similar length because longer strings are easier to
reject, so that at most ``FALSE_SHARE`` of the strings let go are expected to be random.
What remains is reported as ``random``.

Defined results: a NULL or empty text has no secrets.  Repeated rows give equal rows, and other
columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.marked import SPANS
from fleetlens.llm.text import keyed_texts, stored

BASE_KINDS = ("assign", "access", "hex")
FALSE_SHARE = 0.05
MIN_CHARACTERS = 20

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % MIN_CHARACTERS)
ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz")
BASE64 = {c: i for i, c in enumerate("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")} | {"-": 62, "_": 63}
_TABLES = [{c: i for i, c in enumerate(e)} for e in ENCODINGS] + [BASE64]

# p-values are kept in tenths of a power of ten, rounded towards 1.
LEAST_STEP = 300


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(string: str) -> float:
    """p-value of the battery: how well the string agrees with uniform random characters."""
    string = string.rstrip("=")
    table = next(t for t in _TABLES if all(c in t for c in string) or t is BASE64)
    values = [table[c] for c in string]
    size, n = 64 if table is BASE64 else len(table), len(values)
    # Uniformity over as many equal parts of the alphabet as leave five expected characters each.
    parts = max(2, min(16, n // 5))
    counts = [0] * parts
    expected = [0.0] * parts
    for v in range(size):
        expected[v * parts // size] += n / size
    for v in values:
        counts[v * parts // size] += 1
    chi = sum((c - e) ** 2 / e for c, e in zip(counts, expected))
    free = parts - 1
    upper = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    uniform = 0.5 * math.erfc(upper / math.sqrt(2))
    high = [2 * v >= size for v in values]
    ones = sum(high)
    runs = 1.0
    if 0 < ones < n:
        mean = 1 + 2 * ones * (n - ones) / n
        spread = (mean - 1) * (mean - 2) / (n - 1)
        runs = _two_sided((1 + sum(a != b for a, b in zip(high, high[1:])) - mean) / math.sqrt(max(spread, 1e-9)))
    middle = sum(values) / n
    square = sum((v - middle) ** 2 for v in values)
    serial = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:])) / square if square else 1.0
    return min(1.0, 3 * min(uniform, runs, _two_sided((serial + 1 / n) * math.sqrt(n))))


def find_strings(text: str) -> tuple[list[tuple], list[tuple]]:
    """Spans of the fixed patterns, and other candidates with length class and p-value step."""
    base = [(m.start(), 0, m.end(), "assign", True) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    base += [(m.start(), 1, m.end(), "access", True) for m in ACCESS.finditer(text)]
    base += [(m.start(), 2, m.end(), "hex", True) for m in HEX.finditer(text)]
    taken = sorted((s[0], s[2]) for s in base)
    others, at = [], 0
    for m in CANDIDATE.finditer(text):
        string = m[0]
        if not (any(c.isdigit() for c in string) and any(c.isalpha() for c in string)):
            continue
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at < len(taken) and taken[at][0] < m.end():
            continue
        step = min(LEAST_STEP, int(-10 * math.log10(max(randomness(string), 1e-300))))
        others.append((m.start(), m.end(), len(string).bit_length(), step))
    return base, others


def rejection_steps(counts: dict[int, dict[int, int]]) -> dict[int, int]:
    """Per length class, the first p-value step at which randomness is rejected."""
    limits = {}
    for length, steps in counts.items():
        total, below = sum(steps.values()), 0
        limit = LEAST_STEP + 1
        for step in sorted(steps, reverse=True):
            below += steps[step]
            if 10 ** (-step / 10) * total <= FALSE_SHARE * below:
                limit = step
        limits[length] = limit
    return limits


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (see ``marked``) for every document."""
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("base", pa.bool_())])
    other = pa.struct([(c, pa.int32()) for c in ("start", "end", "length", "step")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_strings(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.list_(span)), pa.array([f[1] for f in found], pa.list_(other))],
                ["doc_id", "base", "others"],
            )

    others = "array<struct<start: int, end: int, length: int, step: int>>"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {SPANS}, others {others}"
    read = stored(keyed_texts(docs).mapInArrow(run, schema))
    counts: dict[int, dict[int, int]] = {}
    # At most 32 length classes of 301 steps, however many strings there are.
    for row in read.select(F.explode("others").alias("o")).groupBy("o.length", "o.step").count().collect():
        counts.setdefault(row["length"], {})[row["step"]] = row["count"]
    limits = F.create_map(*(F.lit(x) for pair in rejection_steps(counts).items() for x in pair)) if counts else None
    if limits is None:
        return read.select("doc_id", F.col("base").alias("spans"))
    random = F.transform(
        F.filter("others", lambda o: o["step"] < limits[o["length"]]),
        lambda o: F.struct(o["start"], F.lit(len(BASE_KINDS)).alias("rank"), o["end"], F.lit("random").alias("kind"), F.lit(False).alias("base")),
    )
    return read.select("doc_id", F.array_sort(F.concat("base", random.cast(SPANS))).alias("spans"))
