"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Four fixed patterns give the base spans.  Looser patterns give candidates: names after a form
of address, and grouped numbers.  Three labelers vote on every span: its shape (regular
expressions), word lists (gazetteers) and the words before it (context).  Each has patterns for
and against every kind, and abstains where neither matches.  Expectation maximisation over the
counts of voting patterns estimates how reliable each labeler is, with the base spans taken as
true; the resulting probabilities train a logistic classifier of spans, which decides about
candidates.

Everything that touches texts is a DataFrame function.  Only counts of at most 162 feature
patterns reach the place where the job is started.

Defined results: a NULL or empty text has no spans.  Repeated rows give equal rows, and other
columns are ignored.  Spans count characters from 0, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.marked import SPANS
from fleetlens.llm.text import keyed_texts, stored

BASE_KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep matching linear on long runs and free of recursion;
# \G lets a match start right after the one before.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NAME = r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\.?\x20\p{Lu}\p{L}{1,30}+(?:\x20\p{Lu}\p{L}{1,30}+)?"
NUMBER = r"(?<![0-9+().-])(?<!\)\x20)(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4})(?![0-9.-])"

# What the labelers go by: for each kind a pattern for and one against it, which counts first.
NEVER = r"(?!)"
_PHONE_WORDS = r"phone|tel|telephone|call|fax|mobile|cell|contact|kontakt|telefon|handy|nummer|téléphone|teléfono|móvil"
_OTHER_NUMBERS = r"isbn|issn|order|invoice|part|item|model|serial|version|page|bestellung|rechnung|commande|facture|pedido|factura"


def _announced(words: str) -> str:
    """One of some words right before the span, with at most a short remark like "no." between."""
    return rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{words})(?:\x20(?:is|no|nr|number|ist|est|es))?[^\p{{L}}\p{{N}}]{{0,12}}$"


SHAPES = {
    "email": (r"\.[A-Za-z]{2,24}$", r"\.[0-9-]++$"),
    "ip": (r"^[1-9]", r"(?:^|\.)0[0-9]"),
    "card": (r"^[0-9]++$|^[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-]|^[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}$", r"[\x20-][0-9]?[\x20-]"),
    "phone": (r"^\+[1-9]", r"^\+0"),
    "name": (r"\x20\p{Lu}\p{Ll}", NEVER),
    # Numbers that no authority gives out: area 000 or 666 and groups of zeros, or a phone number's parts starting with 0 or 1.
    "number": (
        r"^[(0-9]",
        r"^(?:000|666)-[0-9]{2}-|^[0-9]{3}-00-|^[0-9]{3}-[0-9]{2}-0000$|"
        r"^\(?[01][0-9]{2}\)?[\x20.-][0-9]{3}[.-]|^\(?[0-9]{3}\)?[\x20.-][01][0-9]{2}[.-]",
    ),
}
# Common top-level domains, card issuers, country codes, first names and area codes of large cities; offices are not names.
LISTED = {
    "email": (r"(?i)\.(?:com|org|net|edu|gov|de|fr|es|uk|eu)$", NEVER),
    "card": (r"^(?:4|5[1-5]|3[47]|6011|65)", NEVER),
    "phone": (r"^\+(?:1|33|34|44|49)", NEVER),
    "name": (
        r"(?i)\x20(?:james|john|robert|michael|mary|linda|anna|maria|peter|thomas|hans|claudia|pierre|jean|marie|jose|carmen|juan|paul|laura)\b",
        r"\x20(?:President|Speaker|Chairman|Chairwoman|Chancellor|Minister|Secretary|Ambassador|Mayor|Judge|Professor|Doktor|"
        r"Präsident|Präsidentin|Kanzler|Kanzlerin|Ministerin|Ministre|Presidente|Presidenta|Ministro|Ministra)$",
    ),
    "number": (
        r"^\(?(?:202|206|212|213|214|215|303|305|310|312|313|404|415|416|503|512|514|602|604|612|617|619|702|713|718|917)\)?[\x20.-][0-9]{3}[.-]",
        NEVER,
    ),
}
# Words that announce personal data or something else, in four languages.
ANNOUNCED = {
    "email": (_announced(r"e-?mail|mail|contact|address|kontakt|adresse|courriel|correo"), NEVER),
    "ip": (_announced("ip|address|host|server|client|adresse"), _announced("version|release|section|chapter")),
    "card": (_announced("card|visa|mastercard|credit|karte|carte|tarjeta"), _announced(_OTHER_NUMBERS)),
    "phone": (_announced(_PHONE_WORDS), _announced(_OTHER_NUMBERS)),
    "name": (_announced("name|contact|call|dear|by|with|from|kontakt|von|mit|nom|par|avec|nombre|por|con"), NEVER),
    "number": (_announced(rf"{_PHONE_WORDS}|ssn|social security"), _announced(_OTHER_NUMBERS)),
}
CONTEXT = 40
BLOCK = 256
ROUNDS = 50
# All patterns of three votes: bits 0 to 2 for yes, bits 3 to 5 for abstentions.
VOTES = [v for v in range(64) if not v & v >> 3]


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _placed(found: Column) -> Column:
    """Matches with the places where they start and end, from the characters before each and its own.

    Appending to an array copies it, so places are worked out in blocks of ``BLOCK`` matches: time
    grows with the number of matches and not with its square."""
    at = "array<struct<start: int, end: int, m: string, context: string>>"

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + x["before"]
        end = start + F.length(x["m"])
        here = F.struct(start.alias("start"), end.alias("end"), x["m"].alias("m"), x["context"].alias("context"))
        return F.struct(end.alias("at"), F.array_append(s["out"], here).alias("out"))

    def in_block(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), F.array().cast(at).alias("out")), step, lambda s: s["out"])

    def in_blocks(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, x: n + x["before"] + F.length(x["m"])))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda s, n: F.array_append(s, F.element_at(s, -1) + n))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), in_block))

    def cut(all_found: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(all_found), F.lit(1)) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(all_found, i * BLOCK + 1, F.lit(BLOCK)))

    return _given(found, lambda f: _given(cut(f), in_blocks))


def _spans(pattern: str, kind: str, valid: Column | None = None, base: bool = True, rank: int = 0) -> Column:
    """All matches of a pattern in ``text`` that pass ``valid`` (of ``m``), with their places and what stands before.

    The pieces between matches and the matches themselves add up to the places.  A match ends in a
    letter or digit, which a zero stands for where the next piece begins."""
    matched = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split("text", pattern, -1).alias("piece"), matched.alias("m"))
    found = F.transform(pairs, lambda p, i: F.struct(
        F.length(p["piece"]).alias("before"), p["m"].alias("m"),
        F.substring(F.concat(F.when(i > 0, "0").otherwise(""), p["piece"]), -CONTEXT, CONTEXT).alias("context"),
    ))
    placed = _placed(F.filter(found, lambda x: x["m"].isNotNull()))
    if valid is not None:
        placed = F.filter(placed, valid)
    return F.transform(
        placed,
        lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind"), F.lit(base).alias("base"), s["m"].alias("m"), s["context"]),
    )


def _digits(m: Column) -> Column:
    return F.regexp_replace(m, "[^0-9]", "")


def _ip_parts(s: Column) -> Column:
    def small(part: Column) -> Column:
        value = F.regexp_replace(part, "^0++(?=.)", "")
        return (F.length(value) <= 3) & (F.substring(value, 1, 3).cast("int") <= 255)

    return F.forall(F.split(s["m"], r"\."), small)


def _luhn(s: Column) -> Column:
    digits = F.reverse(_digits(s["m"]))
    size = F.length(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.lit(19)), lambda i: F.when(i <= size, worth(i)).otherwise(0)), F.lit(0), lambda a, b: a + b)
    return size.between(12, 19) & (total % 10 == 0)


def _vote(s: Column, of: Column, patterns: dict[str, tuple[str, str]], labeler: int) -> Column:
    """A labeler's vote: its bit for yes, its bit among the higher three for an abstention, or neither for no."""
    abstains = F.lit(8 << labeler)
    vote = F.when(F.lit(False), abstains)
    for kind, (good, bad) in patterns.items():
        vote = vote.when(s["kind"] == kind, F.when(of.rlike(bad), 0).when(of.rlike(good), 1 << labeler).otherwise(abstains))
    return vote.otherwise(abstains)


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: base spans and candidates, each with its three votes in ``votes``."""
    text, none = F.col("text"), F.array()
    parts = [
        (text.contains("@"), _spans(EMAIL, "email", rank=0)),
        (text.rlike(r"[0-9]\.[0-9]"), _spans(IP, "ip", _ip_parts, rank=1)),
        (text.rlike(r"[0-9][\x20-]?[0-9]"), _spans(CARD, "card", _luhn, rank=2)),
        (text.contains("+"), _spans(PHONE, "phone", lambda s: F.length(_digits(s["m"])).between(9, 15), rank=3)),
        (F.lit(True), _spans(NAME, "name", base=False, rank=4)),
        (text.rlike("[0-9][0-9]"), _spans(NUMBER, "number", base=False, rank=5)),
    ]
    kind = "array<struct<start: int, rank: int, end: int, kind: string, base: boolean, m: string, context: string>>"
    found = F.concat(*(F.when(likely, spans.cast(kind)).otherwise(none.cast(kind)) for likely, spans in parts))
    votes = lambda s: _vote(s, s["m"], SHAPES, 0) + _vote(s, s["m"], LISTED, 1) + _vote(s, s["context"], ANNOUNCED, 2)
    voted = F.transform("raw", lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"], s["base"], votes(s).alias("votes")))
    return keyed_texts(docs).select("doc_id", found.alias("raw")).select("doc_id", voted.alias("found"))


def estimate_votes(counts: dict[int, float], verified: dict[int, float] | None = None) -> dict[int, float]:
    """Probability that a span with a voting pattern is personal data, by expectation maximisation.

    ``verified`` counts the patterns of spans known to be personal data.  Labelers are taken as
    independent given the truth, and start out better than chance; abstentions say nothing."""
    patterns = np.array(VOTES)
    yes = patterns[:, None] >> np.arange(3) & 1
    voted = 1 - (patterns[:, None] >> np.arange(3, 6) & 1)
    n, known = (np.array([c.get(p, 0.0) for p in VOTES]) for c in (counts, verified or {}))
    share, hits, slips = 0.5, np.full(3, 0.8), np.full(3, 0.3)
    for _ in range(ROUNDS):
        real, false = (np.where(yes, rate, 1 - rate) ** voted for rate in (hits, slips))
        real, false = share * real.prod(axis=1), (1 - share) * false.prod(axis=1)
        truth = real / (real + false)
        # Ten imagined spans with the first rates keep all rates off 0 and 1, and steady for few candidates.
        share = (n @ truth + 5) / (n.sum() + 10)
        true, wrong = n * truth + known, n * (1 - truth)
        hits = (true @ yes + 8) / (true @ voted + 10)
        slips = (wrong @ yes + 3) / (wrong @ voted + 10)
    return dict(zip(VOTES, truth.tolist()))


def train_classifier(counts: dict[tuple[int, int], float], truth: dict[int, float]) -> dict[tuple[int, int], float]:
    """Probabilities by (kind's rank, votes) from a logistic model of votes and kind.

    ``truth`` gives the soft labels of candidates, and base spans are true.  All kinds weigh the
    same, so that a few candidates count beside many base spans.  The model is fitted by gradient
    steps over pattern counts."""
    spans = [(rank, votes) for rank in range(6) for votes in VOTES]
    rank, votes = np.array(spans).T
    yes = votes[:, None] >> np.arange(3) & 1
    no = 1 - yes - (votes[:, None] >> np.arange(3, 6) & 1)
    x = np.column_stack((np.ones(len(spans)), yes, no, rank[:, None] == np.arange(6)))
    label = np.where(rank < len(BASE_KINDS), 1.0, [truth[v] for v in votes.tolist()])
    n = np.array([counts.get(s, 0.0) for s in spans])
    n /= np.maximum(np.bincount(rank, n), 1.0)[rank]
    n /= max(n.sum(), 1.0)
    weights = np.zeros(x.shape[1])
    for _ in range(100 * ROUNDS):
        weights += (n * (label - 1 / (1 + np.exp(-x @ weights)))) @ x - 1e-4 * weights
    return dict(zip(spans, (1 / (1 + np.exp(-x @ weights))).tolist()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (see ``marked``) for every document."""
    read = stored(find_spans(docs))
    rows = read.select(F.explode("found").alias("f")).groupBy("f.rank", "f.votes").count().collect()
    counts = {(r["rank"], r["votes"]): float(r["count"]) for r in rows}
    verified, candidates = (
        {v: sum(n for (rank, w), n in counts.items() if w == v and (rank < len(BASE_KINDS)) == base) for v in VOTES} for base in (True, False)
    )
    chances = train_classifier(counts, estimate_votes(candidates, verified))
    accepted = [(rank, votes) for (rank, votes), p in chances.items() if rank >= len(BASE_KINDS) and p >= 0.5]
    base = F.filter("found", lambda s: s["base"])

    def added(s: Column) -> Column:
        chosen = reduce(lambda a, b: a | b, ((s["rank"] == r) & (s["votes"] == v) for r, v in accepted), F.lit(False))
        return ~s["base"] & chosen & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    spans = F.filter("found", lambda s: s["base"] | added(s))
    plain = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"], s["base"]))
    return read.select("doc_id", F.array_sort(plain.cast(SPANS)).alias("spans"))
