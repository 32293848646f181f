"""Personal data and secrets against plain searches with the same rules."""

from __future__ import annotations

import random
import re
import time

from fleetlens.llm import marked, personal_data, secret_scan
from tests.llm.made import documents, noise


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain_personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), r, m.end(), kind) for r, (kind, rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _plain_secrets(text):
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    rules = [
        ("assign", assign + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    found = [(m.start(), r, m.end(), kind) for r, (kind, rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _base(df):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in df.collect()}


def test_personal_data_matches_a_plain_search(spark):
    texts = noise(["a", "x.y", "@", ".", "-", " ", "+", "(", ")", "1", "23", "255", "256", "0", "é", "\n", "😀", "+49 30 1234567", "b@c.de"], 3000, 14)
    texts += noise([*"0123456789", " ", "-"], 2000, 22, seed=1)
    texts += ["4111 1111 1111 1111 x", "7" * 20_000, "a" * 20_000 + "@b.c", "1.1.1.1." * 3000, "+1" + " 2" * 9000, "a@b.c_d@e.f@g.h"]
    found = _base(personal_data.find_personal_data(documents(spark, texts)))
    wrong = [(t[:80], found[i], _plain_personal_data(t)) for i, t in enumerate(texts, 1) if found[i] != _plain_personal_data(t)]
    assert not wrong, wrong[:3]


def test_labelers_add_names_and_numbers(spark):
    texts = ["Please contact Mr. John Miller at home.", "Call phone (212) 555-0147 today."] * 20 + ["plain words without any data"] * 20
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    added = {s.kind for r in rows for s in r.spans if not s.base}
    assert added == {"name", "number"}
    assert all(not r.spans for r in rows if r.doc_id > 40)


def test_names_and_numbers_among_many_verified_spans(spark):
    # Made-up people and numbers.
    base = ["Mail someone@example.com or 10.1.2.3", "paid with 4111 1111 1111 1111", "ring +49 30 1234567 now"] * 200
    real = ["so Dr. Schmidt came", "then 123-45-6789 was", "and (212) 555-0147 again", "my phone: 459-555-0147", "as Mme Durand said"]
    other = ["thanks, Mr. Speaker", "see 000-12-3456 there", "order no. 459-555-0147", "the 123-00-6789 part"]
    rows = personal_data.find_personal_data(documents(spark, base + real + other)).orderBy("doc_id").collect()
    added = [any(not s.base for s in r.spans) for r in rows]
    assert added == [False] * len(base) + [True] * len(real) + [False] * len(other)


def test_expectation_maximisation_trusts_agreeing_labelers():
    truth = personal_data.estimate_votes({0b111: 80.0, 0b011: 10.0, 0b000: 200.0, 0b100: 30.0})
    assert truth[0b111] > 0.95 and truth[0b000] < 0.05


def test_secrets_match_a_plain_search(spark):
    texts = noise(["password", "PassWd", "api_key", "APIKEY", "ſecret", "token", '"', "'", " ", ":", "=", "Ab3", "longvalue", "é", "\n", "AKIA", "ABCD1234"], 4000, 12)
    texts += noise([*"0123456789abcdefg"], 500, 90, seed=1) + ["AKIA" + "A" * 50_000, "f" * 50_000, "token=" * 5000]
    found = _base(secret_scan.scan_secrets(documents(spark, texts)))
    wrong = [(t[:80], found[i], _plain_secrets(t)) for i, t in enumerate(texts, 1) if found[i] != _plain_secrets(t)]
    assert not wrong, wrong[:3]


def test_random_strings_are_found_and_words_are_not(spark):
    # Made-up keys: random characters, no real credentials.
    keys = [k for k in noise([*"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"], 400, 44, seed=3) if len(k) == 44]
    keys = keys or noise([*"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"], 60, 200, seed=4)
    keys = [k for k in keys if len(k) >= 30 and re.search("[0-9]", k)]
    words = ["aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1", "ababababababababababababababababababababab2"] * 20
    rows = secret_scan.scan_secrets(documents(spark, [f"see {x} here" for x in keys + words])).collect()
    hit = {r.doc_id for r in rows if any(s.kind == "random" for s in r.spans)}
    assert len([i for i in hit if i <= len(keys)]) >= 0.8 * len(keys)
    assert not [i for i in hit if i > len(keys)]


def test_spans_as_text(spark):
    df = secret_scan.scan_secrets(documents(spark, ["token=abcdefgh12", ""])).select("doc_id", marked.as_text("spans").alias("t"), marked.of_kind("spans", "assign").alias("n"))
    assert sorted(map(tuple, df.collect())) == [(1, "assign:0:16", 1), (2, "", 0)]


def test_time_grows_with_the_number_of_matches(spark):
    source = random.Random(0)
    text = ", ".join(f"10.0.{i % 300}.7" if i % 4 == 0 else str(source.randint(10, 99_999)) for i in range(200_000))
    began = time.monotonic()
    found = _base(personal_data.find_personal_data(documents(spark, [text])))
    assert time.monotonic() - began < 60
    assert found[1] == _plain_personal_data(text)
