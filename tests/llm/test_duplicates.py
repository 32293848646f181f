"""Near duplicates, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, line_dedup, simhash
from fleetlens.llm.components import connected
from fleetlens.llm.rarity import bucket_counts
from fleetlens.llm.text import stored
from tests.llm.made import documents, noise, table


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] if len(words) >= 3 else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_counting():
    for text in noise(["a ", "B", " c", "É", "\t", " ", "word ", "\n"], 400, 20):
        assert simhash.fingerprint(text.encode()) == _plain_fingerprint(text)


def test_components_are_complete(spark):
    source = random.Random(2)
    links = [(source.randrange(900), source.randrange(900)) for _ in range(500)] + [(i, i + 1) for i in range(1000, 1100)] + [(2000, i) for i in range(2001, 2300)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "node long, near long")).collect()}
    nodes = {n for pair in links for n in pair}
    expected = _groups(nodes, links)
    assert {n: found.get(n, n) for n in nodes} == expected


def test_all_fingerprints_within_two_bits_are_grouped(spark):
    source = np.random.default_rng(3)
    base = source.integers(-(1 << 63), 1 << 63, 60, dtype=np.int64)
    prints = set(base.tolist())
    for p in base.tolist():
        for _ in range(12):  # a walk of one to three bits, so that some groups hang on single links
            for b in source.choice(64, source.integers(1, 4), replace=False).tolist():
                p = int(np.uint64(p & (1 << 64) - 1) ^ np.uint64(1 << b))
            p = p - (1 << 64) if p >> 63 else p
            prints.add(p)
    prints = sorted(prints)
    linked = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"))
    found = {r.node: r.root for r in connected(links).collect()}
    assert {p: found.get(p, p) for p in prints} == _groups(prints, linked)


def test_near_duplicates_of_documents(spark):
    docs = table(spark, "sf0.001", "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.print & (1 << 64) - 1 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == _groups(prints, linked)


def _plain_lines(texts):
    seen, out = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            listed = re.findall(rb"[^\x20\x09-\x0D]+", line.encode().lower())
            words, plain = frozenset(listed), b" ".join(listed).decode()
            characters = len(plain) + 2 * len(re.findall("[\u3000-\uDFFF\U00010000-\U0003FFFF]", plain))
            if len(listed) < line_dedup.MIN_WORDS and characters < line_dedup.MIN_CHARACTERS:
                kept.append(line)
                continue
            if not any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                kept.append(line)
            seen.append(words)
        out.append("\n".join(kept))
    return out


def _lines(seed, count):
    source = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    common = [source.choices(words, k=source.randint(3, 25)) for _ in range(40)]
    texts = []
    for _ in range(count):
        lines = []
        for _ in range(source.randint(0, 6)):
            line = list(source.choice(common))
            for _ in range(source.randint(0, 3)):
                line[source.randrange(len(line))] = source.choice(words)
            lines.append(" ".join(line).title() if source.random() < 0.1 else " ".join(line))
        texts.append("\n".join(lines))
    return texts


def test_repeated_lines_match_brute_force(spark):
    texts = _lines(4, 400) + ["", "\n\n", "a b c d e\n\na b c d e\n"]
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == _plain_lines(texts)


def test_whole_lists_hold_every_earlier_match(spark):
    """The last resort on its own, over all sets instead of the few that it is meant for."""
    docs = documents(spark, _lines(6, 150)).selectExpr("doc_id", "doc_id AS same", "text")
    first = stored(line_dedup._first_lines(docs))
    distinct = line_dedup._compared(first)
    counts = spark.sparkContext.broadcast(bucket_counts(distinct, line_dedup._words))
    pairs = line_dedup._pairs_in_whole_lists(distinct, counts, first.select("key"))
    found = {r.key for r in line_dedup._verified(distinct, pairs).collect()}
    sets, expected = [], set()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in first.orderBy("first.doc_id", "first.line").collect():
        words = frozenset(texts[row.first.doc_id].split("\n")[row.first.line].lower().split())
        if len(words) > 3 and any(5 * len(words & s) >= 4 * len(words | s) for s in sets):
            expected.add(row.key)
        sets.append(words)
    assert found == expected and len(expected) > 20


def test_long_lines_of_few_different_words_are_compared(spark):
    lines = ["今天的天气非常好我们去公园", "สวัสดีครับยินดีต้อนรับสู่ร้านของเรา", "row row row row row", "x" * 30, "extraordinarily long compound words", "one two three four four"]
    short = ["谢谢大家", "x" * 29, "Thank you very much"]
    texts = ["\n".join(lines + short), *lines, *short, "one two three four five"]
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *[""] * len(lines), *short, ""] == _plain_lines(texts)


def test_repeated_lines_with_few_comparisons_per_list(spark, monkeypatch):
    """The sets that a list leaves open are compared in full."""
    monkeypatch.setattr(line_dedup, "EARLIER", 2)
    texts = _lines(6, 250)
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == _plain_lines(texts)


def test_sets_with_a_longer_list_stay_open_beside_their_candidates(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "EARLIER", 2)
    listed = spark.createDataFrame(
        [(7, i, 0, i, 10, 0, 0, 0) for i in range(1, 5)], "word int, doc_id long, line int, key long, size int, at int, odd_a long, odd_b long"
    )
    found = {(r.key, r.earlier) for r in line_dedup._first_candidates(listed).collect()}
    assert found == {(2, 1), (3, 2), (3, 1), (4, 3), (4, 2), (4, None)}


def test_candidates_that_differ_by_all_that_is_allowed_do_not_open_a_set(spark):
    listed = spark.createDataFrame(
        [(7, i, 0, i, 20, 0, 3 << (2 * i), 0) for i in range(8)], "word int, doc_id long, line int, key long, size int, at int, odd_a long, odd_b long"
    )
    found = [(r.key, r.earlier) for r in line_dedup._first_candidates(listed).collect()]
    assert sorted(found) == [(i, j) for i in range(8) for j in range(i)]


def test_repeated_lines_with_one_candidate_per_list(spark, monkeypatch):
    """Sets that match none of the candidates handed on are compared in full."""
    monkeypatch.setattr(line_dedup, "HANDED_ON", 1)
    texts = _lines(9, 250)
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == _plain_lines(texts)


def test_an_early_match_is_found_behind_many_near_ones(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "EARLIER", 2)
    shared = [f"s{i}" for i in range(14)]
    # Each other line shares 14 of 20 words with the first; only the last one is a near copy of it.
    texts = [" ".join(shared + [f"t{n}x{i}" for i in range(6)]) for n in range(8)]
    texts.append(texts[0].replace("t0x5", "other"))
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == _plain_lines(texts) == [*texts[:-1], ""]


def test_near_copies_are_compared_once_each(spark, monkeypatch):
    """A group of near copies gives one pair of texts for each line, not one for each candidate."""
    compared = []
    similar = line_dedup._similar_pairs

    def counted(texts, pairs):
        compared.append(pairs.count())
        return similar(texts, pairs)

    monkeypatch.setattr(line_dedup, "_similar_pairs", counted)
    texts = [" ".join([f"w{j}" for j in range(30)] + [f"own{i}"]) for i in range(60)]
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *[""] * 59]
    assert sum(compared) == 59


def test_a_barely_similar_pair_comes_from_one_list(spark):
    """The lines share three of the words they are listed under, but only the first one's list names the pair."""
    texts = [" ".join([f"w{j}" for j in range(18)] + [f"own{i}", f"other{i}"]) for i in range(2)]
    docs = documents(spark, texts).selectExpr("doc_id", "doc_id AS same", "text")
    sets = line_dedup._compared(stored(line_dedup._first_lines(docs)))
    counts = bucket_counts(sets, line_dedup._words)
    assert counts.sum() == 40
    listed = line_dedup._lists(sets, spark.sparkContext.broadcast(counts))
    assert listed.count() == 6 and line_dedup._first_candidates(listed).count() == 1


def test_the_first_line_stays_whatever_the_size_of_its_id(spark):
    ids = [1 << 40, 7, (1 << 40) + 1, -3, 1 << 33, -(1 << 50)]
    rows = [(n, " ".join([f"w{j}" for j in range(30)] + [f"own{i}"])) for i, n in enumerate(ids)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.text] == [min(ids)]


def test_one_of_two_similar_lines_stays_in_texts_without_an_id(spark):
    line = lambda i, end: " ".join(f"w{i}x{j}" for j in range(12)) + end
    texts = [t for i in range(24) for t in ("\n" * (i % 2) + line(i, " a"), line(i, " b"))]
    docs = documents(spark, texts).selectExpr("cast(null as long) doc_id", "text", "lang", "source")
    left = [r.text.split()[0] for r in line_dedup.remove_repeated_lines(docs).collect() if r.text.strip()]
    assert sorted(left) == sorted(f"w{i}x0" for i in range(24))


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_overlap(texts, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    sizes, out = {len(w) for w in windows}, []
    for text in texts:
        words, hit, found = _words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= items_here
        out.append((len(words), len(hit), sorted(x for x in map(str, found) if x != "None")))
    return out


def _overlap(df):
    df = df.select("doc_id", "n_words", decontamination.words_hit().alias("hit"), "items")
    return [(r.n_words, r.hit, list(r["items"])) for r in df.orderBy("doc_id").collect()]


def test_benchmark_passages_match_brute_force(spark):
    texts = noise(["a ", "b ", "C ", "d-", "é ", "1 ", "\n", "_"], 600, 60)
    items = [(i, t) for i, t in enumerate(noise(["a ", "b ", "c ", "D.", "é "], 60, 16, seed=8))] + [(100, ""), (101, None), (102, "a b a"), (3, "b b")]
    found = decontamination.match_benchmark(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert _overlap(found) == _plain_overlap(texts, items)


def test_benchmark_passages_of_documents(spark):
    docs, items = table(spark, "sf0.001", "documents"), table(spark, "sf0.001", "benchmark")
    expected = _plain_overlap([r.text for r in docs.orderBy("doc_id").collect()], [(r.item_id, r.text) for r in items.collect()])
    assert _overlap(decontamination.match_benchmark(docs, items)) == expected
    assert any(hit for _, hit, _ in expected)
