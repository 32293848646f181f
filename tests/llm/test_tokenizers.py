"""Token counts and pieces against the libraries that define the vocabularies."""

from __future__ import annotations

import sentencepiece
from tokenizers import Tokenizer

from fleetlens.llm import pieces, token_counts
from tests.llm.made import documents, noise, table, vocabulary

PARTS = ["the", " of", "  ", "\n", "\n\n ", "'s", "'LL", "Ünï", "дом", "漢字", "😀", "123", "٣", "<|endoftext|>", ".", "...", "\t", " ", "　", "á", "x" * 30, "▁", "\r\n", "é", "\x00", "ﬁ"]


def _texts(spark):
    texts = [r.text or "" for r in table(spark, "sf0.001", "documents").collect()]
    return texts + noise(PARTS, 1500, 12) + ["", " ", "ab" * 40_000, " " * 5000, "word " * 30_000]


def test_token_counts_equal_the_library(spark):
    texts, path = _texts(spark), vocabulary(token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    expected = [(len(t.encode()), len(library.encode(t, add_special_tokens=False))) for t in texts]
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, texts), path).collect()}
    wrong = [(t[:60], found[i].n_tokens, e) for i, (t, e) in enumerate(zip(texts, expected), 1) if (found[i].n_bytes, found[i].n_tokens) != e]
    assert not wrong, wrong[:3]
    assert all(r.over_limit == (r.n_tokens > 512) for r in found.values())


def test_whole_tokens_are_their_own_encoding():
    library = Tokenizer.from_file(vocabulary(token_counts.TOKENIZER_FILE))
    whole = token_counts.whole_tokens(library)
    assert " the" in whole and " the the" not in whole and len(whole) > 40_000


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    texts, path = _texts(spark), vocabulary(pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_documents(documents(spark, texts), path)
    rows = {r.doc_id: r for r in encoded.collect()}
    wrong = [t[:60] for i, t in enumerate(texts, 1) if list(rows[i].ids) != library.encode(t)]
    assert not wrong, wrong[:3]
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, path).collect()}
    assert all(decoded[i] == t.replace("▁", " ") for i, t in enumerate(texts, 1))
    assert all(rows[i].round_trip == ("▁" not in t) for i, t in enumerate(texts, 1))


def test_ids_leave_before_the_text_ends():
    with open(vocabulary(pieces.MODEL_FILE), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    taken = []

    class Text(str):
        """Notes how far it has been read."""

        def __getitem__(self, part):
            taken.append(part.stop)
            return str.__getitem__(self, part)

    next(codec.search(Text("abcd efg " * 2000)))
    assert max(taken) < 1000
