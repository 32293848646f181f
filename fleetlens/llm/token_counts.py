"""Token counts for a byte-level BPE vocabulary, with a shortcut for whole tokens.

Before any text is read, every string of the vocabulary is encoded on its own; those that
come back as one token are the whole tokens.  Texts are cut into the tokenizer's own
pre-tokens.  A pre-token among the whole tokens counts one without any merging, and only the
rest go through the merge table, once for each distinct string that a task still remembers.

Defined results: a NULL or empty text has no bytes and no tokens.  Repeated rows are counted
one by one, and other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetlens.llm.text import keyed_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# The published split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Outside these blocks, libraries of different ages disagree about what is a letter.
UNSETTLED = regex.compile(r"[^\x00-԰‐-⁯]")
# Between a character that is no space and a space, two pre-tokens always part.
SEAM = regex.compile(r"(?<=[!-~]) ")
BLOCK_CHARACTERS = 1 << 16
# Byte-level vocabularies write a printable byte as itself and the others as 256, 257 and so on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SPELLING = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))
REMEMBERED = 400_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes, alone, as exactly their own token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    alone = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for i, s, e in zip(ids, strings, alone) if e.ids == [i])


class _Merged(dict):
    """Token counts of pre-tokens, each computed when first asked for."""

    def __init__(self, compute: Callable[[str], int]):
        self.compute = compute

    def __missing__(self, piece: str) -> int:
        self[piece] = count = self.compute(piece)
        return count


class TokenCounter:
    """Counts tokens of texts for one tokenizer definition."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merged = _Merged(self._merged)

    def _merged(self, piece: str) -> int:
        """Number of tokens that the merge table leaves of one pre-token."""
        return len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(SPELLING)))

    def _blocks(self, text: str) -> Iterator[str]:
        at = 0
        while at < len(text):
            seam = SEAM.search(text, at + BLOCK_CHARACTERS)
            end = seam.start() if seam else len(text)
            yield text[at:end]
            at = end

    def count(self, text: str) -> int:
        """Number of tokens, special strings in the text taken as the tokenizer takes them."""
        if UNSETTLED.search(text) or any(s in text for s in self.special):
            return sum(len(self.tokenizer.encode(block, add_special_tokens=False)) for block in self._blocks(text))
        pieces = PIECES.findall(text)
        whole, merged = self.whole, self.merged
        rest = [p for p in pieces if p not in whole]
        if len(merged) > REMEMBERED:
            merged.clear()
        return len(pieces) - len(rest) + sum(map(merged.__getitem__, rest))


@lru_cache(maxsize=1)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(definition, whole)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every document.

    The tokenizer file is read once where the job is started; its size bounds what tasks get."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    given = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*given.value)
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column("text"):
                text = text.as_py()
                sizes.append(len(text.encode()))
                tokens.append(counter.count(text))
            over = [n > limit for n in tokens]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array(over, pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return keyed_texts(docs).mapInArrow(run, schema)
