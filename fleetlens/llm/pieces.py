"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks over the boundaries between characters.  For a BPE model, a path through the
lattice of pieces is the model's own encoding exactly if every two neighbouring pieces would
stay apart when merged on their own; so each boundary has one surviving piece that ends
there, and its backpointer.  Only boundaries within the longest piece can still be continued.
Whenever all surviving paths meet in one boundary, the ids before it are final and leave.

Where no piece of the vocabulary spans a word start or a line end, paths always meet there.
Such stretches are encoded once and remembered.  The new short ones of a text are searched
together: ``ManyStretches`` takes the same steps for all of them at once, with pieces as numbers.

Defined results: a NULL or empty text gives no ids and decodes to the empty text.  Repeated
rows are encoded one by one, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fleetlens.llm.text import groups, keyed_texts, utf8

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
STRETCH = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
TOGETHER = 1 << 14  # stretches searched at once
NO_PIECE, SINGLE = float("-inf"), float("inf")


class _Stretches(dict):
    """Encoded stretches as packed ids, each computed when first asked for."""

    def __init__(self, codec: PieceCodec):
        self.codec = codec

    def __missing__(self, stretch: str) -> bytes:
        packed = np.fromiter(self.codec.search(stretch), np.int32).tobytes()
        if len(stretch) <= LONGEST_REMEMBERED:
            self[stretch] = packed
        return packed


class _Numbers:
    """Whole numbers by 64-bit key, looked up for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        self.keys = np.zeros(1 << int(np.uint64(64) - self.bits), np.uint64)
        self.values = np.full(len(self.keys), -1, np.int64)
        place = self._place(keys)
        while len(keys):
            free = np.flatnonzero(self.values[place] < 0)
            _, first = np.unique(place[free], return_index=True)
            taken = free[first]
            self.keys[place[taken]], self.values[place[taken]] = keys[taken], values[taken]
            left = np.ones(len(keys), bool)
            left[taken] = False
            keys, values, place = keys[left], values[left], (place[left] + 1) % len(self.keys)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        place, out = self._place(keys), np.full(len(keys), -1, np.int64)
        at = np.arange(len(keys))
        while len(at):
            found = self.values[place]
            hit = (found >= 0) & (self.keys[place] == keys[at])
            out[at[hit]] = found[hit]
            going = (found >= 0) & ~hit
            at, place = at[going], (place[going] + 1) % len(self.keys)
        return out


class ManyStretches:
    """The search of ``PieceCodec.search`` over many short stretches at once.

    Pieces, and characters that occur in pieces only, are numbered; ``UNKNOWN`` is any other character."""

    UNKNOWN = 0
    BASE = np.uint64(0x2545F4914F6CDD1D)

    def __init__(self, codec: PieceCodec):
        self.codec = codec
        names = ["", *codec.piece_id, *sorted({c for p in codec.piece_id for c in p} - codec.piece_id.keys())]
        number = {name: i for i, name in enumerate(names)}
        self.names = names
        self.score = np.array([codec.score.get(name, 0.0) for name in names])
        self.single = np.array([len(name) < 2 for name in names])
        self.halves = np.array([[number[h] for h in codec.halves.get(name, ("", ""))] for name in names])
        self.irregular = ~self.single & (self.halves[:, 0] == 0)
        starts = {begin: number[begin] if whole or len(begin) == 1 else -2 for begin, whole in codec.begins.items() if begin in number or not whole}
        starts |= {name: number[name] for name in names if len(name) == 1}
        self.begins = _Numbers(np.array([self._hash(b) for b in starts], np.uint64), np.arange(len(starts)))
        self.piece_of = np.array([*starts.values(), self.UNKNOWN])
        joined = {(number[p[:k]], number[p[k:]]): number[p] for p in codec.piece_id for k in range(1, len(p)) if p[:k] in number and p[k:] in number}
        pairs = np.array(list(joined), np.uint64).reshape(-1, 2)
        self.joined = _Numbers((pairs[:, 0] << np.uint64(32)) + pairs[:, 1], np.array(list(joined.values()), np.int64))
        self.packed = [np.array(codec._ids(name), np.int32).tobytes() for name in names]

    def _hash(self, text: str) -> int:
        value = 0
        for character in text:
            value = (value * int(self.BASE) + ord(character) + 1) % (1 << 64)
        return value

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``PieceCodec._stay_apart`` for many pairs of numbered pieces."""
        apart = np.ones(len(left), bool)
        odd = np.flatnonzero(self.irregular[left] | self.irregular[right])
        for i in odd.tolist():
            if left[i] != self.UNKNOWN and right[i] != self.UNKNOWN:
                pair = self.names[left[i]], self.names[right[i]]
                known = self.codec.apart.get(pair)
                apart[i] = self.codec._stay_apart(*pair) if known is None else known
        at = np.flatnonzero((left != self.UNKNOWN) & (right != self.UNKNOWN) & ~self.irregular[left] & ~self.irregular[right])
        left, right = left[at], right[at]
        undone, ties = np.full(len(at), NO_PIECE), np.zeros(len(at), bool)
        while len(at):
            whole = self.joined.get((left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64))
            across = np.where(whole >= 0, self.score[whole], NO_PIECE)
            first = (across > undone) | (ties & (across == undone) & (whole >= 0))
            apart[at[first]] = False
            from_left = np.where(self.single[left], SINGLE, self.score[left])
            from_right = np.where(self.single[right], SINGLE, self.score[right])
            going = ~first & (np.minimum(from_left, from_right) < SINGLE)
            at, left, right, from_left, from_right = at[going], left[going], right[going], from_left[going], from_right[going]
            ties = from_left >= from_right
            undone = np.minimum(from_left, from_right)
            left, right = np.where(ties, left, self.halves[left, 1]), np.where(ties, self.halves[right, 0], right)
        return apart

    def encode(self, stretches: list[str]) -> list[bytes]:
        """Packed ids of each stretch."""
        sizes = np.array([len(x) for x in stretches])
        longest = int(sizes.max())
        # Texts hold no trailing zero characters here, which fixed-width strings would lose.
        codes = np.array(stretches, f"U{longest}").view(np.uint32).reshape(len(stretches), longest).astype(np.uint64) + np.uint64(1)
        ending = np.full((len(stretches), longest + 1), -1, np.int64)
        width = np.zeros((len(stretches), longest + 1), np.int64)
        ending[:, 0] = self.UNKNOWN
        for start in range(longest):
            rows = np.flatnonzero(sizes > start)
            value = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, min(longest, start + self.codec.longest) + 1):
                inside = sizes[rows] >= end
                rows, value = rows[inside], value[inside] * self.BASE + codes[rows[inside], end - 1]
                begins = self.begins.get(value)
                piece = self.piece_of[begins]
                new = np.flatnonzero((piece >= 0) & ((begins >= 0) | (end == start + 1)) & (ending[rows, end] < 0))
                new = new[ending[rows[new], start] >= 0]
                new = new[self.stay_apart(ending[rows[new], start], piece[new])] if start else new
                ending[rows[new], end], width[rows[new], end] = piece[new], end - start
                if end > start + 1 or start + 1 == longest:
                    rows, value = rows[begins >= 0], value[begins >= 0]
                if not len(rows):
                    break
        out = []
        for stretch, size, pieces, widths in zip(stretches, sizes.tolist(), ending.tolist(), width.tolist()):
            path = []
            while size:
                piece = pieces[size]
                path.append(self.packed[piece] if piece else np.array(self.codec._ids(stretch[size - 1]), np.int32).tobytes())
                size -= widths[size]
            out.append(b"".join(reversed(path)))
        return out


class PieceCodec:
    """Encodes and decodes texts with the pieces of one BPE model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("ﬁ  x ") not in (f"ﬁ  x ", f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}"):
            raise ValueError("only models that leave texts as they are can be used")
        self.bytes_of: list[bytes] = []
        self.piece_id: dict[str, int] = {}
        self.byte_id: dict[int, int] = {}
        for i in range(library.piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.piece_id[piece] = i
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        self.score = {p: library.get_score(i) for p, i in self.piece_id.items()}
        self.longest = max(map(len, self.piece_id))
        # The two parts that are merged last to form a piece, where the scores fall along its merges.
        self.halves: dict[str, tuple[str, str]] = {}
        never = set()
        for piece in sorted(self.piece_id, key=len):
            parts = self._merge(piece, 2) if len(piece) > 1 else []
            if len(parts) > 2:
                never.add(piece)
            elif parts and all(len(p) == 1 or (p in self.halves and self.score[p] > self.score[piece]) for p in parts):
                self.halves[piece] = (parts[0], parts[1])
        # Every beginning of a piece, and whether it is a piece itself.
        self.begins = {p[:n]: False for p in self.piece_id for n in range(1, len(p))} | dict.fromkeys(
            (p for p in self.piece_id if p not in never), True
        )
        self.apart: dict[tuple[str, str], bool] = {}
        crossing = any(SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n") for p in self.piece_id)
        self.cut = (lambda text: [text]) if crossing else STRETCH.findall
        self.stretches = _Stretches(self)
        self.many = ManyStretches(self)

    def _merge(self, text: str, least: int) -> list[str]:
        """Merge characters by the scores of what they form, until ``least`` parts or none fits."""
        parts, score = list(text), self.score.get
        while len(parts) > least:
            worth = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
            if (best := max(worth)) == NO_PIECE:
                break
            i = worth.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring pieces gives back these two.

        Undo the merges that formed them, latest first.  At each state, a merge across the seam
        would have come first if it scores above the merge just undone, or equal and further left."""
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        score, halves, pair = self.score, self.halves, (left, right)
        if any(len(p) > 1 and p not in halves for p in pair):
            self.apart[pair] = apart = self._merge(left + right, 1) == [left, right]
            return apart
        undone, ties = NO_PIECE, False
        while True:
            across = score.get(left + right, NO_PIECE)
            if across > undone or (ties and across == undone):
                self.apart[pair] = False
                return False
            from_left = score[left] if len(left) > 1 else SINGLE
            from_right = score[right] if len(right) > 1 else SINGLE
            if from_left < from_right:
                undone, ties, left = from_left, False, halves[left][1]
            elif from_right < SINGLE:
                undone, ties, right = from_right, True, halves[right][0]
            else:
                self.apart[pair] = True
                return True

    def _ids(self, piece: str) -> list[int]:
        """A piece's own id, or the ids of its bytes."""
        found = self.piece_id.get(piece)
        return [found] if found is not None else [self.byte_id[b] for b in piece.encode()]

    def search(self, text: str) -> Iterator[int]:
        """Ids of a text already in the model's spelling of spaces, as soon as they are final."""
        final, ending, size = 0, {0: ""}, len(text)
        known, apart, fits = self.begins.get, self.apart.get, self._stay_apart
        for start in range(size):
            before = ending[start]
            for end in range(start + 1, min(size, start + self.longest) + 1):
                piece = text[start:end]
                is_piece = known(piece)
                if is_piece is None and end > start + 1:
                    break
                if (is_piece or end == start + 1) and end not in ending:
                    if not before or (apart((before, piece)) or fits(before, piece)):
                        ending[end] = piece
            if start + 1 == size or (start + 1) % (4 * self.longest) == 0:
                alive = {i for i in ending if i > start}
                while len(alive) > 1:
                    last = max(alive)
                    alive.discard(last)
                    alive.add(last - len(ending[last]))
                meeting = at = alive.pop()
                path = []
                while at > final:
                    path.append(ending[at])
                    at -= len(ending[at])
                for piece in reversed(path):
                    yield from self._ids(piece)
                ending = {i: p for i, p in ending.items() if i >= meeting}
                final = meeting

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed as 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of some texts, each packed as 32-bit integers."""
        if len(self.stretches) > REMEMBERED:
            self.stretches.clear()
        cut = [self.cut(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = sorted({x for parts in cut for x in parts if len(x) <= LONGEST_REMEMBERED and "\0" not in x}.difference(self.stretches), key=len)
        for first in range(0, len(new), TOGETHER):
            some = new[first : first + TOGETHER]
            self.stretches.update(zip(some, self.many.encode(some)))
        return [b"".join(map(self.stretches.__getitem__, parts)) for parts in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts before the first word."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``round_trip``: whether decoding the ids gives back the text.

    A text that holds the model's own sign for a space decodes to a plain space there."""
    given = docs.sparkSession.sparkContext.broadcast(_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(given.value)
        for batch in batches:
            for first, some in groups(utf8(batch.column("text"))):
                texts = [t.decode() for t in some]
                packed = codec.encode_all(texts)
                same = [codec.decode(np.frombuffer(p, np.int32).tolist()) == text for p, text in zip(packed, texts)]
                offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(some)), ids, pa.array(same, pa.bool_())], ["doc_id", "ids", "round_trip"]
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, round_trip boolean"
    return keyed_texts(docs).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; NULL ids give the empty text."""
    given = encoded.sparkSession.sparkContext.broadcast(_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(given.value)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string"
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)
