"""Encoding and decoding with a merge-type vocabulary of scored text pieces.

Such a vocabulary starts from single characters and keeps merging the two
neighbours whose joined piece scores best, the leftmost first among equals.
Here no merge is carried out on the text.  A sequence of tokens is what the
merging leaves exactly if every two neighbours are: if no merge across their
border would come before one within either of them.  So every prefix of a text
has one last token, and it is found from shorter prefixes: of the pieces that
end there, by an automaton of all pieces, it is the one that is compatible
with the last token of the prefix before it.  A table of these last tokens,
read from the end, gives the ids.

Where no piece has white space or a mark after a letter, a text is cut there
and each stretch is encoded by itself; frequent stretches are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space in pieces.
SPACE = "▁"
#: Stretches and pairs of pieces that a process remembers at most, and the longest such stretch.
REMEMBERED, LONGEST = 1 << 18, 64
PAIR = 1 << 32
#: Rows that go back to Spark at once.
ROWS = 256


class Remembered(dict):
    """Results of ``find`` by key; when there are too many, those not asked for since the last time are forgotten."""

    def __init__(self, find):
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        found = self[key] = self.older[key] if key in self.older else self.find(key)
        return found


class PieceTokenizer:
    """The vocabulary of a model file, with :meth:`encode` and :meth:`decode`."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in numbers]
        special = [model.is_control(i) or model.is_unknown(i) for i in numbers]
        of_byte = {int(self.text[i][3:-1], 16): i for i in numbers if model.is_byte(i)}
        self.byte_ids = [of_byte.get(b, model.unk_id()) for b in range(256)]
        self.ids = {self.text[i]: i for i in numbers if not special[i] and not model.is_byte(i)}
        self.bytes = [b"" if special[i] else self.text[i].replace(SPACE, " ").encode() for i in numbers]
        for value, i in of_byte.items():
            self.bytes[i] = bytes([value])
        #: A joined piece's place in the order of merges: the lowest goes first.
        self.order = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        #: All pieces, and characters that only longer pieces have; number 0 stands for the start of a text.
        self.pieces = ["", *self.ids, *set(chain.from_iterable(self.ids)).difference(self.ids)]
        self.lengths = list(map(len, self.pieces))
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(self.pieces[1:], 1):
            self.automaton.add_word(piece, (len(piece) - 1, number))
        self.automaton.make_automaton()
        self.piece_ids = [self._piece_ids(piece) for piece in self.pieces]
        self.stretches = re.compile(self._stretch()).findall
        self.growth = Remembered(self._growth)
        self.compatible = Remembered(self._compatible)
        self.known = Remembered(self._encode)

    def _stretch(self) -> str:
        """Pattern of a stretch that no token leaves: white space, then marks, then letters, as far as pieces allow."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return r"(?s).+"
        marks = {c for piece in self.ids for c in piece if not c.isalpha() and c != SPACE}
        while after := {b for p in self.ids for a, b in zip(p, p[1:]) if b in marks and a not in marks and a != SPACE}:
            marks -= after  # a token may hold these behind letters
        marks = "".join(map(re.escape, sorted(marks))) or SPACE
        return f"{SPACE}+[{marks}]*[^{SPACE}{marks}]*|[{marks}]+[^{SPACE}{marks}]*|[^{SPACE}{marks}]+"

    def _growth(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How the merging makes ``piece``: before each merge, that merge's place in the order and the outer symbols.

        None if the merging never ends in this piece.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            place, at = min((self.order.get(a + b, inf), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if place == inf:
                return None
            steps.append((place, symbols[0], symbols[-1]))
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return [*steps, (inf, piece, piece)]

    def _piece_ids(self, piece: str) -> list[int]:
        """A piece's own id, or the ids of its bytes, the last first."""
        own = self.ids.get(piece)
        return [own] if own is not None else [self.byte_ids[b] for b in reversed(piece.encode())]

    def _compatible(self, pair: int) -> bool:
        """Whether the merging leaves two pieces as they are when one follows the other.

        ``pair`` is the first one's number times ``PAIR`` plus the second one's.
        """
        before, piece = divmod(pair, PAIR)
        right = self.growth[self.pieces[piece]]
        if not before or right is None:
            return right is not None
        left = self.growth[self.pieces[before]]
        i = j = 0
        while True:
            (left_next, _, a), (right_next, b, _) = left[i], right[j]
            across = self.order.get(a + b, inf)
            if across < left_next and across <= right_next and across < inf:
                return False
            if left_next == right_next == inf:
                return True
            if left_next <= right_next:
                i += 1
            else:
                j += 1

    def _encode(self, text: str) -> tuple[int, ...]:
        """The ids of a stretch of normalised text."""
        last = [0] * (len(text) + 1)  # the last token of each prefix; the whole text's is at -1
        compatible = self.compatible
        for end, (more, piece) in self.automaton.iter(text):
            if not last[end] and compatible[last[end - more - 1] * PAIR + piece]:
                last[end] = piece
        found, at = [], len(text) - 1
        while at >= 0:
            piece = last[at]
            found += self.piece_ids[piece] if piece else self._piece_ids(text[at])  # no piece has this character
            at -= self.lengths[piece] or 1
        return tuple(found[::-1])

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without begin or end."""
        found = self.stretches(self.model.normalize(text))
        if max(map(len, found), default=0) > LONGEST:
            return list(chain.from_iterable(self.known[s] if len(s) <= LONGEST else self._encode(s) for s in found))
        return list(chain.from_iterable(map(self.known.__getitem__, found)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before every text."""
        found = b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")
        return found[1:] if found.startswith(" ") else found


@lru_cache(maxsize=4)
def load(path: str) -> PieceTokenizer:
    """The vocabulary of a model file, once per Python process."""
    return PieceTokenizer(path)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row: the ids of its whole text and the text that they give back.

    A null or empty text has no ids.  Decoding gives the text as the model normalises
    it; ``model`` is a file that all executors can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(model)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                ids = [tokenizer.encode(text.as_py() or "") for text in part.column(1)]
                columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(map(tokenizer.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )
