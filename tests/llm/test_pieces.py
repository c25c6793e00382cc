from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
from odd_documents import odd_documents, texts_of

from ripple.llm import pieces
from ripple.llm.tokenizing import vocabulary_path

MODEL = vocabulary_path("piece_bpe_32k.model")
PARTS = [
    " ", "  ", "   ", "\n", "\t", "a", "e", "th", "er", "ing", "the", "▁", "é", "́", "中", "の", "한", "가", "\U0001f600",
    "\x00", "'", "!!", "==", "--", "//", ".", ",", "²", "1", "00", "<s>", "<0x41>", "</s>", "ß", " ", "　",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts_have_the_ids_of_the_merging_library(library):
    chance, tokenizer = random.Random(12), pieces.load(MODEL)
    for i in range(20_000):
        some = PARTS[: 12 if i % 3 else None] + [chr(chance.randrange(32, 0x3000))]
        text = "".join(chance.choices(some, k=chance.randrange(40)))
        ids = tokenizer.encode(text)
        assert list(ids) == library.encode(text), repr(text)
        assert tokenizer.decode(ids) == library.decode(list(ids)), repr(text)


@pytest.mark.parametrize("text", [" " * 100_001, "\n" * 50_001, "=" * 30_003, "ab" * 40_000, "\U0001f600" * 20_000])
def test_long_runs(library, text):
    ids = pieces.load(MODEL).encode(text)
    assert list(ids) == library.encode(text)
    assert pieces.load(MODEL).decode(ids) == text


def test_forgetting_does_not_change_ids(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 8)
    tokenizer = pieces.PieceTokenizer(MODEL)
    text = " ".join(f"word{i % 13} and {i}" for i in range(300))
    assert tokenizer.encode(text) == library.encode(text) == tokenizer.encode(text)
    assert len(tokenizer.known) <= 8


def test_every_row_is_encoded_and_decoded(spark, library):
    found = pieces.encoded(odd_documents(spark), MODEL).collect()
    plain = [(i, tuple(library.encode(text)), text) for i, text in texts_of()]
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == Counter(plain)
    assert pieces.encoded(odd_documents(spark, []), MODEL).count() == 0
