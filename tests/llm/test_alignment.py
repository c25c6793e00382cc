from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from odd_documents import ROWS, odd_documents
from tokenizers import Tokenizer

from ripple.llm import alignment
from ripple.llm.corpus import staged
from ripple.llm.tokenizing import vocabulary_path

RANKS, MODEL = vocabulary_path(), vocabulary_path("piece_bpe_32k.model")
#: The second altered by the piece model, the third with the string of an added token.
MORE = [(20, " two  spaces first", "en", "a"), (21, "low▁line", "en", "a"), (22, "end <|endoftext|> here </s>", "en", "a")]


def plain_rows(rows: list[tuple]) -> list[tuple]:
    """``doc_id, n_a, n_b, groups, linked pairs`` by walking along both encodings."""
    first, second = Tokenizer.from_file(os.path.splitext(RANKS)[0] + ".json"), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    first.encode_special_tokens = True
    found = []
    for doc_id, text, *_ in rows:
        if not text or "▁" in text:
            found.append((doc_id, 0, 0, "", []))
            continue
        encoding = first.encode(" " + text, add_special_tokens=False)
        a_left, b_left = list(encoding.ids), second.encode(text)
        sizes = lambda ids, size: [size(i) for i in ids]
        a_size = sizes(a_left, lambda i: len(first.id_to_token(i)))  # one character stands for each byte
        b_size = sizes(b_left, lambda i: 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()))
        groups, links, a_own, b_own, ahead = [], [], [], [], 0
        n_a, n_b = len(a_left), len(b_left)
        while a_left or b_left:
            if ahead <= 0:
                a_own.append(a_left.pop(0))
                ahead += a_size.pop(0)
            else:
                b_own.append(b_left.pop(0))
                ahead -= b_size.pop(0)
            if ahead == 0:
                groups.append(f"{','.join(map(str, a_own))}|{','.join(map(str, b_own))}")
                links.append((a_own[-1], b_own[-1]))
                a_own, b_own = [], []
        found.append((doc_id, n_a, n_b, ";".join(groups), links))
    return found


@pytest.mark.parametrize("common", [1e-6, 1e-2, 2.0])
def test_groups_and_corpus_counts_equal_a_plain_walk(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)
    chance = random.Random(13)
    words = "river Rivers the running 1999 naïve 中文 \U0001f600 x=y;\n don't".split(" ")
    rows = ROWS + MORE + [(100 + i, " ".join(chance.choices(words, k=40)), "en", "a") for i in range(40)]
    plain = plain_rows(rows)
    counts = Counter(link for row in plain for link in row[4])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = Counter(
        (i, n_a, n_b, groups, len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
        for i, n_a, n_b, groups, links in plain
    )
    aligned = staged(alignment.aligned(odd_documents(spark, rows), RANKS, MODEL), "aligned")
    found = alignment.with_counts(aligned, alignment.pair_counts(aligned)).collect()
    assert Counter((r.doc_id, r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in found) == expected


def test_empty_tables(spark):
    aligned = staged(alignment.aligned(odd_documents(spark, []), RANKS, MODEL), "aligned")
    assert alignment.with_counts(aligned, alignment.pair_counts(aligned)).count() == 0
