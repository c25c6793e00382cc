"""The operations over stored tables: splits, digests and formats, against plain programs."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from odd_documents import lower, odd_documents, texts_of

from ripple.llm import jobs

KINDS = {
    "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


@pytest.fixture()
def folder(scratch):
    return scratch + "/tables"


def test_digests_of_equal_texts(spark, folder):
    odd_documents(spark).write.parquet(f"{folder}/documents.parquet")
    found = jobs.exact_duplicates(spark, folder)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    plain = Counter((i, hashlib.sha256(lower(text).encode()).hexdigest()) for i, text in texts_of())
    assert Counter((r.doc_id, r.text_sha256) for r in found.collect()) == plain


def test_fingerprints_have_sixteen_digits(spark, folder):
    odd_documents(spark).write.parquet(f"{folder}/documents.parquet")
    found = jobs.near_duplicates(spark, folder).collect()
    assert len(found) == len(texts_of()) and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in found)
    assert {r.fingerprint for r in found if r.doc_id in (4, 5, 6)} == {"0" * 16}


def test_secret_digests_equal_a_plain_search(spark, folder):
    """Random texts put together from parts of made-up credentials."""
    chance = random.Random(9)
    parts = ["password", "Token", "=", ": ", '"', " ", "\n", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "x.y", "\U0001f600"]
    rows = [(i, "".join(chance.choices(parts, k=chance.randrange(40))), "en", "a") for i in range(300)]
    odd_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in jobs.secrets_found(spark, folder).collect()}
    some = Counter()
    for i, text, *_ in rows:
        spans = []
        for place, (kind, pattern) in enumerate(KINDS.items()):
            own = [m for m in re.finditer(pattern, text) if len(m[1]) >= SHORTEST[kind]]
            spans += [(m.start(), place, m.end(), kind) for m in own]
            some[kind] += len(own)
            assert found[i][f"n_{kind}"] == len(own)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert min(some.values()) > 10


def test_the_language_model_holds_out_a_fifth_by_id(spark, folder):
    rows = [(i, "some words to learn" if i % 2 else "other words", "en", "a") for i in range(40)]
    odd_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    found = jobs.language_scores(spark, folder).collect()
    held_out = {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    assert {r.doc_id for r in found if r.held_out} == held_out
    learnt = sum(len(text.split()) + 1 for i, text, *_ in rows if i not in held_out)
    assert {r.train_tokens for r in found} == {learnt}
