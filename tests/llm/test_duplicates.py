from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import xxhash
from odd_documents import PROSE, lower, odd_documents, texts_of

from ripple.llm import exact_dedup, simhash


def sha(text: str) -> bytes:
    return hashlib.sha256(lower(text).encode()).digest()


def test_the_largest_id_of_equal_texts_stays(spark):
    expected = []
    groups = {}
    for doc_id, text in texts_of():
        groups.setdefault(sha(text), []).append(doc_id)
    for doc_id, text in texts_of():
        ids = groups[sha(text)]
        keep = max((i for i in ids if i is not None), default=None)
        expected.append((doc_id, sha(text), keep, len(ids), doc_id == keep))
    found = [(r.doc_id, bytes(r.digest), r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(odd_documents(spark)).collect()]
    assert Counter(found) == Counter(expected)
    assert exact_dedup.deduplicate(odd_documents(spark, [])).count() == 0


def test_texts_of_an_earlier_corpus_are_not_kept(spark):
    earlier = exact_dedup.digests(odd_documents(spark, [(1, "old", "en", "a"), (2, "OLD", "en", "a"), (3, "other", "en", "a")]))
    index = exact_dedup.build_index(earlier, shards=3)
    later = odd_documents(spark, [(7, "Old", "en", "a"), (8, "new", "en", "a"), (9, "NEW", "en", "a")])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(later, index, shards=3).collect()}
    assert found == {7: (2, 2, False), 8: (9, 2, False), 9: (9, 2, True)}


def test_a_text_with_most_documents_is_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_SHARD", 16)
    rows = [(i, "copy" if i % 3 else f"own {i}", "en", "a") for i in range(600)]
    found = exact_dedup.deduplicate(odd_documents(spark, rows)).collect()
    assert Counter((r.keep_id, r.group_size, r.kept) for r in found)[599, 400, False] == 399
    assert sum(r.kept for r in found) == 201


def test_perfect_hash_has_a_slot_for_each_digest():
    words = np.frombuffer(b"".join(sha(str(i)) for i in range(3000)), "<u8").reshape(-1, 4)
    sizes, bits = exact_dedup.perfect_hash(words)
    assert sorted(exact_dedup.slots(words, sizes, bits)) == list(range(3000))


def fingerprint(text: str, n: int = 3) -> int:
    words = lower(text).split(" ") if text.strip() else []
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    label[a], changed = label[b], True
    return label


def test_near_copies_are_grouped_as_by_comparing_all_pairs(spark):
    chance = random.Random(3)
    words = PROSE.split() * 12
    rows = []
    for i in range(120):  # near copies of one text, and as many texts of their own
        own = list(words)
        for _ in range(chance.randrange(3)):
            own[chance.randrange(len(own))] = f"w{i}"
        rows.append((i, " ".join(own), "en", "a"))
        rows.append((1000 + i, " ".join(chance.choices(words, k=chance.randrange(5))), "en", "a"))
    prints = {i: fingerprint(text) for i, text, _, _ in rows}
    found = simhash.near_duplicates(odd_documents(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == components(prints, 2)


def test_links_are_all_pairs_within_the_distance_once(spark):
    chance = random.Random(4)
    start = [chance.getrandbits(64) for _ in range(5)] + [0, 2**64 - 1]
    prints = {p ^ sum(1 << b for b in chance.sample(range(64), chance.randrange(4))) for p in start for _ in range(60)}
    signed = {p - (p >> 63 << 64) for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in (0, 1, 2):
        found = [tuple(sorted(r)) for r in simhash.links(table, distance).collect()]
        expected = {(a, b) for a in signed for b in signed if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= distance}
        assert len(found) == len(set(found)) and set(found) == expected


def test_long_chains_reach_their_smallest_node(spark):
    order = random.Random(5).sample(range(200), 200)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    nodes = spark.range(205).withColumnRenamed("id", "node")
    assert {tuple(r) for r in simhash.smallest_reachable(nodes, edges).collect()} == {
        (n, 0 if n < 200 else n) for n in range(205)
    }


def test_odd_documents_have_a_group_each(spark):
    found = simhash.near_duplicates(odd_documents(spark)).collect()
    assert len(found) == len(texts_of())
    by_id = {r.doc_id: r for r in found}
    assert {by_id[i].component_id for i in (4, 5, 6)} == {4} and by_id[4].fingerprint == 0
    assert {by_id[i].component_id for i in (1, 2, 3)} == {1}
    assert simhash.near_duplicates(odd_documents(spark, [])).count() == 0


def test_repeated_and_missing_ids_keep_their_rows(spark):
    """Fingerprints are set by hand: 1 and 7 are linked through 3, which only a row without an id has."""
    monkey = {"one": 1, "bridge": 3, "seven": 7, "far": 255}
    rows = [(1, "one", "en", "a"), (1, "far", "en", "a"), (None, "bridge", "en", "a"), (5, "seven", "en", "a"), (5, "seven", "en", "a"), (2, "far", "en", "a")]
    prints = spark.createDataFrame([(i, monkey[text]) for i, text, *_ in rows], "doc_id long, fingerprint long")
    original = simhash.fingerprints
    simhash.fingerprints = lambda docs, words: prints
    try:
        found = simhash.near_duplicates(odd_documents(spark, rows), max_distance=1).collect()
    finally:
        simhash.fingerprints = original
    assert Counter(tuple(r) for r in found) == Counter(
        [(1, 1, 1), (1, 255, 1), (None, 3, 1), (5, 7, 1), (5, 7, 1), (2, 255, 1)]
    )
