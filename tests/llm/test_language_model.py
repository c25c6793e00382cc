from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import xxhash
from odd_documents import lower, odd_documents, texts_of

from ripple.llm import language_model

SETTINGS = language_model.Settings(classes=12, feature_rows=512, group_rows=1024, frequent=0.02)


def tokens(text: str) -> list[str | None]:
    return [*lower(text).encode().split(), None]


def test_base_scores_and_counts_equal_a_plain_program(spark):
    training = texts_of()[:8]
    counts = Counter(t for _, text in training for t in tokens(text))
    total, vocabulary = sum(counts.values()), len(counts)
    docs = odd_documents(spark)
    found = language_model.score(docs, odd_documents(spark, [(i, t, "en", "a") for i, t in training]), SETTINGS)
    plain = Counter()
    for doc_id, text in texts_of():
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (vocabulary + 1))) for t in own)
        plain[doc_id, len(own), sum(counts[t] > 0 for t in own), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found.collect()) == plain


def test_empty_tables(spark):
    docs, none = odd_documents(spark), odd_documents(spark, [])
    assert language_model.score(none, docs, SETTINGS).count() == 0
    assert {r.n_known for r in language_model.score(docs, none, SETTINGS).collect()} == {0}


def test_word_order_is_learnt(spark):
    chance = random.Random(8)
    sentence = lambda: " ".join(chance.choice(["the cat sat", "a dog ran", "my hen hid"]) for _ in range(30))
    training = odd_documents(spark, [(i, sentence(), "en", "a") for i in range(60)])
    held_out = [sentence() for _ in range(10)]
    mixed = [" ".join(chance.sample(text.split(), 90)) for text in held_out]
    rows = [(i, text, "en", "a") for i, text in enumerate(held_out + mixed)]
    found = {r.doc_id: r for r in language_model.score(odd_documents(spark, rows), training, SETTINGS).collect()}
    assert all(found[i].score > found[i].base_score + 10 for i in range(10))
    assert all(found[i].score > found[i + 10].score + 20 for i in range(10))


def test_probabilities_of_all_words_sum_to_one_in_every_context(spark):
    rows = [(i, text, "en", "a") for i, text in enumerate(["b c d b", "c c d", "e"])]
    training = odd_documents(spark, rows)
    alone = {r.doc_id: r.score for r in language_model.score(odd_documents(spark, [(0, "", "en", "a"), *[(i + 1, w, "en", "a") for i, w in enumerate("bcde")]]), training, SETTINGS).collect()}
    assert sum(10**score for score in alone.values()) < 1  # first words, each followed by an end
    weights = np.random.default_rng(1).normal(size=(SETTINGS.feature_rows, SETTINGS.classes))
    logs = language_model.log_probabilities(np.arange(144), weights, np.zeros(12), SETTINGS)
    assert np.allclose(np.exp(logs).sum(axis=1), 1)


def test_swapping_words_with_the_same_ending_changes_the_score(spark):
    rows = [(i, "ripe lemon falls on the wagon " * 5, "en", "a") for i in range(20)]
    texts = ["ripe lemon falls on the wagon", "ripe wagon falls on the lemon"]
    found = {
        r.doc_id: r
        for r in language_model.score(
            odd_documents(spark, [(i, text, "en", "a") for i, text in enumerate(texts)]), odd_documents(spark, rows), SETTINGS
        ).collect()
    }
    assert abs(found[0].base_score - found[1].base_score) < 1e-9
    assert found[0].score > found[1].score + 0.5


def test_group_probabilities_equal_a_plain_program(spark):
    chance = random.Random(2)
    texts = [" ".join(chance.choices("ash oak elm fir yew bay box".split(), k=chance.randrange(30))) for _ in range(40)]
    classes, groups, damping, rate = SETTINGS.classes, 16, SETTINGS.group_damping, SETTINGS.group_rate

    def steps(text):
        """Of each token: class, group, and hashes of the word before, the skipped word and both."""
        words = [w.encode() for w in text.split()]
        keys = [xxhash.xxh64_intdigest(w) for w in [b" ", b" ", *words, b" "]]
        own = [*language_model.word_classes(words, classes).tolist(), 0]
        one, two, three = map(int, language_model.SPREAD)
        for c, skipped, before, key in zip(own, keys, keys[1:], keys[2:]):
            yield c, key >> 60, [before * one % 2**64, skipped * two % 2**64, (before ^ skipped * three % 2**64) * one % 2**64]

    sizes = np.zeros((classes, groups))
    for text in texts:
        for c, g, _ in steps(text):
            sizes[c, g] += 1
    start = language_model.untrained_groups(sizes, SETTINGS)
    assert start.rows.min() >= 1 and start.rows.sum() == SETTINGS.group_rows
    share = lambda c, g: (sizes[c, g] + 0.5) / (sizes[c].sum() + 0.5 * groups)
    place = lambda c, h: int(start.starts[c]) + (h >> 20) % int(start.rows[c])
    seen = Counter((place(c, h), g) for text in texts for c, g, hashes in steps(text) for h in hashes)
    met = Counter(row for row, _ in seen.elements())

    def score(c, g, hashes):
        moves = [(seen[place(c, h), g] + damping) / (met[place(c, h)] * share(c, g) + damping) for h in hashes]
        return share(c, g) * math.prod(moves) ** rate

    model = language_model.train_groups(odd_documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]), sizes, SETTINGS)
    for text in [*texts[:5], "oak unseen elm", ""]:
        words = [w.encode() for w in text.split()]
        own = np.append(language_model.word_classes(words, classes), 0)
        found = model.log_probabilities(language_model.word_keys([*words, b" "]), own)
        plain = [math.log(score(c, g, h) / sum(score(c, other, h) for other in range(groups))) for c, g, h in steps(text)]
        assert np.allclose(found, plain, atol=1e-4)
