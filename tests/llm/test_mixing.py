from __future__ import annotations

from collections import Counter
from math import exp, factorial

from odd_documents import odd_documents, texts_of

from ripple.llm import mixing


def counts(docs, **how) -> Counter:
    return Counter(r.doc_id for r in mixing.mix(docs, **how).select("doc_id").collect())


def test_repeats_follow_the_poisson_distribution_of_their_source(spark):
    rows = [(i, "x" * 9, "en", "small" if i % 10 == 0 else "large") for i in range(20_000)]
    docs = odd_documents(spark, rows)
    weights = {"small": 1.0, "large": 2.0}
    rates = {r.source: r.rate for r in mixing.source_rates(docs, weights).collect()}
    assert abs(rates["small"] - 10 / 3) < 1e-9 and abs(rates["large"] - 2 / 3 / 0.9) < 1e-9
    found = counts(docs, weights=weights)
    for source, size in (("small", 2000), ("large", 18_000)):
        repeats = Counter(found[i] for i, _, _, s in rows if s == source)
        for k in range(6):
            expected = size * exp(-rates[source]) * rates[source] ** k / factorial(k)
            assert abs(repeats[k] - expected) < 5 * expected**0.5 + 5
    assert found == counts(docs.repartition(7), weights=weights)
    assert found != counts(docs, weights=weights, seed=1)


def test_large_rates_are_sums_of_several_variables(spark):
    rows = [(i, "x" * 9, "en", "rare" if i < 100 else "rest") for i in range(10_000)]
    found = counts(odd_documents(spark, rows), weights={"rare": 1.0})
    assert set(found) == set(range(100)) and 9_500 < sum(found.values()) < 10_500


def test_many_sources_are_joined_with_the_same_result(spark, monkeypatch):
    docs = odd_documents(spark, [(i, "text", "en", f"s{i % 7}") for i in range(500)])
    broadcast = counts(docs)
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert counts(docs) == broadcast


def test_copies_are_spread_over_the_mixture(spark):
    docs = odd_documents(spark, [(i, "text", "en", "a" if i < 50 else "b") for i in range(1000)])
    order = [r.doc_id for r in mixing.mix(docs, weights={"a": 1.0, "b": 1.0}).collect()]
    near = sum(a == b for a, b in zip(order, order[1:]))
    assert near < 0.1 * len(order)


def test_odd_documents(spark):
    mixed = mixing.mix(odd_documents(spark))
    assert sorted(mixed.columns) == sorted(odd_documents(spark).columns)
    assert {r.doc_id for r in mixed.collect()} <= {doc_id for doc_id, _ in texts_of()}
    assert mixing.mix(odd_documents(spark, [])).count() == 0
