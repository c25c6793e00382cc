from __future__ import annotations

from odd_documents import odd_documents

from ripple.llm import token_counts, tokenizing

ROWS = [(1, "one two", "en", "a"), (2, "three", "en", "a"), (3, None, None, None), (4, "vier", "de", "b")]


def count(spark, rows):
    return token_counts.count_tokens(odd_documents(spark, rows), tokenizing.vocabulary_path(), "v1")


def totals(spark, store):
    return {tuple(r)[:2]: (r.documents, r.tokens) for r in token_counts.totals(spark, store).collect()}


def test_totals_follow_inserts_revisions_and_deletes(spark, scratch):
    assert totals(spark, scratch) == {}
    assert token_counts.commit(token_counts.inserted(count(spark, ROWS)), scratch, 1)
    assert totals(spark, scratch) == {("a", "en"): (2, 3), (None, None): (1, 0), ("b", "de"): (1, 1)}
    changes = token_counts.revised(count(spark, ROWS[:1]), count(spark, [(1, "one two three", "en", "b")]))
    assert token_counts.commit(changes, scratch, 2)
    assert token_counts.commit(token_counts.deleted(count(spark, ROWS[2:])), scratch, 3)
    expected = {("a", "en"): (1, 1), ("b", "en"): (1, 3)}
    assert totals(spark, scratch) == expected
    assert not token_counts.commit(changes, scratch, 2)  # delivered again
    assert totals(spark, scratch) == expected


def test_a_batch_without_changes(spark, scratch):
    assert token_counts.commit(token_counts.inserted(count(spark, [])), scratch, 1)
    assert totals(spark, scratch) == {}
