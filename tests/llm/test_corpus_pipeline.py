from __future__ import annotations

import os
import random

import corpus_pipeline
from odd_documents import PROSE, odd_documents


def test_each_stage_takes_effect(spark, scratch):
    chance = random.Random(9)
    text = lambda: " ".join(chance.choice(PROSE.split()) + chance.choice(["", "s", "ed"]) for _ in range(150))
    rows = [(i, text(), "en", f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, rows[i][1].upper(), "en", "s0") for i in range(10)]
    rows += [(200 + i, rows[i + 20][1] + " end", "en", "s1") for i in range(10)]
    rows += [(300 + i, " ".join(w + "&&&" for w in text().split()), "en", "s2") for i in range(30)]
    rows += [(400, None, None, None), (401, "", "en", "s1")]
    odd_documents(spark, rows).write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 300)) for i, *_ in rows if i % 2 == 0 and i < 400], "doc_id long, quality int")
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))

    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, exact, near, mixed = kept
    assert good >= {*range(60), *range(100, 110), *range(200, 210)} and not good & set(range(300, 330))
    assert {*range(100, 110)} <= exact and not exact & set(range(10))
    assert near < exact and set(range(20, 30)) <= near
    assert mixed <= near
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == mixed


def test_one_row_stays_of_rows_that_repeat_an_id_or_have_none(spark, scratch):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(150))
    rows = [(i, text(i), "en", "a") for i in range(5)] * 2 + [(None, text(9), "en", "a")] * 3 + [(None, text(0), "en", "a")]
    exact = corpus_pipeline.drop_exact_copies(spark, odd_documents(spark, rows), scratch)
    ids = sorted((r.doc_id for r in exact.collect()), key=str)
    assert ids == [0, 1, 2, 3, 4, None]
    rows += [(7, text(1) + " end", "en", "a"), (None, text(2) + " end", "en", "a")]
    near = corpus_pipeline.drop_near_copies(spark, odd_documents(spark, rows), scratch)
    assert sorted((r.doc_id for r in near.collect()), key=str) == ids


def test_an_empty_corpus(spark, scratch):
    odd_documents(spark, []).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
