"""Token totals by source, language and tokenizer version, maintained by signed changes.

A change says that a document was inserted (+1), deleted (-1), or revised (-1
with its old count and +1 with its new one).  A batch of changes is reduced to
one row per group and committed as a folder of its own, so its size does not
depend on the corpus.  Totals are the sum of all committed batches.

A batch is written beside the others and then renamed to its number, which happens at
once or not at all.  Committing a batch again leaves the first commit, so a
job that failed is simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm import tokenizing
from ripple.sources.snapshots import exists, filesystem

GROUP = ["source", "lang", "tokenizer"]
CHANGE_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of every row; a null text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizing.load(vocabulary)
        for batch in batches:
            tokens = [len(tokenizer.ids(text.as_py() or "")) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([version] * len(batch), pa.string()), pa.array(tokens, pa.int64())],
                names=["doc_id", *GROUP, "tokens"],
            )

    columns = [F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text"]
    return docs.select(*columns).mapInArrow(
        count, "doc_id long, source string, lang string, tokenizer string, tokens long"
    )


def inserted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(1))


def deleted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(-1))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the counts ``old`` of some documents by ``new``; their groups may differ."""
    return deleted(old).unionByName(inserted(new))


def commit(changes: DataFrame, store: str, batch: int) -> bool:
    """Commit ``changes`` (rows of :func:`count_tokens` with ``sign``) as batch number ``batch``.

    Returns False, and changes nothing, if that batch is already committed.
    """
    spark = changes.sparkSession
    final = f"{store.rstrip('/')}/batches/batch={batch}"
    if exists(spark, final):
        return False
    sign = F.col("sign")
    written = f"{store.rstrip('/')}/writing/{uuid.uuid4().hex}"
    (
        changes.groupBy(*GROUP)
        .agg(F.sum(sign).cast("long").alias("documents"), F.sum(sign * F.col("tokens")).cast("long").alias("tokens"))
        .write.parquet(written)
    )
    fs, source = filesystem(spark, written)
    _, target = filesystem(spark, final)
    fs.mkdirs(target.getParent())
    # Renaming to a folder that another writer has made meanwhile would move into it.
    return not fs.exists(target) and bool(fs.rename(source, target))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; groups that are gone are left out."""
    batches = f"{store.rstrip('/')}/batches"
    if not exists(spark, batches):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return (
        spark.read.schema(CHANGE_SCHEMA).parquet(batches).groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
