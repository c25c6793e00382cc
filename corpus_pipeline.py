"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``folder`` has the stored
tables, and works on all that the stage before it kept.  ``run`` writes every
stage's result to the shared checkpoint folder and reads it back, so a failure
repeats one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm import exact_dedup, mixing, packing, quality_classifier, simhash, tokenizing
from ripple.llm.corpus import numbered, read_documents, staged
from ripple.llm.jobs import END_ID

#: Documents with a lower probability of good quality are dropped.
LEAST_QUALITY = 0.7
#: Numbers of dropped rows that are sent to all tasks at most (8 bytes each); with more, the texts are shuffled.
MOST_BROADCAST = 4_000_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = quality_classifier.train(docs, labels)
    return quality_classifier.keep(docs, weights, LEAST_QUALITY)


def _keep_one(docs: DataFrame, groups_of: Callable[[DataFrame], DataFrame], best: Column) -> DataFrame:
    """Of each group of rows, keep the one with the largest ``best``.

    Rows are told apart by a number of their own, so those that repeat a
    ``doc_id`` or have none are copies like any other.  ``groups_of`` gets the
    numbers as ``doc_id``, beside the texts, and returns ``doc_id, group``.
    """
    rows = numbered(docs, "_row")
    groups = groups_of(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    members = staged(groups.join(rows.select("_row", "doc_id"), "_row"), "copies")
    kept = members.groupBy("group").agg(F.max(F.struct(best, "_row"))["_row"].alias("_row"))
    dropped = staged(members.select("_row").join(kept, "_row", "left_anti"), "dropped-rows")
    if dropped.count() <= MOST_BROADCAST:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows with the same text, keep the one with the largest id."""

    def groups(rows: DataFrame) -> DataFrame:
        return exact_dedup.deduplicate(rows).where("group_size > 1").select("doc_id", F.col("keep_id").alias("group"))

    return _keep_one(docs, groups, F.col("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the row with the smallest id."""

    def groups(rows: DataFrame) -> DataFrame:
        found = simhash.near_duplicates(rows, words_per_shingle=3, max_distance=2)
        return found.select("doc_id", F.col("component_id").alias("group"))

    return _keep_one(docs, groups, -F.col("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources and thin out large ones."""
    return mixing.mix(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place each document's tokens in training sequences of 1024."""
    return packing.pack(packing.pieces(docs, tokenizing.vocabulary_path(), END_ID))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
