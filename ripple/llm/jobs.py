"""The corpus operations over stored tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm import (
    alignment,
    exact_dedup,
    html_text,
    language_model,
    mixing,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    tokenizing,
)
from ripple.llm.corpus import hash_split, read_documents, staged

#: Token id that ends every document of a training sequence.
END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    cut = packing.pieces(read_documents(spark, folder), tokenizing.vocabulary_path(), END_ID)
    return packing.pack(cut)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with its text."""
    found = exact_dedup.deduplicate(read_documents(spark, folder))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint of three-word shingles and its group of near copies."""
    found = simhash.near_duplicates(read_documents(spark, folder), words_per_shingle=3, max_distance=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has credentials, with counts and a digest of those found by pattern alone."""
    found = secrets.find_secrets(read_documents(spark, folder))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its small sources repeated and its large ones thinned, in random order."""
    return mixing.mix(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, learnt from three quarters of the labels."""
    docs = read_documents(spark, folder)
    held_out = hash_split("doc_id", 4) == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    weights = quality_classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality_classifier.score(docs.select("doc_id", "text"), weights)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(spark.read.parquet(f"{folder}/pages.parquet"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    return quality_rules.judge(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_words",
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's log10 probability under models of four fifths of the corpus."""
    docs = read_documents(spark, folder)
    held_out = hash_split("doc_id", 5) == 1
    scored = language_model.score(docs, docs.where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each text's ids in the piece vocabulary, and a digest of the text decoded from them."""
    found = pieces.encoded(read_documents(spark, folder), tokenizing.vocabulary_path(PIECE_MODEL))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each text's byte-pair tokens and pieces line up, and how usual its links are in the corpus."""
    docs = read_documents(spark, folder)
    found = alignment.aligned(docs, tokenizing.vocabulary_path(), tokenizing.vocabulary_path(PIECE_MODEL))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.regexp_count("groups", F.lit(";")) + 1)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = found.select(
        "doc_id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), digest.alias("groups_sha256"), "pairs", "times"
    )
    found = staged(found, "aligned-tokens")
    return alignment.with_counts(found, alignment.pair_counts(found)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
