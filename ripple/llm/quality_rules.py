"""Quality rules on whole texts, and boilerplate lines that many documents of a host share.

A line's key is the hash of its normalised words.  A line found in more of a
host's distinct texts than its limit allows is boilerplate; copies of one text
count once, so a much copied document does not condemn itself.  In a large
host, a line is also boilerplate once it is in so many texts that only a
template explains it, however small their share.  Near copies share most of
their lines, so texts that mostly consist of such lines count as one there.  Boilerplate
lines are removed, and documents that lose most of their words are rejected,
as are short and repetitive ones.

Everything here is built-in column functions.  A text's own repeats are
counted inside its row; across rows only line hashes are shuffled, counted in
each task first, and lines that a large part of the corpus shares are dealt
over several tasks where they meet their documents again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.llm.corpus import join_dealt, staged

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Limits:
    """``share`` and ``documents``: a boilerplate line is in more than both, of a host's distinct texts.

    A line in more than ``most_documents`` of them is boilerplate whatever its
    share.  Texts with more than ``copied`` of their words in lines that common
    are taken for near copies and count as one text.

    A document is rejected if it has fewer than ``words``, if more than
    ``repeated`` of its words lie in repeated runs of three, or if fewer than
    ``left`` of them are left when boilerplate lines are gone.
    """

    share: float = 0.05
    documents: int = 10
    most_documents: int = 1000
    copied: float = 0.5
    words: int = 50
    repeated: float = 0.5
    left: float = 0.3


def words_of(text: Column) -> Column:
    """The words of a text; white space is the space and the characters 9 to 13."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def _with_word(lines: Column) -> Column:
    return F.filter(lines, lambda line: F.btrim(line, F.lit(SPACES)) != "")


def _line(line: Column) -> Column:
    """A line's key, the hash of its words in lower case, and its number of words."""
    words = words_of(line)
    return F.struct(F.xxhash64(F.lower(F.array_join(words, " "))).alias("key"), F.size(words).alias("words"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, and key and word count of each of its lines.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines equal to an earlier one, and
    ``n_repeat_words`` words in runs of three that the text has twice or more.
    Runs are compared by their hashes, sorted with each run's position in the
    lowest bits, so that equal ones become neighbours.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    counted = texts.select(
        "row", "doc_id", "host",
        F.xxhash64("text").alias("text_key"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        _with_word(F.split("text", "\n", -1)).alias("lines"),
        F.transform(words_of(F.col("text")), lambda word: F.xxhash64(word)).alias("words"),
    )
    position_bits = F.length(F.bin(F.size("words")))
    run = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.call_function("shiftleft", run(word, i), position_bits).bitwiseOR(i.cast("long")),
    )
    sorted_runs = counted.select("*", F.sort_array(runs).alias("runs"), position_bits.alias("bits"))
    hashed = lambda value: F.call_function("shiftright", value, F.col("bits"))
    repeated = F.filter(
        "runs",
        lambda own, i: (hashed(own) == hashed(F.get("runs", i - 1))) | (hashed(own) == hashed(F.get("runs", i + 1))),
    )
    position = lambda own: own - F.call_function("shiftleft", hashed(own), F.col("bits"))
    covered = F.flatten(F.transform(repeated, lambda own: F.sequence(position(own), position(own) + 2)))
    return sorted_runs.select(
        "row", "doc_id", "host", "text_key",
        F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        F.transform("lines", _line).alias("lines"),
    )


def boilerplate_lines(statistics: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``host, key, texts``: the lines that more of a host's distinct texts have than the limits allow."""
    seen = statistics.select("host", "text_key", F.explode("lines.key").alias("key")).distinct()
    common = seen.groupBy("host", "key").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > limits.documents)
    hosts = statistics.select("host", "text_key").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_texts"))
    shared = staged(join_dealt(common, hosts, ["host"], "key"), "common-lines")

    frequent = shared.where(F.col("texts") > limits.most_documents).select("host", "key")
    lines = statistics.select("row", "host", "text_key", "n_words", F.explode("lines").alias("line"))
    held = (
        join_dealt(lines.select("row", "host", "text_key", "n_words", "line.*"), frequent, ["host", "key"], "row")
        .groupBy("row", "host", "text_key", "n_words").agg(F.sum("words").alias("held"), F.collect_set("key").alias("keys"))
    )
    originals = held.where(F.col("held") <= limits.copied * F.col("n_words"))
    spread = (
        originals.select("host", "text_key", F.explode("keys").alias("key")).distinct()
        .groupBy("host", "key").agg(F.count(F.lit(1)).alias("originals"))
    )
    copies = (F.col("texts") > F.col("originals")).cast("long")
    return (
        shared.join(spread, ["host", "key"], "left")
        .where(
            (F.col("texts") > limits.share * F.col("host_texts"))
            | (F.col("originals") + copies > limits.most_documents)
        )
        .select("host", "key", "texts")
    )


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``boilerplate`` and ``kept``.

    ``boilerplate`` has the keys of the lines to remove and ``n_removed_words``
    their words.  Null texts are empty and so rejected; documents without a
    source share one host.
    """
    statistics = staged(text_statistics(docs), "text-statistics")
    lines = statistics.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    removed = (
        join_dealt(lines, boilerplate_lines(statistics, limits), ["host", "key"], "row")
        .groupBy("row").agg(F.sum("words").alias("n_removed_words"), F.collect_set("key").alias("boilerplate"))
    )
    failed = (F.col("n_words") < limits.words) | (F.col("n_repeat_words") > limits.repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return (
        statistics.drop("lines", "text_key", "host").join(removed, "row", "left").drop("row")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0).cast("long")))
        .withColumn("boilerplate", F.coalesce("boilerplate", F.array().cast("array<long>")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= limits.left * F.col("n_words")))
    )


def without_lines(text: str, boilerplate: str) -> Column:
    """Column ``text`` without the lines whose keys are in column ``boilerplate``."""
    keep = lambda line: ~F.array_contains(boilerplate, _line(line)["key"])
    return F.array_join(F.filter(F.split(text, "\n", -1), keep), "\n")
