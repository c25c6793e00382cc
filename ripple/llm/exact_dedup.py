"""Exact duplicates by full digests in minimal perfect hash tables.

Texts are equal if they are the same after lower-casing A-Z; their SHA-256
digests stand for them.  An index of known texts keeps one slot for each
distinct digest, holding the complete digest, the document that stays for it
and how many documents have it.  A minimal perfect hash finds the slot without
storing keys or pointers, and comparing the whole digest with the slot's tells
members from texts that the index has never seen.  Members take their answer
from the slot; the others are grouped among themselves.

The index is split into shards by hash, each a few hundred kilobytes, and a
document meets only its own shard.  Shards that a much repeated text fills with
documents are read by several tasks at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.llm.corpus import staged, text_bytes

KEYS_PER_SHARD = 4096
#: A shard with more than this share of all documents is read by several tasks;
#: so there are fewer such shards than its inverse, and a task reads 20 MB for 50 billion documents.
HOT_SHARE = 1e-5
#: Bits for each key that is left, at each level of the hash.
SPREAD = 2


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` (SHA-256 of the text with A-Z lower-cased); a null text is empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(text.as_py().lower()).digest() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(hashed, "doc_id long, digest binary")


def _words(found: pa.ChunkedArray) -> np.ndarray:
    """The digests as rows of four unsigned 64-bit words."""
    return np.frombuffer(b"".join(found.to_pylist()), dtype="<u8").reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = words[:, level % 4] + np.uint64(level) * words[:, (level + 1) % 4]
    return (mixed % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """A minimal perfect hash of distinct digests: the size of each level and all levels' bits.

    At each level the keys that no other key collides with get their bit set;
    the rest go on to the next level.  A key's slot is the number of bits set
    before its own.
    """
    sizes, bits = [], []
    while len(words):
        size = SPREAD * len(words) + 1
        at = _positions(words, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        words = words[~alone[at]]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, dtype=bool)


def slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Each digest's slot; -1, or any slot, for a digest that the hash was not made from."""
    before = np.cumsum(bits) - 1
    found = np.full(len(words), -1, dtype=np.int64)
    left, start = np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + _positions(words[left], level, size)
        hit = bits[at]
        found[left[hit]] = before[at[hit]]
        left, start = left[~hit], start + size
    return found


INDEX_SCHEMA = (
    "shard long, sizes array<int>, bits binary, digests binary, keep_ids array<long>, group_sizes array<long>"
)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def _grouped(prints: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest ``doc_id`` and the number of documents."""
    return prints.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def build_index(prints: DataFrame, shards: int) -> DataFrame:
    """The index of the texts in ``prints`` (``doc_id, digest``), one row per shard; it can be stored as a table."""

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        words = _words(rows["digest"])
        sizes, bits = perfect_hash(words)
        order = np.argsort(slots(words, sizes, bits))
        ordered = rows.take(pa.array(order))
        return pa.table(
            {
                "shard": pa.array([key[0].as_py()], pa.int64()),
                "sizes": pa.array([sizes], pa.list_(pa.int32())),
                "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                "digests": pa.array([words[order].tobytes()], pa.binary()),
                "keep_ids": pa.array([ordered["keep_id"].to_pylist()], pa.list_(pa.int64())),
                "group_sizes": pa.array([ordered["group_size"].to_pylist()], pa.list_(pa.int64())),
            }
        )

    return _grouped(prints).withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(fill, INDEX_SCHEMA)


def look_up(prints: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``prints`` plus ``keep_id, group_size`` from the index, and ``known``: whether it holds the digest."""
    rows = prints.withColumn("shard", _shard(shards))
    total = prints.count()
    per_task = max(2 * KEYS_PER_SHARD, int(total * HOT_SHARE))
    counts = rows.groupBy("shard").count().where(F.col("count") > per_task)
    hot = counts.select("shard", F.ceil(F.col("count") / per_task)).collect()  # fewer than 1 / HOT_SHARE rows

    def with_turns(df: DataFrame, turns: Callable[[Column], Column]) -> DataFrame:
        tasks = F.broadcast(df.sparkSession.createDataFrame(hot, "shard long, tasks long"))
        joined = df.join(tasks, "shard", "left").withColumn("turn", turns(F.coalesce("tasks", F.lit(1))))
        return joined.drop("tasks")

    rows = with_turns(rows, lambda tasks: F.pmod(F.xxhash64("doc_id"), tasks))
    index = with_turns(index, lambda tasks: F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)))

    def compare(rows: pa.Table, shard: pa.Table) -> pa.Table:
        columns = [rows["doc_id"], rows["digest"]]
        nothing = pa.nulls(len(rows), pa.int64())
        if not len(shard) or not len(rows):
            found = [nothing, nothing, pa.array(np.zeros(len(rows), dtype=bool))]
        else:
            own = {name: shard[name][0] for name in shard.column_names}
            sizes, words = own["sizes"].as_py(), _words(rows["digest"])
            bits = np.unpackbits(np.frombuffer(own["bits"].as_py(), np.uint8), count=sum(sizes)).astype(bool)
            held = np.frombuffer(own["digests"].as_py(), dtype="<u8").reshape(-1, 4)
            at = slots(words, sizes, bits)
            known = (at >= 0) & (held[at] == words).all(axis=1)
            where = pa.array(np.where(known, at, 0), mask=~known)
            found = [own["keep_ids"].values.take(where), own["group_sizes"].values.take(where), pa.array(known)]
        return pa.table(columns + found, names=["doc_id", "digest", "keep_id", "group_size", "known"])

    return (
        rows.groupBy("shard", "turn")
        .cogroup(index.groupBy("shard", "turn"))
        .applyInArrow(compare, "doc_id long, digest binary, keep_id long, group_size long, known boolean")
    )


def shard_count(prints: DataFrame) -> int:
    return max(1, -(-prints.count() // KEYS_PER_SHARD))


def deduplicate(docs: DataFrame, index: DataFrame | None = None, shards: int = 0) -> DataFrame:
    """Which document stays for each row: ``doc_id, digest, keep_id, group_size, kept``.

    Without ``index``, ``docs`` are indexed first and of equal texts the
    document with the largest ``doc_id`` stays.  With the index of an earlier
    corpus and its number of ``shards``, texts that it holds are not kept (the
    earlier document stays for them), and new ones are grouped among
    themselves.  Rows that repeat both text and ``doc_id`` are all kept or
    all dropped; a null ``doc_id`` stays only for a text that no other has.
    """
    prints = staged(digests(docs), "digests")
    if index is None:
        shards = shard_count(prints)
        found = look_up(prints, staged(build_index(prints, shards), "digest-index"), shards)
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return found.select("doc_id", "digest", "keep_id", "group_size", kept.alias("kept"))
    found = staged(look_up(prints, index, shards), "digest-matches")
    fresh = found.where("not known").select("doc_id", "digest")
    fresh = fresh.join(_grouped(fresh), "digest").select("doc_id", "digest", "keep_id", "group_size")
    return (
        found.where("known").select("doc_id", "digest", "keep_id", "group_size", F.lit(False).alias("kept"))
        .unionByName(fresh.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    )
