"""Near-duplicate groups by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in few bits are linked, and linked documents form a
group, through other documents too.

Links are found by multi-index hashing.  A fingerprint is cut into two halves;
if two fingerprints differ in at most two bits, either their upper halves
differ in at most one bit or their lower halves are equal.  So each distinct
fingerprint is looked up in a table of upper halves under every half one bit
away, and in a table of lower halves under its own; matches are kept only if
the complete distance is small enough.  A fingerprint has at most 2080 others
within two bits, so no document can have more links than that, however many
copies a text has: equal fingerprints are grouped before the search.

Groups are found by passing the smallest fingerprint along the links, with
each step's table written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.llm.corpus import staged, text_bytes

SEED = 42
HALF = 32
#: Shingles whose bits are counted at once; bounds the memory of a very long text.
BLOCK = 1 << 15


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of a text: bit ``i`` is set if over half of the shingles' hashes have it set.

    A-Z count as a-z and words are what white space separates.  A text with
    fewer words than a shingle is one shingle; a text without words is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = zip(*(words[i:] for i in range(words_per_shingle)))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8", len(words) - words_per_shingle + 1
    )
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(text.as_py(), words_per_shingle) for text in batch.column(1)), np.uint64, len(batch)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(hashed, "doc_id long, fingerprint long")


def _upper(bits: Column) -> Column:
    return F.shiftrightunsigned(bits, HALF)


def _lower(bits: Column) -> Column:
    return bits.bitwiseAND(F.lit((1 << HALF) - 1))


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints at most ``max_distance`` (0 to 2) bits apart, each once.

    Of two halves one bit apart, one has a 0 where the other has a 1, so it
    is enough to look up the halves made by setting one bit.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("two halves find distances of 0 to 2 bits")
    one = F.lit(1).cast("long")
    upper, lower = _upper(F.col("fingerprint")), _lower(F.col("fingerprint"))
    ball = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(HALF - 1)), lambda i: upper.bitwiseOR(F.call_function("shiftleft", one, i))),
        lambda half: half != upper,
    )
    # Keys of lower halves are negative, so that the two tables share one join.
    below = -lower - 1
    table = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(upper, below)).alias("key"))
    probes = prints.select(
        F.col("fingerprint").alias("a"), F.explode(F.concat(F.array(upper, below), ball)).alias("key")
    )
    a, b = F.col("a"), F.col("b")
    near = F.bit_count(a.bitwiseXOR(b)) <= max_distance
    # Each pair comes from one key alone: equal halves in both orders count for a < b, and
    # pairs with equal lower halves are left to that key.
    same_lower = _lower(a) == _lower(b)
    once = F.when(F.col("probes.key") < 0, a < b).when(_upper(a) == _upper(b), a < b).otherwise(~same_lower)
    return (
        probes.alias("probes")
        .join(table.alias("table"), (F.col("probes.key") == F.col("table.key")) & near & once)
        .select("a", "b")
    )


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node that each node of ``edges`` (``a, b``) reaches.

    Each step takes the smallest label among a node's neighbours, offers it
    also to the node that the old label names, and then follows labels once;
    the number of steps grows with the logarithm of the longest chain.
    """
    both = staged(edges.union(edges.select("b", "a")), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        old = labels.select(F.col("node").alias("a"), F.col("label").alias("own"))
        offered = both.join(labels.select(F.col("node").alias("b"), "label"), "b").join(old, "a")
        least = (
            offered.select(F.explode(F.array("a", "own")).alias("node"), "label")
            .union(labels)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        least = staged(least, "labels")
        onward = least.select(F.col("node").alias("label"), F.col("label").alias("next"))
        following = staged(
            least.join(onward, "label", "left").select("node", F.coalesce("next", "label").alias("label")), "labels"
        )
        changed = following.join(labels.withColumnRenamed("label", "before"), "node").where("label != before")
        labels = following
        if changed.isEmpty():
            return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  Null and empty texts have fingerprint 0 and are
    linked like any other; rows that repeat a ``doc_id`` keep each their own
    fingerprint; rows with a null ``doc_id`` link others but don't give a group its id.
    """
    prints = staged(fingerprints(docs, words_per_shingle), "fingerprints")
    groups = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    nodes = groups.select(F.col("fingerprint").alias("node"), "first")
    labels = smallest_reachable(nodes.select("node"), links(groups.select("fingerprint"), max_distance))
    labelled = staged(nodes.join(labels, "node"), "labelled-fingerprints")
    ids = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    components = labelled.join(ids, "label").select(F.col("node").alias("fingerprint"), "component_id")
    return prints.join(components, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
