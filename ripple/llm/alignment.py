"""Which tokens of two tokenizers stand for the same stretches of text.

A text is encoded twice.  Where a token of each encoding ends at the same byte,
the text is cut; between two cuts lies a group, the fewest tokens of one
encoding that cover the same bytes as tokens of the other.  Ends are looked up
by dictionaries from the byte where a token ends to its place, so the shared
ends are the intersection of their keys.

The two tokens that end a group together are linked.  How often the corpus
links two ids shows which id of one vocabulary best stands for one of the
other.  Those counts go back to each document: common pairs through a
broadcast table, whose size is bounded because each makes up more than a fixed
share of all links, and the rest through a join, where no key is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm import pieces, tokenizing
from ripple.llm.corpus import staged

#: Least share of all links for which a pair of ids is broadcast; so there are at most a million.
COMMON = 1e-6


def cuts(first: list[int], second: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each encoding end by each byte where tokens of both end, from the bytes where tokens end."""
    place = dict(zip(first, range(1, len(first) + 1)))
    other = dict(zip(second, range(1, len(second) + 1)))
    shared = sorted(place.keys() & other.keys())
    return list(map(place.__getitem__, shared)), list(map(other.__getitem__, shared))


def listed(one: list[str], two: list[str], ends: list[int], other_ends: list[int]) -> str:
    """The groups between :func:`cuts` as ``a1,a2|b1;a3|b2,b3``: groups apart by ``;``, encodings by ``|``."""
    spans = zip([0, *ends], ends, [0, *other_ends], other_ends)
    return ";".join([
        f"{one[a]}|{two[c]}" if b - a == d - c == 1 else f"{','.join(one[a:b])}|{','.join(two[c:d])}"
        for a, b, c, d in spans
    ])


def aligned(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """``doc_id, n_a, n_b, groups, pairs, times`` of every row.

    ``a`` are the tokens of the rank file, with a space before the text, and ``b``
    those of the piece model, which adds that space itself.  ``pairs`` has each
    distinct linked pair once, as ``a << 32 | b``, and ``times`` how often it is linked.
    Null and empty texts have no tokens, nor have texts that the piece model alters.
    """
    names = ["doc_id", "n_a", "n_b", "groups", "pairs", "times"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_pairs, by_piece = tokenizing.load(ranks), pieces.load(model)
        vocabularies = byte_pairs.tokens, by_piece.bytes
        sizes = [np.array(list(map(len, tokens))) for tokens in vocabularies]
        name = list(map(str, range(max(map(len, vocabularies))))).__getitem__
        for batch in batches:
            for start in range(0, len(batch), pieces.ROWS):
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in batch.slice(start, pieces.ROWS).columns)):
                    text = " " + text if text else ""
                    numbers = [byte_pairs.ids(text, added=False), np.array(by_piece.model.encode(text[1:]), dtype=np.uint32)]
                    ids = [own.tolist() for own in numbers]
                    if any(b"".join(map(t.__getitem__, own)) != text.encode() for t, own in zip(vocabularies, ids)):
                        numbers, ids = [own[:0] for own in numbers], [[], []]
                    ends = cuts(*(np.cumsum(size[own]).tolist() for size, own in zip(sizes, numbers)))
                    last = [own[np.array(cut, dtype=int) - 1].astype(np.int64) for own, cut in zip(numbers, ends)]
                    pairs = np.unique(last[0] << 32 | last[1], return_counts=True)
                    groups = listed(*(list(map(name, own)) for own in ids), *ends)
                    rows.append((doc_id, len(ids[0]), len(ids[1]), groups, *pairs))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, groups string, pairs array<long>, times array<int>"
    )


def pair_counts(found: DataFrame) -> DataFrame:
    """``pair, n, best``: links of each pair in the corpus, and whether no pair with its ``b`` has more."""
    linked = found.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = staged(
        linked.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n")), "pair-counts"
    )
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return counts.join(most, b == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_counts(found: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``pairs, times`` by ``n_links``, ``n_best`` and ``count_sum``.

    These are a row's links, those whose pair is the best for its ``b``, and the sum
    of their pairs' counts.  ``found`` is stored, ``counts`` comes from :func:`pair_counts`.
    """
    counts = staged(counts, "pair-table")
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") >= max(1.0, COMMON * total)
    common = counts.where(is_common).toPandas().sort_values("pair")
    shared = found.sparkSession.sparkContext.broadcast([common[name].to_numpy() for name in ("pair", "n", "best")])

    kept = [field for field in found.schema if field.name not in ("pairs", "times")]
    names = [*(field.name for field in kept), "n_links", "n_best", "count_sum", "rare", "n_rare"]
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            sizes = np.diff(columns["pairs"].offsets.to_numpy())
            pair, times = (columns[name].flatten().to_numpy() for name in ("pairs", "times"))
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            known = keys[at] == pair if len(keys) else np.zeros(len(pair), dtype=bool)
            row = np.repeat(np.arange(len(batch)), sizes)
            sums = np.zeros((3, len(batch)), dtype=np.int64)
            np.add.at(sums[0], row, times)
            np.add.at(sums[1], row[known], times[known] * best[at[known]])
            np.add.at(sums[2], row[known], times[known] * n[at[known]])
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=len(batch)))]).astype(np.int32)
            rare = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[~known])) for x in (pair, times)]
            own = [columns[field.name] for field in kept]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, sums), *rare], names=names)

    summed = found.mapInArrow(
        add_up, f"{schema}, n_links long, n_best long, count_sum long, rare array<long>, n_rare array<int>"
    )
    summed = staged(summed.withColumn("_row", F.monotonically_increasing_id()), "counted-links")
    rare = summed.select("_row", F.explode(F.arrays_zip("rare", "n_rare")).alias("link"))
    rare = rare.select("_row", F.col("link.rare").alias("pair"), F.col("link.n_rare").alias("times"))
    rest = (
        rare.join(counts.where(~is_common), "pair").groupBy("_row")
        .agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
    )
    more = lambda name, rest: (F.col(name) + F.coalesce(rest, F.lit(0))).alias(name)
    return summed.join(rest, "_row", "left").select(
        *[field.name for field in kept], "n_links", more("n_best", "_best"), more("count_sum", "_sum")
    )
