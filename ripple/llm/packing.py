"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces; pieces are then packed
by vector best fit.  A sequence has three capacities: tokens, documents and
attention cost (the sum of squared piece lengths, what attention within each
piece costs).  Pieces are placed longest first, each into the open sequence
that has room in every dimension and whose weighted residual norm is smallest
afterwards; if none has room, a new sequence opens.

Pieces are dealt into buckets by hash and each bucket is packed by one task,
so memory is bounded whatever the corpus size, and the loss against packing
everything at once is one part-filled sequence or so per bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm import tokenizing
from ripple.llm.corpus import staged

PIECES_PER_BUCKET = 16_384


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each dimension's residual counts."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)

    def __post_init__(self):
        if self.documents < 1 or self.attention < self.tokens**2:
            raise ValueError("a sequence must have room for one piece of full length")


def cut_lengths(length: int, most: int) -> list[int]:
    """Lengths of the pieces of a document; only the first can be shorter than ``most``."""
    first = length % most
    return ([first] if first else []) + [most] * (length // most)


def pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: Capacity = Capacity(), with_ids: bool = False
) -> DataFrame:
    """Tokenise each document, add ``end_id`` and cut it to the sequence length.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for,
    ``ids`` (little-endian unsigned 32-bit).  A null or empty text is the end
    token alone; rows with the same ``doc_id`` are tokenised each on its own.
    """
    most = capacity.tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizing.load(vocabulary)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), end).astype("<u4", copy=False)
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), most)):
                    own = ids[start : start + length].tobytes()
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), own if with_ids else None))
                    start += length
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns[: len(names)], types)], names=names
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    weights = np.array(capacity.weights) / full**2
    room = np.empty((len(lengths), 3))
    numbers = np.empty(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    ids = np.empty(len(lengths), dtype=np.int64)  # of the open sequences, beside their room
    whole = lengths == capacity.tokens  # each fills a sequence by itself
    n_open, made = 0, int(whole.sum())
    numbers[whole] = np.arange(made)
    shortest = lengths.min(initial=capacity.tokens)
    for at in np.argsort(-lengths, kind="stable")[made:]:
        need = np.array([lengths[at], 1, lengths[at] ** 2], dtype=float)
        left = room[:n_open] - need
        fits = (left >= 0).all(axis=1)
        if fits.any():
            norm = np.where(fits, left**2 @ weights, np.inf)
            place = int(norm.argmin())
        else:
            place, n_open = n_open, n_open + 1
            room[place], ids[place], made = full, made, made + 1
        offsets[at] = capacity.tokens - room[place, 0]
        numbers[at] = ids[place]
        room[place] -= need
        if room[place, 0] < shortest or room[place, 1] < 1 or room[place, 2] < shortest**2:
            n_open -= 1  # nothing fits any more; the last open sequence takes its place
            room[place], ids[place] = room[n_open], ids[n_open]
    return numbers, offsets


def pack(cut: DataFrame, capacity: Capacity = Capacity(), pieces_per_bucket: int = PIECES_PER_BUCKET) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`pieces`; other columns stay."""
    cut = staged(cut, "pieces")
    buckets = max(1, -(-cut.count() // pieces_per_bucket))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        numbers, offsets = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_bucket").assign(sequence_id=(key[0] << 32) + numbers, offset=offsets)

    names = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in cut.schema)
    return (
        cut.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
        .groupBy("_bucket")
        .applyInPandas(place, f"{names}, sequence_id long, offset long")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id, n_tokens, ids`` (little-endian unsigned 32-bit).

    Takes what :func:`pack` returns for pieces that carry their ``ids``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"]))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select("sequence_id", "n_tokens", joined.alias("ids"))
    )
