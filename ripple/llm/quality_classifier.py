"""A text-quality classifier: logistic regression on hashed word n-grams.

Words, and runs of punctuation as words of their own, are hashed alone and in
pairs into a fixed number of weights; a text's features are their counts
scaled to unit length.  The weights are trained by follow-the-regularised-leader updates,
which keep those of rare and uninformative features at zero, on a bounded
sample of labelled documents.  Scoring a text is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.llm.corpus import text_bytes

WORD = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the labelled documents that training uses; the rest are the updates' usual parameters."""

    bits: int = 18
    sample: int = 10_000
    passes: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 1e-3


def features(text: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of a text and their values, of unit length together.

    Feature 0 is always there, so a text without words has a score too.
    """
    words = np.array(list(map(zlib.crc32, WORD.findall(text))), dtype=np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B1) + words[1:] * np.uint64(0x85EBCA77)) >> np.uint64(7)
    pairs[words[:-1] == words[1:]] = 1  # a repeated word is the same feature whatever the word
    size = np.uint64((1 << bits) - 1)
    at, counts = np.unique(np.concatenate([words, pairs]) % size + np.uint64(1), return_counts=True)
    values = counts / max(1.0, np.sqrt(counts @ counts))
    return np.append(at, np.uint64(0)).astype(np.int32), np.append(values, 1.0).astype(np.float32)


def probability(weights: np.ndarray, at: np.ndarray, values: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[at] @ values, -35, 35))))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], settings: Settings) -> np.ndarray:
    """Weights after ``passes`` over the examples in the order given."""
    size = 1 << settings.bits
    total, squares, weights = np.zeros(size), np.zeros(size), np.zeros(size, dtype=np.float32)
    for _ in range(settings.passes):
        for at, values, label in examples:
            error = (probability(weights, at, values) - label) * values
            now = squares[at]
            after = now + error * error
            total[at] += error - (np.sqrt(after) - np.sqrt(now)) / settings.alpha * weights[at]
            squares[at] = after
            pull = total[at]
            rate = (settings.beta + np.sqrt(after)) / settings.alpha + settings.l2
            weights[at] = np.where(np.abs(pull) <= settings.l1, 0, (np.sign(pull) * settings.l1 - pull) / rate)
    return weights


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """The weights learnt from ``labels`` (``doc_id, label``, 0 or 1) and the texts of ``docs``.

    At most ``settings.sample`` labels are used, those with the smallest hash of
    their id, whatever the order of the rows.  Null labels are left out.
    Without any label every score is one half.
    """
    chosen = (
        labels.where("label is not null and doc_id is not null")
        .select("doc_id", F.col("label").cast("int"), F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn", "label").limit(settings.sample)
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py(), settings.bits) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([at.tobytes() for at, _ in found], pa.binary()),
                    pa.array([values.tobytes() for _, values in found], pa.binary()),
                    batch.column(1),
                    batch.column(2),
                ],
                names=["at", "value", "label", "turn"],
            )

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["turn", "label"], kind="stable")
        examples = [
            (np.frombuffer(at, np.int32), np.frombuffer(value, np.float32), label)
            for at, value, label in zip(rows["at"], rows["value"], rows["label"])
        ]
        return pd.DataFrame({"weights": [fit(examples, settings).tobytes()]})

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    model = (
        texts.join(F.broadcast(chosen), "doc_id").select("text", "label", "turn")
        .mapInArrow(hashed, "at binary, value binary, label int, turn long")
        .groupBy().applyInPandas(learn, "weights binary").first()
    )
    return np.frombuffer(model["weights"], np.float32) if model else np.zeros(1 << settings.bits, np.float32)


def _scored(texts: Column, weights: np.ndarray) -> Column:
    bits = len(weights).bit_length() - 1

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(weights, *features(text, bits)) for text in texts], dtype=float)

    return scored(text_bytes(texts))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` plus ``score``, the probability of label 1; a column of that name is replaced.

    A null text counts as empty.
    """
    return docs.withColumn("score", _scored(F.col("text"), weights))


def keep(docs: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The rows of ``docs`` whose probability of label 1 is at least ``least``."""
    return docs.where(_scored(F.col("text"), weights) >= least)
