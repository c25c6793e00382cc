"""A hashed maximum-entropy language model whose counts cover the whole training corpus.

A word's probability is that of its class, times that of its group within the
class, times its share of the group.  Classes are hashed word endings and
groups are hashed words, so every word has both, known or not.  Shares come from
word counts.  Class and group are each predicted by a softmax over hashed features:
an n-gram, a skip, and both together.  For the class, these are the classes of the
two words before; for the group, the two words themselves.

A first reading of the training corpus gives word counts, which grow with its
vocabulary, and how often each class follows each pair of classes, which is all
that the class weights' gradient needs; its size is bounded by the number of classes.
Each training step computes the gradient of every context in Spark tasks and
updates the weights with their sum.  A second reading counts how often each
feature made of words meets each group.  From these counts comes the gradient
of the groups' weights at their start, and they take one step along it.

Scoring looks frequent words up in a broadcast table.  A frequent word makes up more
than a fixed share of all tokens, which bounds the table by the inverse of that
share.  Counts of the other words are joined by key, and none of those keys is large.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.corpus import staged, text_bytes

#: The token that ends every text; no word has white space.
END = b" "
#: Class of the end token, and of what is before the first word.
END_CLASS = 0
#: Groups in each class, as bits of a word's hash.
GROUP_BITS = 4
GROUPS = 1 << GROUP_BITS
#: Rows of the groups' weights that tasks send together.
BLOCK = 512
#: Odd numbers that spread the hashes of features made of words.
SPREAD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@dataclass(frozen=True)
class Settings:
    """``frequent`` is the least share of all tokens for which a word's count is broadcast.

    ``group_rows`` are the rows of the groups' weights, a multiple of 512; ``group_rate`` and
    ``group_damping`` are the size of their training step and what is added to both counts.
    """

    classes: int = 96
    feature_rows: int = 1 << 14
    steps: int = 12
    damping: float = 20.0
    group_rows: int = 1 << 17
    group_rate: float = 0.5
    group_damping: float = 5.0
    frequent: float = 1e-6


def word_keys(words: list[bytes]) -> np.ndarray:
    """64-bit hashes that stand for the words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def word_classes(words: list[bytes], classes: int) -> np.ndarray:
    """Class ``1..classes-1`` of each word, hashed from its last two bytes."""
    if not words:
        return np.zeros(0, dtype=np.int64)
    letters = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    ends = np.flatnonzero(letters == 32)[1:]
    return (letters[ends - 1] * 8191 + letters[ends - 2] * 131) % 65521 % (classes - 1) + 1


def contexts(own: np.ndarray, classes: int) -> np.ndarray:
    """For each token, the classes of the two tokens before it as one number."""
    before = np.concatenate([[END_CLASS, END_CLASS], own])
    return before[:-2] * classes + before[1:-1]


def corpus_counts(docs: DataFrame, settings: Settings) -> DataFrame:
    """``context, key, class, n``: tokens of each word, and of each class in each context (``context`` true)."""
    classes = settings.classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            follows = np.zeros(classes**3, dtype=np.int64)
            for text in batch.column(0):
                found = text.as_py().lower().split()
                words.update(found)
                own = np.append(word_classes(found, classes), END_CLASS)
                np.add.at(follows, contexts(own, classes) * classes + own, 1)
            seen = np.flatnonzero(follows)
            distinct = list(words)
            n = np.fromiter(words.values(), np.int64, len(words))
            columns = [
                np.concatenate([[False] * (len(distinct) + 1), [True] * len(seen)]).astype(bool),
                np.concatenate([word_keys([*distinct, END]), seen // classes]),
                np.concatenate([word_classes(distinct, classes), [END_CLASS], seen % classes]).astype(np.int32),
                np.concatenate([n, [len(batch)], follows[seen]]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["context", "key", "class", "n"])

    counted = docs.select(text_bytes().alias("text")).mapInArrow(count, "context boolean, key long, class int, n long")
    return counted.groupBy("context", "key", "class").agg(F.sum("n").alias("n"))


def feature_rows(context: np.ndarray, settings: Settings) -> np.ndarray:
    """Rows of the weight table for each context: class before, skipped class, both."""
    skipped, before = np.divmod(context, settings.classes)
    keys = np.stack([before * 3, skipped * 3 + 1, context * 3 + 2]).astype(np.uint64)
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).astype(np.int64) % settings.feature_rows


def log_probabilities(context: np.ndarray, weights: np.ndarray, prior: np.ndarray, settings: Settings) -> np.ndarray:
    """Natural logarithm of each class's probability in each context."""
    scores = prior + weights[feature_rows(context, settings)].sum(axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(follows: DataFrame, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and the classes' prior scores, from ``key`` (the context), ``class`` and ``n``.

    Each step adds the gradient, observed less expected counts, scaled by the
    expected counts of its feature and class.  Weights go to the tasks, and
    gradients come back, in single precision; most weights are zero, so they
    are compressed on their way.
    """
    classes = settings.classes
    prior = np.full(classes, 0.5)
    for own, n in follows.groupBy("class").agg(F.sum("n")).collect():
        prior[own] += n
    prior = np.log(prior / prior.sum())
    weights = np.zeros((settings.feature_rows, classes))
    together = staged(
        follows.groupBy("key").agg(F.collect_list("class").alias("classes"), F.collect_list("n").alias("n")), "contexts"
    )

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(zlib.decompress(sent.value), np.float32).reshape(-1, classes)
        for batch in batches:
            context = batch.column(0).to_numpy()
            observed = np.zeros((len(context), classes))
            row = np.repeat(np.arange(len(context)), np.diff(batch.column(1).offsets.to_numpy()))
            observed[row, batch.column(1).flatten().to_numpy()] = batch.column(2).flatten().to_numpy()
            expected = np.exp(log_probabilities(context, weights, prior, settings)) * observed.sum(axis=1, keepdims=True)
            touched, place = np.unique(feature_rows(context, settings), return_inverse=True)
            sums = np.zeros((2, len(touched), classes))
            for rows in place.reshape(3, -1):
                np.add.at(sums[0], rows, observed - expected)
                np.add.at(sums[1], rows, expected)
            yield pa.RecordBatch.from_arrays(
                [pa.array(touched), *(pa.array([r.tobytes() for r in part], pa.binary()) for part in sums.astype(np.float32))],
                names=["row", "slope", "expected"],
            )

    for _ in range(settings.steps):
        slope, scale = np.zeros_like(weights), np.full_like(weights, settings.damping)
        sent = follows.sparkSession.sparkContext.broadcast(zlib.compress(weights.astype(np.float32).tobytes(), 1))
        for row, more, expected in together.mapInArrow(gradient, "row long, slope binary, expected binary").collect():
            slope[row] += np.frombuffer(more, np.float32)
            scale[row] += np.frombuffer(expected, np.float32)
        sent.destroy()
        weights = weights + np.clip(slope / scale, -2, 2) / 2
    return weights, prior


@dataclass(frozen=True)
class Groups:
    """The groups' part of the model.

    Each class has ``rows`` rows of weights from row ``starts`` on, as many as its share of the
    tokens.  ``prior`` has the logarithms of the groups' shares of their class.
    """

    starts: np.ndarray
    rows: np.ndarray
    prior: np.ndarray
    weights: np.ndarray

    def feature_rows(self, keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Rows of each token's features, from one text's keys and classes: the word before, the skipped word, both."""
        before = np.concatenate([word_keys([END, END]), keys]).view(np.uint64)
        skipped, before = before[:-2], before[1:-1]
        hashes = np.stack([before * SPREAD[0], skipped * SPREAD[1], (before ^ skipped * SPREAD[2]) * SPREAD[0]])
        return (hashes >> np.uint64(20)).astype(np.int64) % self.rows[own] + self.starts[own]

    def log_probabilities(self, keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each token's group within its class."""
        rows, groups, found = self.feature_rows(keys, own), word_groups(keys), np.empty(len(keys))
        for at in range(0, len(keys), 1 << 16):
            part = slice(at, at + (1 << 16))
            scores = self.prior[own[part]]
            for feature in rows[:, part]:
                scores += self.weights[feature]
            chosen = scores[np.arange(len(scores)), groups[part]]
            found[part] = chosen - np.log(np.exp(scores).sum(axis=1))
        return found


def word_groups(keys: np.ndarray) -> np.ndarray:
    """Group of each word within its class: the highest bits of its hash."""
    return (keys.view(np.uint64) >> np.uint64(64 - GROUP_BITS)).astype(np.int64)


def untrained_groups(sizes: np.ndarray, settings: Settings) -> Groups:
    """Groups without features, from the tokens of each class and group; one half is added to each."""
    tokens = sizes + 0.5
    of_class = tokens.sum(axis=1)
    starts = np.floor(np.cumsum(of_class) / of_class.sum() * (settings.group_rows - len(tokens))).astype(np.int64)
    starts = np.concatenate([[0], starts + np.arange(1, len(tokens) + 1)])
    prior = np.log(tokens / of_class[:, None]).astype(np.float32)
    return Groups(starts[:-1], np.diff(starts), prior, np.zeros((settings.group_rows, GROUPS), np.float32))


def train_groups(training: DataFrame, sizes: np.ndarray, settings: Settings) -> Groups:
    """Learn the groups' weights from all texts in ``training``.

    The gradient is observed less expected counts.  Without weights, a feature
    expects the groups by their shares of its class.  The step divides the
    gradient by the logarithmic mean of both counts, which makes it the
    logarithm of their ratio, so rare and frequent features advance alike.

    Tasks add up what they read and send blocks of rows, which are added as they arrive.
    """
    start = untrained_groups(sizes, settings)
    shared = training.sparkSession.sparkContext.broadcast(start)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(settings.group_rows * GROUPS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = text.as_py().lower().split()
                keys = word_keys([*found, END])
                own = np.append(word_classes(found, settings.classes), END_CLASS)
                np.add.at(sums, (shared.value.feature_rows(keys, own) * GROUPS + word_groups(keys)).ravel(), 1)
        blocks = sums.reshape(-1, BLOCK * GROUPS)
        touched = np.flatnonzero(blocks.any(axis=1))
        sent = [block.astype(np.float32).tobytes() for block in blocks[touched]]
        yield pa.RecordBatch.from_arrays([pa.array(touched), pa.array(sent, pa.binary())], names=["block", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK * GROUPS)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], names=["block", "counts"])

    schema = "block long, counts binary"
    counted = training.select(text_bytes().alias("text")).mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema)
    observed = np.zeros((settings.group_rows // BLOCK, BLOCK * GROUPS))
    for block, counts in counted.collect():  # together as large as the weights
        observed[block] = np.frombuffer(counts)
    shared.destroy()
    observed = observed.reshape(-1, GROUPS)
    expected = observed.sum(axis=1, keepdims=True) * np.exp(np.repeat(start.prior, start.rows, axis=0))
    step = np.log((observed + settings.group_damping) / (expected + settings.group_damping))
    return replace(start, weights=(settings.group_rate * step).astype(np.float32))


def score(docs: DataFrame, training: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score every row of ``docs`` with a model of the texts in ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``:
    tokens with the end, those that occur in ``training``, the size of
    ``training``, and the text's log10 probability under word counts alone and
    under the model.  Counts are smoothed by one half, with one unknown word
    for the corpus and for each group.  Null texts are empty: an end alone.
    """
    classes = settings.classes
    counts = staged(corpus_counts(training, settings), "corpus-counts")
    words = counts.where("not context")
    sizes = np.zeros((2, classes, GROUPS))
    group = F.shiftrightunsigned("key", 64 - GROUP_BITS)
    for own, place, n, distinct in words.groupBy("class", group).agg(F.sum("n"), F.count("n")).collect():
        sizes[:, own, place] = n, distinct
    total, vocabulary = sizes.sum(axis=(1, 2))
    groups = train_groups(training, sizes[0], settings)
    weights, prior = train(counts.where("context"), settings)
    class_scores = log_probabilities(np.arange(classes**2), weights, prior, settings) / np.log(10)
    class_scores = class_scores.astype(np.float32).ravel()
    group_sizes = np.log10(sizes[0] + 0.5 * (sizes[1] + 1))

    frequent = words.where(F.col("n") >= max(1.0, settings.frequent * total)).select("key", "n").toPandas()
    frequent = frequent.sort_values("key")
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(), np.log10(frequent["n"].to_numpy() + 0.5), class_scores, group_sizes, groups)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs, by_class, group_sizes, groups = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = text.as_py().lower().split()
                own = np.append(word_classes(found, classes), END_CLASS)
                tokens = word_keys([*found, END])
                from_classes = float(by_class[contexts(own, classes) * classes + own].sum(dtype=float))
                from_classes += float(groups.log_probabilities(tokens, own).sum() / np.log(10))
                from_classes -= float(group_sizes[own, word_groups(tokens)].sum())
                at = np.minimum(np.searchsorted(keys, tokens), max(len(keys) - 1, 0))
                known = keys[at] == tokens if len(keys) else np.zeros(len(tokens), dtype=bool)
                rare, n = np.unique(tokens[~known], return_counts=True)
                rows.append((len(tokens), int(known.sum()), float(logs[at[known]].sum()), from_classes, rare, n))
            columns = list(zip(*rows)) if rows else [()] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    names = ["doc_id", "n_tokens", "n_frequent", "from_frequent", "from_classes", "rare", "n_rare"]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    schema = (
        "doc_id long, n_tokens long, n_frequent long, from_frequent double, from_classes double, "
        "rare array<long>, n_rare array<long>"
    )
    scanned = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(read, schema)
    scanned = staged(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned-texts")

    rare = scanned.select("row", F.explode(F.arrays_zip("rare", "n_rare")).alias("word"))
    rare = rare.select("row", F.col("word.rare").alias("key"), F.col("word.n_rare").alias("times"))
    from_rare = (
        rare.join(words.select("key", "n"), "key").groupBy("row")
        .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(2 * F.col("n") + 1)).alias("from_rare"))
    )
    half = F.lit(float(np.log10(0.5)))
    known_logs = (
        F.col("from_frequent") + F.coalesce("from_rare", F.lit(0.0)) + half * (F.col("n_tokens") - F.col("n_frequent"))
    )
    return scanned.drop("n_rare").join(from_rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (known_logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (vocabulary + 1)))).alias("base_score"),
        (known_logs + F.col("from_classes")).alias("score"),
    )
