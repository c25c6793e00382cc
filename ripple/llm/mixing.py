"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture over
its share of the corpus.  A document is repeated as often as a Poisson
variable with that mean says, which is read off the inverse distribution at a
uniform number hashed from the document's id and a seed.  So each document is
decided alone, without counting or ordering any other, and a rerun makes the
same mixture.  The copies are then dealt and sorted by hash, which shuffles the
whole corpus.

Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.llm.corpus import join_dealt, staged

#: The distribution is tabulated for means up to this; larger ones are sums of several variables.
LARGEST_MEAN = 8.0
#: Values beyond this have a probability under 2**-60 for a mean of ``LARGEST_MEAN``.
LARGEST_COUNT = 48
#: Sources whose rates may be broadcast; more are joined by key.
BROADCAST_SOURCES = 100_000


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7) -> DataFrame:
    """``source, rate``: the mean number of times that each source's documents are repeated.

    ``weights`` names the sources' target shares of the mixture, in any scale;
    sources that it lacks get none.  Without it a source's share is its share
    of the corpus to the power ``temperature``, which gives small sources more
    weight.  Sizes are characters, plus one for each document.  The mixture is
    as large as the corpus, on average.
    """
    length = F.length(F.coalesce("text", F.lit(""))).cast("double") + 1
    sizes = docs.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")).agg(
        F.sum(length).alias("size")
    )
    if weights is None:
        target = F.pow("size", F.lit(temperature))
    else:
        named = F.create_map(*[F.lit(x) for name, weight in weights.items() for x in (name, float(weight))])
        target = F.coalesce(F.try_element_at(named, F.col("source")), F.lit(0.0))
    targets = staged(sizes.withColumn("target", target), "source-sizes")
    total = targets.agg(F.sum("size"), F.sum("target")).first()
    scale = total[0] / total[1] if total[1] else 0.0
    return targets.select("source", (F.col("target") * scale / F.col("size")).alias("rate"))


def _distribution(rate: Column) -> tuple[Column, Column]:
    """Number of variables that ``rate`` is split over, and their cumulative probabilities of 0, 1, 2, ..."""
    variables = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1))
    mean = rate / variables
    first = F.exp(-mean)

    def following(so_far: Column, k: Column) -> Column:
        one = so_far["one"] * mean / k
        return F.struct(one.alias("one"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + one)).alias("sums"))

    start = F.struct(first.alias("one"), F.array(first).alias("sums"))
    sums = F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), start, following, lambda done: done["sums"])
    return variables, sums


def _uniform(*keys: Column) -> Column:
    """A number from 0 to below 1, hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7, seed: int = 0
) -> DataFrame:
    """The mixture: the rows of ``docs``, each repeated or left out, in random order.

    Adds ``copy``, which numbers a document's copies from 1; a column of that
    name is replaced.  Rows with the same ``doc_id`` are repeated equally
    often, and rows without one are told apart by their text.  Documents
    without a source are a source of their own, named "".
    """
    rates = source_rates(docs, weights, temperature)
    variables, sums = _distribution(F.col("rate"))
    tables = staged(rates.select("source", variables.alias("variables"), sums.alias("sums")), "source-rates")

    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct(*[name for name in docs.columns if name != "copy"]).alias("doc"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.xxhash64(key, F.lit(seed)).alias("draw"),
    )
    if tables.count() <= BROADCAST_SOURCES:
        rows = rows.join(F.broadcast(tables), "source")
    else:
        rows = join_dealt(rows, tables, ["source"], "draw")
    drawn = lambda number: F.size(F.filter("sums", lambda sum_: sum_ <= _uniform(F.col("draw"), number)))
    copies = F.aggregate(F.sequence(F.lit(1).cast("long"), "variables"), F.lit(0), lambda so_far, i: so_far + drawn(i))
    return (
        rows.select("doc", "draw", copies.alias("copies")).where("copies > 0")
        .select("doc", "draw", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .withColumn("place", F.xxhash64("draw", "copy"))
        .repartition("place").sortWithinPartitions("place")
        .select("doc.*", "copy")
    )
