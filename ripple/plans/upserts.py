"""Incremental merges into stored tables: cleaned incidents, state prices, daily change.

Each stored table is a partitioned Parquet table (:mod:`ripple.sources.partitioned`).
A merge rewrites only the partitions its incoming rows touch, and every merge
is idempotent or guarded, so re-running a merge after a failure, or by
mistake, does not change the result.

* **Cleaned incidents**, keyed by ``incident_id`` and partitioned by the year
  in the id: new ids are inserted, known ids are replaced.
* **State prices**, one row per state holding the exact-mean parts of its
  accepted prices, in a fixed number of hash buckets: a batch adds its
  per-state parts to the touched states only and re-rounds their mean; each
  state remembers the batches it took in, so a batch is counted once whether
  it comes twice or out of order.
* **Price quantiles**, one sketch of accepted prices per state, merged in the same way.
* **Daily change**, one row per (session date, price file) holding the
  exact-mean parts of that file's incident-day bars, partitioned by file: a
  delivery replaces the partitions of its files, so a re-delivered file
  replaces its old lines and a delivery applied twice changes nothing.  The per-date report sums the files of each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ripple.functions import mean_of_state, mean_state, merged_mean_state, quantize, strip
from ripple.operators import housing, markets
from ripple.operators.incidents import CLEAN_COLUMNS, COUNTRY, clean_us_incidents, incident_days, incidents_by_state
from ripple.sources.partitioned import overwrite_partitions, read_or_empty, read_partitions, touched_values


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def _mean_parts(prefix: str, scale: int) -> list[StructField]:
    return [
        StructField(f"{prefix}_sum", DecimalType(38, scale)),
        StructField(f"{prefix}_n", LongType()),
        StructField(f"{prefix}_rest", DoubleType()),
    ]


# --- cleaned incidents keyed by id ------------------------------------------

CLEANED_STORE_SCHEMA = StructType(
    [StructField("incident_id", LongType())]
    + _text("date", "country", "city", "latitude", "longitude", "success", "suicide", "attack_type")
    + [
        StructField("nkill", LongType()),
        StructField("nwound", LongType()),
        StructField("severity", DoubleType()),
        StructField("id_year", LongType()),
    ]
)

# incident_id is yyyymmdd * 10**6 + a sequence, so this is the id's year.
_ID_YEAR_DIVISOR = 10**10


def cleaned_incident_rows(incidents: DataFrame, country: str = COUNTRY) -> DataFrame:
    """One cleaned row per ``incident_id`` among the accepted lines of ``incidents``.

    Lines repeating an id are copies; the greatest row per id is kept so the
    choice never depends on the order rows arrive in.  The reduction is a
    partial aggregation, so a repeated id is combined before any shuffle.
    """
    cleaned = clean_us_incidents(incidents, country, extra=("incident_id",))
    best = cleaned.groupBy("incident_id").agg(F.max(F.struct(*CLEAN_COLUMNS)).alias("_row"))
    return best.select("incident_id", *[F.col(f"_row.{c}").alias(c) for c in CLEAN_COLUMNS])


def merge_cleaned_incidents(
    spark: SparkSession, incidents: DataFrame, store: str, country: str = COUNTRY
) -> None:
    """Upsert the accepted lines of raw ``incidents`` into the store at ``store``.

    Only the id-year partitions of the incoming ids are read and rewritten:
    stored rows whose id comes in again are dropped and the incoming rows are
    added, so running the same input twice leaves the table unchanged.
    """
    incoming = cleaned_incident_rows(incidents, country).withColumn(
        "id_year", F.floor(F.col("incident_id") / _ID_YEAR_DIVISOR).cast("long")
    )
    years = touched_values(incoming, "id_year")
    if not years:
        return
    stored = read_partitions(spark, store, CLEANED_STORE_SCHEMA, "id_year", years)
    kept = stored.join(incoming.select("incident_id"), "incident_id", "left_anti")
    overwrite_partitions(kept.unionByName(incoming), store, "id_year")


def read_cleaned_incidents(spark: SparkSession, store: str) -> DataFrame:
    """``incident_id`` and the eleven cleaned columns, one row per id."""
    return read_or_empty(spark, store, CLEANED_STORE_SCHEMA).drop("id_year")


# --- state prices -----------------------------------------------------------

STATE_BUCKETS = 32

STATE_STORE_SCHEMA = StructType(
    [StructField("state", StringType())]
    + _mean_parts("price", housing.PRICE_SCALE)
    + [
        StructField("avg_price", DoubleType()),
        StructField("batches", ArrayType(LongType())),
        StructField("bucket", LongType()),
    ]
)


def merge_state_prices(spark: SparkSession, listings: DataFrame, store: str, batch_no: int) -> None:
    """Add one batch of raw listings to the per-state price store.

    The batch is reduced to one row of mean parts per state, then added to the
    stored row of each touched state, whose rounded mean is recomputed.  A
    state that already has this batch keeps its values.  Only buckets with a
    touched state are written.
    """
    batch = (
        housing.accepted_listings(listings).groupBy("state")
        .agg(*mean_state(F.col("price"), housing.PRICE_SCALE, "price"))
        .withColumn("batches", F.array(F.lit(batch_no).cast("long")))
        .withColumn("bucket", F.pmod(F.xxhash64("state"), F.lit(STATE_BUCKETS)))
    )
    stored = read_or_empty(spark, store, STATE_STORE_SCHEMA).drop("avg_price")
    stored = stored.join(batch.select("bucket").distinct(), "bucket", "left_semi")
    done = stored.where(F.array_contains("batches", batch_no)).select("state")
    merged = (
        stored.unionByName(batch.join(done, "state", "left_anti"))
        .groupBy("state", "bucket")
        .agg(*merged_mean_state("price"), F.array_sort(F.flatten(F.collect_list("batches"))).alias("batches"))
    )
    overwrite_partitions(merged.withColumn("avg_price", quantize(mean_of_state("price"), 2)), store, "bucket")


def read_state_price_report(
    spark: SparkSession, store: str, incidents: DataFrame, country: str = COUNTRY
) -> DataFrame:
    """``state, avg_price, num_attacks`` from the stored per-state prices."""
    prices = read_or_empty(spark, store, STATE_STORE_SCHEMA).select("state", "avg_price")
    counts = incidents_by_state(incidents, country)
    return prices.join(counts, "state", "left").select(
        "state", "avg_price", F.coalesce(F.col("num_attacks"), F.lit(0)).cast("long").alias("num_attacks")
    )


# --- daily change per (date, price file) --------------------------------------

DAILY_STORE_SCHEMA = StructType(_text("date") + _mean_parts("pct", 4) + _text("file_name"))


def file_contributions(delivery: DataFrame, days: DataFrame) -> DataFrame:
    """Per (stripped date, file): mean parts of the file's incident-day percentage changes."""
    pct = markets.pct_bars(markets.bars_on_days(delivery, days), keep=("file_name",))
    date = strip(F.col("date"))
    return pct.groupBy(date.alias("date"), "file_name").agg(*mean_state(F.col("pct_difference"), 4, "pct"))


def merge_daily_change(
    spark: SparkSession, delivery: DataFrame, incidents: DataFrame, store: str, days: DataFrame | None = None
) -> None:
    """Merge one delivery of raw price-file lines into the per-date store.

    Every file named in the delivery loses its earlier rows and gains its new
    ones; rows of other files are neither read nor written, so a merge costs
    what its delivery holds, however large the store is.  Applying the same
    delivery again yields the same partitions.  Who merges many deliveries can
    give the ``incident_days`` of the cleaned incidents as ``days``, found once.

    Each file keeps one row without bars, since a partition that gets no row
    at all would not be replaced.
    """
    if days is None:
        days = incident_days(clean_us_incidents(incidents))
    named = delivery.select("file_name", F.lit(0).cast("long").alias("pct_n")).distinct()
    after = file_contributions(delivery, days).unionByName(named, allowMissingColumns=True)
    overwrite_partitions(after, store, "file_name")


def read_daily_change(spark: SparkSession, store: str) -> DataFrame:
    """``date, avg_pct_difference`` (4 places): per date, the parts of all its files added up."""
    stored = read_or_empty(spark, store, DAILY_STORE_SCHEMA)
    per_date = stored.where("pct_n > 0").groupBy("date").agg(*merged_mean_state("pct"))
    return per_date.select("date", quantize(mean_of_state("pct"), 4).alias("avg_pct_difference"))


# --- price quantiles ----------------------------------------------------------

#: Size parameter of the sketches: ranks are within a quarter of a per cent, and a sketch takes some tens of kilobytes.
SKETCH_SIZE = 1600

QUANTILE_STORE_SCHEMA = StructType(
    [
        StructField("state", StringType()),
        StructField("listings", LongType()),
        StructField("prices", BinaryType()),
        StructField("batches", ArrayType(LongType())),
        StructField("bucket", LongType()),
    ]
)


def merge_price_quantiles(spark: SparkSession, listings: DataFrame, store: str, batch_no: int) -> None:
    """Add one batch of raw listings to the stored summary of each state's prices.

    A summary is a KLL sketch, whose size does not grow with the listings.  The batch
    is reduced to one sketch per state before any shuffle, and sketches merge in any order.  A state that
    already has this batch keeps its summary.  Only buckets with a touched state are read and written.
    """
    batch = (
        housing.accepted_listings(listings).groupBy("state")
        .agg(F.count(F.lit(1)).alias("listings"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("prices"))
        .withColumn("batches", F.array(F.lit(batch_no).cast("long")))
        .withColumn("bucket", F.pmod(F.xxhash64("state"), F.lit(STATE_BUCKETS)))
        .persist()  # one row per state, used several times
    )
    try:
        _add_price_sketches(spark, batch, store, batch_no)
    finally:
        batch.unpersist()


def _add_price_sketches(spark: SparkSession, batch: DataFrame, store: str, batch_no: int) -> None:
    """Merge one sketch per state, with its ``bucket`` and ``batches``, into the stored ones."""
    buckets = touched_values(batch, "bucket")
    if not buckets:
        return
    stored = read_partitions(spark, store, QUANTILE_STORE_SCHEMA, "bucket", buckets)
    done = stored.where(F.array_contains("batches", batch_no)).select("state")
    merged = (
        stored.unionByName(batch.join(done, "state", "left_anti"))
        .groupBy("state", "bucket")
        .agg(
            F.sum("listings").alias("listings"), F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).alias("prices"),
            F.array_sort(F.flatten(F.collect_list("batches"))).alias("batches"),
        )
    )
    overwrite_partitions(merged, store, "bucket")


def read_price_quantiles(spark: SparkSession, store: str, parts: int = 10) -> DataFrame:
    """``state, part, listings, price``: the prices that divide each state's listings into ``parts`` equal parts."""
    stored = read_or_empty(spark, store, QUANTILE_STORE_SCHEMA)
    ranks = F.array(*[F.lit(part / parts) for part in range(1, parts)])
    prices = F.posexplode(F.kll_sketch_get_quantile_double("prices", ranks)).alias("_at", "price")
    return stored.select("state", "listings", prices).select("state", (F.col("_at") + 1).alias("part"), "listings", "price")
