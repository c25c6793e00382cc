"""Streaming versions of the incident market report, the month report and the state report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ripple.functions import mean_of_state, mean_state, quantize, to_day
from ripple.operators import housing, markets
from ripple.operators.incidents import COUNTRY, clean_us_incidents, incidents_by_state, month_rows, state_contributions
from ripple.operators.reviews import accepted_reviews
from ripple.streaming.common import (
    pin,
    read_snapshot_table,
    read_stream,
    start_append_query,
    start_snapshot_query,
)

MONTH_REPORT_SCHEMA = StructType(
    [
        StructField("year", LongType()),
        StructField("month", LongType()),
        StructField("terror_attacks", LongType()),
        StructField("avg_reviews", DoubleType()),
    ]
)

STATE_REPORT_SCHEMA = StructType(
    [
        StructField("state", StringType()),
        StructField("avg_price", DoubleType()),
        StructField("num_attacks", LongType()),
    ]
)


# --- incident market report: append ---------------------------------------


def start_incident_market_report(
    spark: SparkSession,
    incident_folder: str,
    price_bars: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each arriving cleaned incident with its date's mean market move.

    The incident days are not known in advance, so the lookup holds every
    valid trading day of the static ``price_bars``: per date text, the mean
    change of the bars whose date reads as a calendar date, which for an
    incident's date is exactly its incident-day mean.  It is pinned once (a
    calendar-bounded table) and broadcast.  Each incident row passes the
    cleaning rules, looks up its exact date text, and leaves once (``NULL``
    where the day had no trading); the file sink's log makes a restart emit
    each input row exactly once.
    """
    merged = markets.merge_price_bars(price_bars, "zero", drop_zero_open=True)
    valid = merged.where(to_day(F.col("date")).isNotNull())
    daily = pin(markets.daily_mean_change(markets.with_pct_change(valid, zero_open_dropped=True)))
    cleaned = clean_us_incidents(read_stream(spark, incident_folder, "incidents", files_per_batch))
    rows = markets.attach_daily_change(cleaned, daily)
    return start_append_query(rows, checkpoint, output, trigger, "incident_market_report")


def read_incident_market_report(spark: SparkSession, output: str) -> DataFrame:
    """Rows appended so far by :func:`start_incident_market_report` (committed batches only)."""
    return spark.read.parquet(output)


# --- month report: two streams into one per-month state ---------------------


def start_monthly_rating_report(
    spark: SparkSession,
    incident_folder: str,
    review_folder: str,
    checkpoint: str,
    output: str,
    first: int = 2010,
    last: int = 2017,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep ``year, month, terror_attacks, avg_reviews`` current from two streams.

    Counted incident lines and accepted reviews become rows of one shape
    (attacks, rating sum, review count) and are summed per month in the state
    store, in whatever order the two folders fill; a late row for an old month
    updates that month.
    """
    incidents = month_rows(read_stream(spark, incident_folder, "incidents", files_per_batch), first, last, 102)
    reviews = accepted_reviews(read_stream(spark, review_folder, "reviews", files_per_batch), first, last, 6)
    counted = incidents.select(
        "year", "month",
        F.lit(1).cast("long").alias("attacks"),
        F.lit(None).cast("long").alias("rating"),
        F.lit(0).cast("long").alias("reviews"),
    )
    rated = reviews.select(
        "year", "month",
        F.lit(0).cast("long").alias("attacks"),
        F.col("rating").cast("long").alias("rating"),
        F.lit(1).cast("long").alias("reviews"),
    )
    state = counted.unionByName(rated).groupBy("year", "month").agg(
        F.sum("attacks").alias("attacks"), F.sum("rating").alias("rating_sum"), F.sum("reviews").alias("reviews")
    )
    return start_snapshot_query(state, finish_month_report, checkpoint, output, trigger, "monthly_rating_report")


def finish_month_report(state: DataFrame) -> DataFrame:
    avg = F.when(F.col("reviews") > 0, F.col("rating_sum").cast("double") / F.col("reviews")).otherwise(F.lit(0.0))
    return state.select(
        F.col("year").cast("long").alias("year"),
        F.col("month").cast("long").alias("month"),
        F.col("attacks").alias("terror_attacks"),
        avg.alias("avg_reviews"),
    )


def read_monthly_rating_report(spark: SparkSession, output: str) -> DataFrame:
    return read_snapshot_table(spark, output, MONTH_REPORT_SCHEMA)


# --- state report: listings stream against static incident counts ------------


def start_state_price_report(
    spark: SparkSession,
    listing_folder: str,
    incidents: DataFrame,
    checkpoint: str,
    output: str,
    country: str = COUNTRY,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep ``state, avg_price, num_attacks`` current as listing files arrive.

    Per state the state store keeps the exact-mean parts of accepted prices;
    the static incident counts per state (one row per state) are pinned once
    and joined to the whole result after every batch.
    """
    counts = pin(incidents_by_state(incidents, country))
    listings = housing.accepted_listings(read_stream(spark, listing_folder, "listings", files_per_batch))
    state = listings.groupBy("state").agg(*mean_state(F.col("price"), housing.PRICE_SCALE, "price"))

    def finish(batch: DataFrame) -> DataFrame:
        return finish_state_report(batch, counts)

    return start_snapshot_query(state, finish, checkpoint, output, trigger, "state_price_report")


def finish_state_report(state: DataFrame, counts: DataFrame) -> DataFrame:
    """``state, avg_price, num_attacks`` from per-state price parts and incident counts.

    State names are free text, so the counts carry no hint: adaptive execution
    broadcasts them when their measured size is small and sort-merges otherwise.
    """
    joined = state.join(counts, "state", "left")
    return joined.select(
        "state",
        quantize(mean_of_state("price"), 2).alias("avg_price"),
        F.coalesce(F.col("num_attacks"), F.lit(0)).cast("long").alias("num_attacks"),
    )


def read_state_price_report(spark: SparkSession, output: str) -> DataFrame:
    return read_snapshot_table(spark, output, STATE_REPORT_SCHEMA)


# --- state report with casualties: listings and incidents both streaming ------

STATE_SEVERITY_SCHEMA = StructType(
    [
        StructField("state", StringType()),
        StructField("avg_price", DoubleType()),
        StructField("num_attacks", LongType()),
        StructField("killed", LongType()),
        StructField("wounded", LongType()),
        StructField("total_severity", DoubleType()),
    ]
)


def start_state_price_severity_report(
    spark: SparkSession,
    listing_folder: str,
    incident_folder: str,
    checkpoint: str,
    output: str,
    country: str = COUNTRY,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the state report with casualty totals current as listings and incidents arrive.

    Accepted listings and incident lines become rows of one shape (price, or
    attack and casualty counts) and are summed per state in the state store,
    whatever order the two folders fill in; states appear once they have an
    accepted listing.
    """
    listings = housing.accepted_listings(read_stream(spark, listing_folder, "listings", files_per_batch))
    incidents = state_contributions(read_stream(spark, incident_folder, "incidents", files_per_batch), country)
    priced = listings.select(
        "state",
        "price",
        F.lit(0).cast("long").alias("attacks"),
        F.lit(0).cast("long").alias("killed"),
        F.lit(0).cast("long").alias("wounded"),
        F.lit(0.0).alias("severity"),
    )
    counted = incidents.select("state", F.lit(None).cast("double").alias("price"), "attacks", "killed", "wounded", "severity")
    state = priced.unionByName(counted).groupBy("state").agg(
        *mean_state(F.col("price"), housing.PRICE_SCALE, "price"),
        F.sum("attacks").alias("attacks"),
        F.sum("killed").alias("killed"),
        F.sum("wounded").alias("wounded"),
        F.sum("severity").alias("severity"),
    )
    return start_snapshot_query(
        state, finish_state_severity_report, checkpoint, output, trigger, "state_price_severity_report"
    )


def finish_state_severity_report(state: DataFrame) -> DataFrame:
    return state.where(F.col("price_n") > 0).select(
        "state",
        quantize(mean_of_state("price"), 2).alias("avg_price"),
        F.col("attacks").alias("num_attacks"),
        F.col("killed"),
        F.col("wounded"),
        F.col("severity").alias("total_severity"),
    )


def read_state_price_severity_report(spark: SparkSession, output: str) -> DataFrame:
    return read_snapshot_table(spark, output, STATE_SEVERITY_SCHEMA)
