"""The per-day mean price change on incident days, kept current as price files arrive.

Each arriving price-file line goes through the batch rules (merge with bad
numbers as zero, keep bars on cleaned incident days, drop a zero rounded open,
percentage change to 4 places).  The stream keeps, per stripped date text, the
parts of the exact mean (:func:`ripple.functions.mean_state`) in Spark's state
store, so a file that arrives months late still adds its bars to old dates and
nothing is recomputed from earlier files.  After every micro-batch the whole
per-date table is written as a snapshot; it is bounded by the calendar.

The query's checkpoint records which files each batch read and the state after
it, so a restarted query resumes from the last committed batch: files committed
before a stop are not read again, and a batch cut short is replayed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ripple.functions import mean_of_state, mean_state, quantize, strip
from ripple.operators import markets
from ripple.operators.incidents import clean_us_incidents, incident_days
from ripple.streaming.common import pin, read_snapshot_table, read_stream, start_snapshot_query

RETURNS_SCHEMA = StructType(
    [StructField("date", StringType()), StructField("avg_pct_difference", DoubleType())]
)


def daily_change_state(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Per stripped date: the mergeable mean parts of the bars' percentage change."""
    pct = markets.pct_bars(markets.bars_on_days(bars, days))
    return pct.groupBy(strip(F.col("date")).alias("date")).agg(*mean_state(F.col("pct_difference"), 4, "pct"))


def finish_daily_change(state: DataFrame) -> DataFrame:
    """``date, avg_pct_difference`` (4 places) from per-date mean parts."""
    return state.select("date", quantize(mean_of_state("pct"), 4).alias("avg_pct_difference"))


def start_incident_day_returns(
    spark: SparkSession,
    price_folder: str,
    incidents: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start keeping ``date, avg_pct_difference`` current under ``output``.

    ``price_folder`` receives raw price-file lines as Parquet files; the static
    ``incidents`` table gives the incident days, computed and pinned once.
    """
    days = pin(incident_days(clean_us_incidents(incidents)))
    bars = read_stream(spark, price_folder, "price_bars", files_per_batch)
    return start_snapshot_query(
        daily_change_state(bars, days), finish_daily_change, checkpoint, output, trigger, "incident_day_returns"
    )


def read_incident_day_returns(spark: SparkSession, output: str) -> DataFrame:
    """The current per-date table kept by :func:`start_incident_day_returns`."""
    return read_snapshot_table(spark, output, RETURNS_SCHEMA)
