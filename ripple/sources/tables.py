"""The raw tables as stored: one Parquet dataset per export.

Every field stays text exactly as read; each table also carries the raw
line's field count ``n_fields`` (a field at or beyond it is ``NULL``).  Readers
here only name the datasets: projections and filters written by the jobs are
pushed into the Parquet scan by Catalyst, so a job reads only the columns it
uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripple.sources.schemas import (
    INCIDENT_SCHEMA,
    LISTING_SCHEMA,
    PARK_PLACE_SCHEMA,
    PARK_SCHEMA,
    PRICE_BAR_SCHEMA,
    REVIEW_SCHEMA,
    SYMBOL_SCHEMA,
)

SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "price_bars": PRICE_BAR_SCHEMA,
    "listings": LISTING_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "parks": PARK_SCHEMA,
    "park_places": PARK_PLACE_SCHEMA,
    "symbols": SYMBOL_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    The declared schema is applied so that a job never depends on schema
    inference and a missing column fails at analysis time.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
