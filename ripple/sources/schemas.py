"""Schemas of the raw tables and the field positions of the raw CSV exports."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


INCIDENT_SCHEMA = StructType(
    [StructField("incident_id", LongType())]
    + _text(
        "year", "month", "day", "country", "region", "state", "city", "latitude",
        "longitude", "summary", "success", "suicide", "attack_type", "target_type",
        "weapon_type", "nkill", "nwound",
    )
    + [StructField("n_fields", IntegerType())]
)

PRICE_BAR_SCHEMA = StructType(
    _text("file_name")
    + [StructField("line_no", IntegerType())]
    + _text("date", "open", "high", "low", "close", "volume", "open_int")
    + [StructField("n_fields", IntegerType()), StructField("file_time", TimestampType())]
)

LISTING_SCHEMA = StructType(
    _text(
        "brokered_by", "status", "price", "bed", "bath", "acre_lot", "street", "city",
        "state", "zip_code", "house_size", "prev_sold_date",
    )
    + [StructField("n_fields", IntegerType())]
)

REVIEW_SCHEMA = StructType(
    [StructField("review_id", LongType())]
    + _text("rating", "year_month", "reviewer_location", "review_text", "branch")
    + [StructField("n_fields", IntegerType())]
)

PARK_SCHEMA = StructType(_text("branch", "park_name", "country", "state", "city", "opened"))

PARK_PLACE_SCHEMA = StructType(_text("branch", "latitude", "longitude"))

SYMBOL_SCHEMA = StructType(_text("symbol", "company", "sector", "exchange"))

# Zero-based positions of the used fields in each raw CSV export.
INCIDENT_POSITIONS = {
    "incident_id": 0, "year": 1, "month": 2, "day": 3, "country": 8, "region": 10,
    "state": 11, "city": 12, "latitude": 13, "longitude": 14, "summary": 18,
    "success": 26, "suicide": 27, "attack_type": 29, "target_type": 35,
    "weapon_type": 82, "nkill": 98, "nwound": 101,
}
PRICE_BAR_POSITIONS = {
    "date": 0, "open": 1, "high": 2, "low": 3, "close": 4, "volume": 5, "open_int": 6,
}
LISTING_POSITIONS = {
    "brokered_by": 0, "status": 1, "price": 2, "bed": 3, "bath": 4, "acre_lot": 5,
    "street": 6, "city": 7, "state": 8, "zip_code": 9, "house_size": 10,
    "prev_sold_date": 11,
}
REVIEW_POSITIONS = {
    "review_id": 0, "rating": 1, "year_month": 2, "reviewer_location": 3,
    "review_text": 4, "branch": 5,
}
