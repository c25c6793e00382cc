"""Data-quality profiles and duplicate detection over the raw tables.

Each profile gives every raw line exactly one outcome (the first rule that
applies), so the counts of one profile always sum to the input row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.functions import is_int_text, quantize, strip, symbol_of, to_day, to_double
from ripple.operators.incidents import COUNTRY, incident_date
from ripple.operators.reviews import parsed_reviews


def _first_reason(rules: list[tuple[str, Column]], otherwise: str | None) -> Column:
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(otherwise))


def _flag(cond: Column) -> Column:
    """Aggregate: the number of rows where ``cond`` is true."""
    return F.count(F.when(cond, F.lit(1)))


def _count_by_reason(df: DataFrame, reason: Column) -> DataFrame:
    return df.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def _casualty_bad(c: Column) -> Column:
    s = strip(c)
    # A missing field is as unusable as text that is not an integer.
    return F.coalesce(~((s == "") | is_int_text(s)), F.lit(True))


def incident_reason(country: str = COUNTRY) -> Column:
    """Why the cleaning job rejects an incident line, or ``accepted``."""
    date = incident_date(F.col("year"), F.col("month"), F.col("day"))
    return _first_reason(
        [
            ("short_row", F.col("n_fields") < 102),
            ("not_us", F.coalesce(strip(F.col("country")) != country, F.lit(True))),
            ("bad_casualties", _casualty_bad(F.col("nkill")) | _casualty_bad(F.col("nwound"))),
            ("invalid_date", to_day(date).isNull()),
        ],
        "accepted",
    )


def incident_quality(incidents: DataFrame, country: str = COUNTRY) -> DataFrame:
    """``reason, rows``: how the incident log splits between acceptance and rejections."""
    return _count_by_reason(incidents, incident_reason(country))


def listing_reason() -> Column:
    state = strip(F.col("state"))
    return _first_reason(
        [
            ("short_row", F.col("n_fields") < 9),
            ("blank_state", F.coalesce(state == "", F.lit(True))),
            ("bad_price", to_double(F.col("price")).isNull()),
        ],
        "accepted",
    )


def listing_quality(listings: DataFrame) -> DataFrame:
    """``reason, rows`` for the state report's listing acceptance."""
    return _count_by_reason(listings, listing_reason())


def review_reason(first: int = 2010, last: int = 2017) -> Column:
    return _first_reason(
        [
            ("short_row", F.col("n_fields") < 6),
            ("bad_month", F.col("visit_year").isNull()),
            ("out_of_range", (F.col("visit_year") < first) | (F.col("visit_year") > last)),
            ("bad_rating", F.col("rating_value").isNull()),
        ],
        "accepted",
    )


def review_quality(reviews: DataFrame, first: int = 2010, last: int = 2017) -> DataFrame:
    """``reason, rows`` for the month report's review acceptance."""
    return _count_by_reason(parsed_reviews(reviews), review_reason(first, last))


def price_bar_quality(price_bars: DataFrame) -> DataFrame:
    """Per price file: line counts by defect, and repeated lines.

    ``repeated_lines`` = lines minus the distinct (date, open, high, low,
    close, volume) among lines with more than one field.
    """
    n = F.col("n_fields")
    open_ = to_double(F.col("open"))
    close = to_double(F.col("close"))
    line = F.when(n > 1, F.struct("date", "open", "high", "low", "close", "volume"))
    per_file = price_bars.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        _flag(n == 1).alias("blank_lines"),
        _flag((n > 1) & (n < 5)).alias("short_lines"),
        _flag((n >= 5) & to_day(F.col("date")).isNull()).alias("bad_dates"),
        _flag((n >= 5) & (open_.isNull() | close.isNull())).alias("bad_prices"),
        _flag(open_.isNotNull() & (quantize(open_, 4) == 0)).alias("zero_opens"),
        F.count_distinct(line).alias("_distinct"),
    )
    return per_file.select(
        "file_name", "lines", "blank_lines", "short_lines", "bad_dates", "bad_prices", "zero_opens",
        (F.col("lines") - F.col("_distinct")).alias("repeated_lines"),
    )


def duplicate_price_bars(price_bars: DataFrame) -> DataFrame:
    """``stock, date, lines, variants`` for symbol-days on two or more lines."""
    values = F.struct("open", "high", "low", "close", "volume")
    return (
        price_bars.where(F.col("n_fields") > 1)
        .groupBy(symbol_of(F.col("file_name")).alias("stock"), "date")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(values).alias("variants"))
        .where(F.col("lines") >= 2)
    )


def duplicate_incidents(incidents: DataFrame) -> DataFrame:
    """``incident_id, copies, identical`` for ids on two or more lines.

    ``identical`` compares whole rows: all copies are equal exactly when the
    smallest and largest row of the id are equal (structs compare field by
    field, ``NULL`` equal to ``NULL``).  Ids are counted first, so only rows of
    repeated ids are compared.
    """
    repeated = incidents.groupBy("incident_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    row = F.struct(*[F.col(c) for c in incidents.columns])
    rows = incidents.join(repeated.select("incident_id"), "incident_id", "left_semi")
    return rows.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).eqNullSafe(F.max(row)).alias("identical")
    )
