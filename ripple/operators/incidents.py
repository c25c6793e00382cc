"""Cleaning, counting and ordering the incident log.

``clean_us_incidents`` is the basis of the market reports: one row per raw
line (repeats kept) for one country, with a built date text, casualty counts
and a severity score.  The counting operators used by the state and month
reports start from the *raw* table instead, with their own acceptance rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions import is_int_text, pad2, strip, to_day, to_int

COUNTRY = "United States"

# Columns of a cleaned incident, in report order.
CLEAN_COLUMNS = [
    "date", "country", "city", "latitude", "longitude", "success", "suicide",
    "attack_type", "nkill", "nwound", "severity",
]
# Text columns the cleaning job copies through, stripped.
_TEXT_COLUMNS = ["city", "latitude", "longitude", "success", "suicide", "attack_type"]


def incident_date(year: Column, month: Column, day: Column) -> Column:
    """``year-MM-DD`` from stripped parts; month and day padded, never cut or checked."""
    return F.concat(strip(year), F.lit("-"), pad2(strip(month)), F.lit("-"), pad2(strip(day)))


def _casualty_ok(c: Column) -> Column:
    s = strip(c)
    return (s == "") | is_int_text(s)


def _casualty(c: Column) -> Column:
    s = strip(c)
    return F.when(s == "", F.lit(0).cast("long")).otherwise(s.try_cast("long"))


def cleaning_condition(country: str = COUNTRY, min_fields: int = 102) -> Column:
    """True for the incident lines :func:`clean_us_incidents` keeps."""
    return (
        (F.col("n_fields") >= min_fields)
        & (strip(F.col("country")) == country)
        & _casualty_ok(F.col("nkill"))
        & _casualty_ok(F.col("nwound"))
    )


def clean_us_incidents(
    incidents: DataFrame,
    country: str = COUNTRY,
    min_fields: int = 102,
    wound_weight: float = 0.5,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Incidents of ``country`` with casualty counts and a severity score.

    Keeps lines with at least ``min_fields`` fields whose stripped country
    equals ``country`` exactly and whose stripped ``nkill`` and ``nwound`` are
    blank (meaning 0) or integer text; a missing (``NULL``) casualty field
    drops the line.  ``severity = nkill + wound_weight * nwound``.  ``extra`` names raw
    columns to carry along unchanged (such as ``incident_id`` or ``state``).
    Rows are not sorted; see :func:`sort_by_severity`.
    """
    kept = incidents.where(cleaning_condition(country, min_fields))
    nkill = _casualty(F.col("nkill"))
    nwound = _casualty(F.col("nwound"))
    return kept.select(
        *[F.col(c) for c in extra],
        incident_date(F.col("year"), F.col("month"), F.col("day")).alias("date"),
        strip(F.col("country")).alias("country"),
        *[strip(F.col(c)).alias(c) for c in _TEXT_COLUMNS],
        nkill.alias("nkill"),
        nwound.alias("nwound"),
        (nkill.cast("double") + nwound.cast("double") * wound_weight).alias("severity"),
    )


def severity_order() -> list[Column]:
    """Report order: severity descending, then date and every other column ascending."""
    return [F.col("severity").desc()] + [F.col(c).asc() for c in CLEAN_COLUMNS if c != "severity"]


def sort_by_severity(df: DataFrame) -> DataFrame:
    """Sort cleaned incidents in report order (a parallel range sort)."""
    return df.orderBy(*severity_order())


def incident_days(cleaned: DataFrame) -> DataFrame:
    """Distinct valid calendar dates (``incident_day``) of cleaned incidents."""
    day = to_day(F.col("date"))
    return cleaned.select(day.alias("incident_day")).where(F.col("incident_day").isNotNull()).distinct()


def us_state_rows(incidents: DataFrame, country: str = COUNTRY, min_fields: int = 12) -> DataFrame:
    """Raw incident lines of ``country`` with a non-empty stripped ``state``.

    No date or casualty check: every such line counts, repeats included.
    """
    state = strip(F.col("state"))
    return incidents.where(
        (F.col("n_fields") >= min_fields) & (strip(F.col("country")) == country) & (state != "")
    ).withColumn("state", state)


def incidents_by_state(incidents: DataFrame, country: str = COUNTRY, min_fields: int = 12) -> DataFrame:
    """``state, num_attacks``: incident lines per stripped state."""
    return us_state_rows(incidents, country, min_fields).groupBy("state").agg(
        F.count(F.lit(1)).alias("num_attacks")
    )


def state_contributions(incidents: DataFrame, country: str = COUNTRY) -> DataFrame:
    """``state, attacks, killed, wounded, severity`` per incident line, for summing per state.

    Every line :func:`incidents_by_state` counts gives ``attacks = 1``; its
    casualties count only when the line also passes the cleaning rules (as in
    :func:`casualties_by_state`), else they are 0.  Summed per state this gives
    both tables at once, in any batch order.
    """
    rows = us_state_rows(incidents, country)
    clean = cleaning_condition(country)
    nkill = F.when(clean, _casualty(F.col("nkill"))).otherwise(F.lit(0).cast("long"))
    nwound = F.when(clean, _casualty(F.col("nwound"))).otherwise(F.lit(0).cast("long"))
    return rows.select(
        "state",
        F.lit(1).cast("long").alias("attacks"),
        nkill.alias("killed"),
        nwound.alias("wounded"),
        (nkill.cast("double") + nwound.cast("double") * 0.5).alias("severity"),
    )


def incidents_by_state_year(incidents: DataFrame, country: str = COUNTRY) -> DataFrame:
    """``state, year, incidents`` for lines whose stripped year is integer text."""
    rows = us_state_rows(incidents, country).withColumn("year", to_int(F.col("year")))
    return (
        rows.where(F.col("year").isNotNull())
        .groupBy("state", "year")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def month_rows(
    incidents: DataFrame,
    first: int | None = 2010,
    last: int | None = 2017,
    min_fields: int | None = 102,
) -> DataFrame:
    """Incident lines with integer ``year`` and ``month`` (any country).

    Month 0 is an ordinary month.  ``first``/``last`` bound the year (inclusive)
    and ``min_fields`` the field count; ``None`` switches a check off.
    """
    year = to_int(F.col("year"))
    month = to_int(F.col("month"))
    cond = month_condition(first, last, min_fields)
    return incidents.where(cond).withColumn("year", year).withColumn("month", month)


def month_condition(first: int | None = 2010, last: int | None = 2017, min_fields: int | None = 102) -> Column:
    """True for the incident lines :func:`month_rows` counts."""
    year = to_int(F.col("year"))
    cond = year.isNotNull() & to_int(F.col("month")).isNotNull()
    if min_fields is not None:
        cond = cond & (F.col("n_fields") >= min_fields)
    if first is not None:
        cond = cond & (year >= first)
    if last is not None:
        cond = cond & (year <= last)
    return cond


def incidents_by_month(incidents: DataFrame, first: int = 2010, last: int = 2017, min_fields=102) -> DataFrame:
    """``year, month, terror_attacks``: counted incident lines per month."""
    return (
        month_rows(incidents, first, last, min_fields)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("terror_attacks"))
    )


def incidents_by_country_month(incidents: DataFrame) -> DataFrame:
    """``country, year, month, incidents`` over all years, stripped country as written."""
    rows = month_rows(incidents, None, None, 102).withColumn("country", strip(F.col("country")))
    return rows.groupBy("country", "year", "month").agg(F.count(F.lit(1)).alias("incidents"))


def casualties_by_state(incidents: DataFrame, country: str = COUNTRY) -> DataFrame:
    """``state, incidents, killed, wounded, total_severity`` over cleaned incidents."""
    cleaned = clean_us_incidents(incidents, country, extra=("state",))
    state = strip(F.col("state"))
    return (
        cleaned.where(state != "")
        .withColumn("state", state)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum("nkill").alias("killed"),
            F.sum("nwound").alias("wounded"),
            F.sum("severity").alias("total_severity"),
        )
    )


def incidents_by_attack_type_year(cleaned: DataFrame) -> DataFrame:
    """``attack_type, year, incidents, killed, wounded, total_severity``."""
    return (
        cleaned.withColumn("year", F.substring("date", 1, 4))
        .groupBy("attack_type", "year")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum("nkill").alias("killed"),
            F.sum("nwound").alias("wounded"),
            F.sum("severity").alias("total_severity"),
        )
    )


def top_severe_per_year(cleaned: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most severe cleaned incidents of each year, ranked in report order.

    ``row_number`` filtered to ``<= k`` is planned with a partial per-partition
    group limit before the shuffle, so each task sends at most ``k`` rows per
    year however large one year is.
    """
    with_year = cleaned.withColumn("year", F.substring("date", 1, 4))
    w = Window.partitionBy("year").orderBy(*severity_order())
    ranked = with_year.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", "rank", *CLEAN_COLUMNS)


def incident_streaks(cleaned: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days with at least one cleaned incident.

    ``first_day, last_day, days, incidents``.  A day's position in the sorted
    day list is computed without a global sort: days are ranked within their
    year (at most 366 rows per window partition), and each year is offset by
    the number of days in earlier years, taken from a per-year count table of
    at most one row per year.  ``day - position`` is then constant along a run.
    """
    per_day = (
        cleaned.select(to_day(F.col("date")).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("year", F.year("day"))
    )
    per_year = per_day.groupBy("year").agg(F.count(F.lit(1)).alias("days_in_year"))
    offsets = per_year.select(
        "year",
        (
            F.sum("days_in_year").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("offset"),
    ).fillna(0, ["offset"])
    ranked = per_day.join(F.broadcast(offsets), "year").withColumn(
        "pos", F.col("offset") + F.row_number().over(Window.partitionBy("year").orderBy("day"))
    )
    runs = ranked.withColumn("run", F.date_sub(F.col("day"), F.col("pos").cast("int")))
    return runs.groupBy("run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("incidents"),
    ).drop("run")
