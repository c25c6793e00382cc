"""Price files merged into bars, and the same-day market move on incident days.

The chain behind the market report is::

    price_bars -> merged bars -> bars on incident days -> percentage change
               -> mean change per day -> attached to each cleaned incident

Incident days are a set of calendar dates, so their size is bounded by the
calendar (at most 366 per year), whatever the size of the incident log; that
bound is what makes broadcasting them to the bar scan safe.  The bars are
never shuffled until they are aggregated per day, and the per-day table is
again bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions import (
    blank_to_null,
    exact_mean,
    mean_of_state,
    mean_state,
    merged_mean_state,
    quantize,
    strip,
    symbol_of,
    to_day,
    to_double,
)
from ripple.operators.incidents import CLEAN_COLUMNS, incident_days

MERGED_COLUMNS = ["date", "stock", "open", "close", "difference"]


def merge_order() -> list[Column]:
    """Merged-bar order: date text, then symbol, then the numbers."""
    return [F.col(c).asc() for c in MERGED_COLUMNS]


def merge_price_bars(
    bars: DataFrame, on_bad: str = "zero", keep: tuple[str, ...] = (), drop_zero_open: bool = False
) -> DataFrame:
    """``date, stock, open, close, difference`` from raw price-file lines.

    ``on_bad="zero"``: every line but blank ones (``n_fields = 1``) is kept and
    a missing or non-numeric open or close counts as 0.
    ``on_bad="fail"``: lines with fewer than 5 fields are skipped and any kept
    line whose open or close is not a finite number fails the job when it is
    evaluated, so nothing is written.

    ``difference = close - open`` uses the unrounded numbers; then open, close
    and difference are each rounded to 4 places.  ``keep`` names raw columns
    to carry along (such as ``file_name`` and ``line_no``).

    ``drop_zero_open`` drops the lines whose rounded open is 0 while they are
    still raw text (see :func:`nonzero_open`), for callers that go on to
    :func:`with_pct_change`; testing the rounded column instead would make
    Catalyst push that filter down by inlining the whole rounding expression,
    which refers to the parsed open many times.
    """
    open_ = to_double(F.col("open"))
    close = to_double(F.col("close"))
    if on_bad == "zero":
        rows = bars.where(F.col("n_fields") != 1)
        open_, close = F.coalesce(open_, F.lit(0.0)), F.coalesce(close, F.lit(0.0))
    elif on_bad == "fail":
        rows = bars.where(F.col("n_fields") >= 5)
        bad = open_.isNull() | close.isNull()
        message = F.concat(
            F.lit("unparseable open or close in "),
            F.coalesce(F.col("file_name"), F.lit("?")),
            F.lit(" line "),
            F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        )
        # In a filter, so that the check runs whatever columns are read afterwards.
        rows = rows.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    else:
        raise ValueError(f"on_bad must be 'zero' or 'fail', not {on_bad!r}")
    if drop_zero_open:
        rows = rows.where(nonzero_open(F.coalesce(to_double(F.col("open")), F.lit(0.0))))
    return rows.select(
        *[F.col(c) for c in keep],
        F.col("date"),
        symbol_of(F.col("file_name")).alias("stock"),
        quantize(open_, 4).alias("open"),
        quantize(close, 4).alias("close"),
        quantize(close - open_, 4).alias("difference"),
    )


def nonzero_open(open_: Column) -> Column:
    """True when ``open_`` (a double) does not round to 0 at four places.

    The double nearest 0.00005 lies just above it and rounds up, and every
    smaller magnitude rounds to 0, so the test is ``abs(open) >= 5e-05``.
    """
    return F.abs(open_) >= 5e-05


def spellings(days: DataFrame) -> DataFrame:
    """``day_text``: every text that reads as one of ``days`` (month and day with or without a leading zero)."""
    forms = [F.date_format("incident_day", f) for f in ("yyyy-MM-dd", "yyyy-MM-d", "yyyy-M-dd", "yyyy-M-d")]
    return days.where("incident_day is not null").select(F.explode(F.array_distinct(F.array(*forms))).alias("day_text"))


def bars_on_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Bars, raw or merged, whose date text reads as a calendar date in ``days``.

    A left semi join: a bar is kept once however many incidents share its day,
    and its date text is kept as written.  ``days`` (``incident_day``) is a set
    of calendar dates with at most four spellings each, so it is broadcast and
    the bars are dropped where they are scanned, before any of their text is parsed.
    """
    texts = spellings(days)
    return bars.join(F.broadcast(texts), bars["date"] == texts["day_text"], "left_semi")


def bars_off_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Bars, raw or merged, with a valid date that is *not* in ``days`` (a broadcast anti join)."""
    texts = spellings(days)
    others = bars.join(F.broadcast(texts), bars["date"] == texts["day_text"], "left_anti")
    return others.where(to_day(F.col("date")).isNotNull())


def with_pct_change(bars: DataFrame, zero_open_dropped: bool = False) -> DataFrame:
    """Drop bars whose rounded open is 0; add ``pct_difference`` rounded to 4 places.

    ``pct_difference = (difference / open) * 100`` from the rounded values, in
    that order.  ``zero_open_dropped`` says the bars were merged with
    ``drop_zero_open=True``, so no bar with a zero open is left to drop.
    """
    kept = bars if zero_open_dropped else bars.where(F.col("open") != 0)
    pct = F.try_divide(F.col("difference"), F.col("open")) * 100.0
    return kept.withColumn("pct_difference", quantize(pct, 4))


def daily_mean_change(bars: DataFrame, value: str = "pct_difference") -> DataFrame:
    """``date, avg_pct_difference``: mean change per stripped date text, 4 places.

    Repeated bars count each time.  A date without bars has no row.
    """
    return bars.groupBy(strip(F.col("date")).alias("date")).agg(
        quantize(exact_mean(F.col(value), 4, rounded=True), 4).alias("avg_pct_difference")
    )


def daily_change_by_day_class(price_bars: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``on_incident_day, date, num_bars, avg_pct_difference`` for every valid trading date.

    One pass over the bars: each bar with a valid date is tagged by a left
    join with the broadcast, calendar-bounded incident days, then changes are
    averaged per (class, stripped date text).  The incident-day rows equal
    :func:`incident_day_returns`; the others are the baseline days.
    """
    texts = spellings(incident_days(cleaned))
    valid = price_bars.where(to_day(F.col("date")).isNotNull())
    tagged = valid.join(F.broadcast(texts), valid["date"] == texts["day_text"], "left")
    flagged = tagged.withColumn("on_incident_day", F.col("day_text").isNotNull())
    merged = merge_price_bars(flagged, "zero", keep=("on_incident_day",), drop_zero_open=True)
    pct = with_pct_change(merged, zero_open_dropped=True)
    return pct.groupBy("on_incident_day", strip(F.col("date")).alias("date")).agg(
        F.count(F.lit(1)).alias("num_bars"),
        quantize(exact_mean(F.col("pct_difference"), 4, rounded=True), 4).alias("avg_pct_difference"),
    )


def pct_bars_on_incident_days(price_bars: DataFrame, cleaned: DataFrame, keep=()) -> DataFrame:
    """Bars on incident days with their percentage change."""
    return pct_bars(bars_on_days(price_bars, incident_days(cleaned)), keep)


def pct_bars(price_bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw price-file lines merged, with their percentage change."""
    return with_pct_change(merge_price_bars(price_bars, "zero", keep, drop_zero_open=True), zero_open_dropped=True)


def incident_day_returns(price_bars: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``date, avg_pct_difference`` for every trading day with a cleaned incident."""
    return daily_mean_change(pct_bars_on_incident_days(price_bars, cleaned))


def attach_daily_change(cleaned: DataFrame, daily: DataFrame, value: str = "avg_pct_difference") -> DataFrame:
    """Each cleaned incident with ``value`` of the daily row whose date text equals its own.

    A left outer join: one row out per incident, ``NULL`` where the day had no
    trading (never a default of 0).  ``daily`` has at most one row per date
    text of a valid incident day, a calendar-bounded table, so it is broadcast
    and the incidents are not shuffled.
    """
    right = daily.select(F.col("date").alias("_day"), F.col(value))
    joined = cleaned.join(F.broadcast(right), cleaned["date"] == right["_day"], "left")
    return joined.select(*CLEAN_COLUMNS, value)


def last_value_per_date(lookup: DataFrame, value: str, order: list[str]) -> DataFrame:
    """``date, value`` where, per stripped date text, the row last in ``order`` wins."""
    seq = F.struct(*[F.col(c) for c in order])
    return lookup.groupBy(strip(F.col("date")).alias("date")).agg(
        F.max_by(F.col(value), seq).alias(value)
    )


def attach_lookup(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each cleaned incident with the stripped ``value`` of the last lookup line for its date text.

    ``lookup`` (``date, value, place``) is a user's file of any size, so the
    join is left to adaptive execution.  Dates without a line have ``NULL``.
    """
    last = last_value_per_date(lookup, "value", ["place"])
    last = last.select(F.col("date").alias("_day"), strip(F.col("value")).alias("value"))
    return cleaned.join(last, cleaned["date"] == last["_day"], "left").select(*CLEAN_COLUMNS, "value")


def change_by_sector(price_bars: DataFrame, cleaned: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per industry sector: mean daily change on incident days beside that on other trading days.

    Each day weighs the same.  Bars of symbols that the directory lacks, or
    gives no sector, are ``Unclassified``.  The bars are first reduced to one
    row per symbol, date text and kind of day, which is what meets the directory.
    """
    texts = spellings(incident_days(cleaned))
    tagged = price_bars.where(to_day(F.col("date")).isNotNull()).join(
        F.broadcast(texts), F.col("date") == F.col("day_text"), "left"
    )
    bars = pct_bars(tagged.withColumn("on_day", F.col("day_text").isNotNull()), keep=("on_day",))
    per_symbol = bars.groupBy("stock", "on_day", strip(F.col("date")).alias("date")).agg(
        *mean_state(F.col("pct_difference"), 4, "pct")
    )
    sector = blank_to_null(F.col("sector"))
    named = symbols.select(F.col("symbol").alias("stock"), sector.alias("sector"))
    placed = per_symbol.join(named, "stock", "left").withColumn("sector", F.coalesce("sector", F.lit("Unclassified")))
    stocks = placed.groupBy("sector").agg(F.count_distinct("stock").alias("symbols"))
    daily = placed.groupBy("sector", "on_day", "date").agg(*merged_mean_state("pct"))
    daily = daily.select("sector", "on_day", mean_of_state("pct").alias("change"))
    on, off = [F.when(c, F.col("change")) for c in (F.col("on_day"), ~F.col("on_day"))]
    means = daily.groupBy("sector").agg(
        F.count(on).alias("incident_days"), exact_mean(on, 12).alias("incident_change"),
        F.count(off).alias("other_days"), exact_mean(off, 12).alias("other_change"),
    )
    return stocks.join(means, "sector").withColumn("difference", F.col("incident_change") - F.col("other_change"))


def session_windows(price_bars: DataFrame, horizons: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """Every trading session of every symbol with its move over the next ``h`` sessions.

    ``stock, session, horizon, base_close, end_session, end_close,
    cumulative_pct``: the change from the session's close to the close ``h``
    trading sessions later, in percent and rounded to 4 places (``NULL`` end
    values past the end of the history).  Sessions are a symbol's valid dates
    with a positive finite close; a date repeated in a file keeps its last line.

    The session window is partitioned by symbol; after removing repeats a
    symbol has at most one row per calendar day, so no window partition grows
    beyond the calendar however skewed the files are.
    """
    session = to_day(F.col("date"))
    close = to_double(F.col("close"))
    sessions = (
        price_bars.where((F.col("n_fields") >= 5) & session.isNotNull() & (close > 0))
        .select(symbol_of(F.col("file_name")).alias("stock"), session.alias("session"), close.alias("close"), "line_no")
        .repartition("stock")  # serves both the repeats and the window
        .groupBy("stock", "session")
        .agg(F.max_by("close", "line_no").alias("close"))
    )
    w = Window.partitionBy("stock").orderBy("session")
    leads = sessions.select(
        "stock",
        "session",
        "close",
        *[F.lead("session", h).over(w).alias(f"_s{h}") for h in horizons],
        *[F.lead("close", h).over(w).alias(f"_c{h}") for h in horizons],
    )
    ahead = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon"),
                F.col(f"_s{h}").alias("end_session"),
                F.col(f"_c{h}").alias("end_close"),
            )
            for h in horizons
        ]
    )
    windowed = leads.select("stock", "session", "close", F.explode(ahead).alias("a"))
    pct = F.try_divide(F.col("a.end_close") - F.col("close"), F.col("close")) * 100.0
    return windowed.select(
        "stock",
        "session",
        F.col("a.horizon").alias("horizon"),
        F.col("close").alias("base_close"),
        F.col("a.end_session").alias("end_session"),
        F.col("a.end_close").alias("end_close"),
        quantize(pct, 4).alias("cumulative_pct"),
    )


def cumulative_returns_after(
    price_bars: DataFrame, days: DataFrame, horizons: tuple[int, ...] = (1, 5, 10)
) -> DataFrame:
    """Each symbol's move over the ``h`` sessions after each incident day it traded.

    :func:`session_windows` kept for the sessions on an incident day (a
    broadcast semi join with the calendar-bounded ``days``); the session column
    is named ``incident_day``.  An incident day the symbol did not trade gives
    no row.
    """
    windows = session_windows(price_bars, horizons)
    on_days = windows.join(F.broadcast(days), windows["session"] == days["incident_day"], "left_semi")
    return on_days.withColumnRenamed("session", "incident_day")
