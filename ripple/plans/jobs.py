"""Batch jobs: one function per report, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw tables as Parquet datasets
(``incidents.parquet``, ``price_bars.parquet``, ``listings.parquet``,
``reviews.parquet``, ``parks.parquet``).  Every job returns a lazy DataFrame
over the whole tables; nothing is collected.  Jobs whose output is ordered
(the cleaned incidents and the market report) end in a parallel range sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions import exact_mean, quantize, strip, symbol_of, to_day
from ripple.operators import campaigns, cities, event_study, housing, incidents as inc, markets, places, quality, rating_periods, reviews as rev, stats
from ripple.sources import landing
from ripple.sources.tables import Tables


def _cleaned(t: Tables, extra=()) -> DataFrame:
    return inc.clean_us_incidents(t.incidents, extra=extra)


def _returns(t: Tables) -> DataFrame:
    return markets.incident_day_returns(t.price_bars, _cleaned(t))


def _pct_bars(t: Tables, keep=()) -> DataFrame:
    return markets.pct_bars_on_incident_days(t.price_bars, _cleaned(t), keep)


# --- incidents -------------------------------------------------------------


def clean_us_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned United States incidents, most severe first."""
    return inc.sort_by_severity(_cleaned(Tables(spark, tables_dir)))


def incident_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.incident_days(_cleaned(Tables(spark, tables_dir)))


def incidents_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.incidents_by_state(Tables(spark, tables_dir).incidents)


def incidents_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.incidents_by_state_year(Tables(spark, tables_dir).incidents)


def incidents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.incidents_by_month(Tables(spark, tables_dir).incidents)


def incidents_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.incidents_by_country_month(Tables(spark, tables_dir).incidents)


def casualties_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.casualties_by_state(Tables(spark, tables_dir).incidents)


def incidents_by_attack_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.incidents_by_attack_type_year(_cleaned(Tables(spark, tables_dir)))


def top_severe_incidents_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.top_severe_per_year(_cleaned(Tables(spark, tables_dir)), 3)


def incident_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.incident_streaks(_cleaned(Tables(spark, tables_dir)))


def approx_distinct_cities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cities per state over United States incident lines."""
    t = Tables(spark, tables_dir)
    rows = inc.us_state_rows(t.incidents, min_fields=13).withColumn("city", strip(F.col("city")))
    rows = rows.where(F.col("city") != "").select("state", "city")
    return stats.distinct_values(rows, "state", "city", "incidents").withColumnRenamed("distinct", "cities")


# --- markets ---------------------------------------------------------------


def merge_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All price files merged, bad numbers as zero, sorted by date then symbol."""
    bars = Tables(spark, tables_dir).price_bars
    return markets.merge_price_bars(bars, "zero").orderBy(*markets.merge_order())


def merge_price_files_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict merge: evaluating it fails if any kept line has a bad open or close."""
    bars = Tables(spark, tables_dir).price_bars
    return markets.merge_price_bars(bars, "fail").orderBy(*markets.merge_order())


def bars_on_incident_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return markets.merge_price_bars(markets.bars_on_days(t.price_bars, inc.incident_days(_cleaned(t))), "zero")


def bars_with_pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pct_bars(Tables(spark, tables_dir))


def incident_day_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns(Tables(spark, tables_dir))


def incident_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: each cleaned incident with its day's mean market move."""
    t = Tables(spark, tables_dir)
    cleaned = _cleaned(t)
    daily = markets.incident_day_returns(t.price_bars, cleaned)
    return inc.sort_by_severity(markets.attach_daily_change(cleaned, daily))


def attach_external_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach a per-date lookup where the last row per date (by file and line) wins."""
    t = Tables(spark, tables_dir)
    lookup = _pct_bars(t, keep=("file_name", "line_no"))
    last = markets.last_value_per_date(lookup, "pct_difference", ["file_name", "line_no"])
    return markets.attach_daily_change(_cleaned(t), last, "pct_difference")


def daily_incident_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned incident date: incidents, deaths, total severity and the day's move."""
    t = Tables(spark, tables_dir)
    cleaned = _cleaned(t)
    per_day = cleaned.groupBy("date").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("nkill").alias("killed"),
        F.sum("severity").alias("total_severity"),
    )
    daily = markets.incident_day_returns(t.price_bars, cleaned).withColumnRenamed("date", "_day")
    return per_day.join(F.broadcast(daily), per_day["date"] == daily["_day"], "left").select(
        "date", "incidents", "killed", "total_severity", "avg_pct_difference"
    )


def baseline_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean same-day change on trading days without a cleaned incident."""
    t = Tables(spark, tables_dir)
    off = markets.pct_bars(markets.bars_off_days(t.price_bars, inc.incident_days(_cleaned(t))))
    return off.groupBy(strip(F.col("date")).alias("date")).agg(
        F.count(F.lit(1)).alias("num_bars"),
        quantize(exact_mean(F.col("pct_difference"), 4, rounded=True), 4).alias("avg_pct_difference"),
    )


def incident_vs_baseline_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows comparing mean daily change on incident days and on other days.

    A class without days has a row too, with 0 days.
    Both day classes come from one scan of the price bars
    (:func:`ripple.operators.markets.daily_change_by_day_class`).
    """
    t = Tables(spark, tables_dir)
    daily = markets.daily_change_by_day_class(t.price_bars, _cleaned(t))
    v = F.col("avg_pct_difference")
    label = F.when(F.col("on_incident_day"), F.lit("incident")).otherwise(F.lit("other"))
    found = daily.groupBy(label.alias("day_class")).agg(
        F.count(F.lit(1)).alias("days"),
        exact_mean(v, 4, rounded=True).alias("mean_daily_change"),
        F.try_divide(F.count(F.when(v < 0, 1)), F.count(v)).alias("share_negative"),
    )
    classes = spark.createDataFrame([("incident",), ("other",)], "day_class string")
    return classes.join(found, "day_class", "left").fillna(0, ["days"])


def symbol_incident_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: incident days traded, bars, and mean percentage change."""
    return _pct_bars(Tables(spark, tables_dir)).groupBy("stock").agg(
        F.count_distinct("date").alias("incident_days"),
        F.count(F.lit(1)).alias("bars"),
        quantize(exact_mean(F.col("pct_difference"), 4, rounded=True), 4).alias("avg_pct_difference"),
    )


def change_by_attack_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean same-day move of the market report's rows per attack type."""
    t = Tables(spark, tables_dir)
    cleaned = _cleaned(t)
    report = markets.attach_daily_change(cleaned, markets.incident_day_returns(t.price_bars, cleaned))
    v = F.col("avg_pct_difference")
    return report.groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(v).alias("matched"),
        exact_mean(v, 4, rounded=True).alias("mean_change"),
    )


def yearly_market_incident_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: US incidents, incident days, trading days among them and their mean move."""
    t = Tables(spark, tables_dir)
    cleaned = _cleaned(t)
    year = F.substring("date", 1, 4).try_cast("long")
    per_year = cleaned.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("us_incidents"),
        F.count_distinct(to_day(F.col("date"))).alias("incident_days"),
    )
    daily = markets.incident_day_returns(t.price_bars, cleaned)
    trading = daily.groupBy(F.year(to_day(F.col("date"))).cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        exact_mean(F.col("avg_pct_difference"), 4, rounded=True).alias("mean_change"),
    )
    return per_year.join(trading, per_year["year"].eqNullSafe(trading["year"]), "left").select(
        per_year["year"],
        "us_incidents",
        "incident_days",
        F.coalesce(F.col("trading_days"), F.lit(0)).alias("trading_days"),
        "mean_change",
    )


def state_market_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: mean same-day move over the distinct dates of its cleaned incidents."""
    t = Tables(spark, tables_dir)
    cleaned = _cleaned(t, extra=("state",))
    state = strip(F.col("state"))
    per_date = (
        cleaned.where(state != "")
        .groupBy(state.alias("state"), "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    daily = markets.incident_day_returns(t.price_bars, _cleaned(t)).withColumnRenamed("date", "_day")
    joined = per_date.join(F.broadcast(daily), per_date["date"] == daily["_day"], "left")
    v = F.col("avg_pct_difference")
    return joined.groupBy("state").agg(
        F.sum("n").alias("incidents"),
        F.count(F.lit(1)).alias("incident_dates"),
        F.count(v).alias("matched_dates"),
        exact_mean(v, 4, rounded=True).alias("mean_change"),
    )


def symbol_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price file: lines, distinct valid sessions, first and last session, delivery time."""
    bars = Tables(spark, tables_dir).price_bars
    session = to_day(F.col("date"))
    return bars.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(session).alias("sessions"),
        F.min(session).alias("first_session"),
        F.max(session).alias("last_session"),
        F.max("file_time").alias("file_time"),
    ).select(
        "file_name", symbol_of(F.col("file_name")).alias("stock"), "lines", "sessions",
        "first_session", "last_session", "file_time",
    )


def approx_pct_change_median_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median per-symbol change on each incident day."""
    bars = _pct_bars(Tables(spark, tables_dir))
    out = stats.approx_median(bars, strip(F.col("date")).alias("date"), "pct_difference", "bars")
    return out.withColumnRenamed("median", "median_change")


def severity_change_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = daily_incident_market_summary(spark, tables_dir).where(F.col("avg_pct_difference").isNotNull())
    return stats.correlation(summary, "total_severity", "avg_pct_difference", "days")


def change_severity_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = daily_incident_market_summary(spark, tables_dir).where(F.col("avg_pct_difference").isNotNull())
    return stats.least_squares(summary, "avg_pct_difference", "total_severity", "days")


def market_move_by_casualty_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean same-day market move of incident days, by the day's total severity band.

    ``band, band_order, days, incidents, trading_days, mean_change``: bands are
    ``none`` (severity 0 or less), ``up to 5``, ``5 to 20`` and ``over 20``;
    the mean runs over the band's days that had trading.
    """
    summary = daily_incident_market_summary(spark, tables_dir)
    sev = F.col("total_severity")
    band = F.when(sev <= 0, "none").when(sev <= 5, "up to 5").when(sev <= 20, "5 to 20").otherwise("over 20")
    order = F.when(sev <= 0, 0).when(sev <= 5, 1).when(sev <= 20, 2).otherwise(3)
    v = F.col("avg_pct_difference")
    return summary.groupBy(band.alias("band"), order.alias("band_order")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("incidents").alias("incidents"),
        F.count(v).alias("trading_days"),
        exact_mean(v, 4, rounded=True).alias("mean_change"),
    )


def event_window_by_attack_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean move over 1, 5 and 10 sessions after incident days, per attack type.

    ``attack_type, horizon, windows, complete_windows, mean_cumulative_pct``:
    every (symbol, session) window on a day with a cleaned incident of that
    attack type counts once for it (a day with two attack types counts for
    both); windows of sessions on days without any cleaned incident form the
    baseline row with ``attack_type`` ``NULL``.  The mean runs over windows
    that reach their end session.

    The windows are computed once and tagged by one left join with the
    distinct (day, attack type) pairs; the join strategy is left to adaptive
    execution, since attack types are free text.
    """
    t = Tables(spark, tables_dir)
    windows = markets.session_windows(t.price_bars)
    day = to_day(F.col("date"))
    # Cleaned lines have at least 102 fields, so their attack type is never NULL.
    typed_days = _cleaned(t).where(day.isNotNull()).select(day.alias("incident_day"), "attack_type").distinct()
    tagged = windows.join(typed_days, windows["session"] == typed_days["incident_day"], "left")
    v = F.col("cumulative_pct")
    return tagged.groupBy("attack_type", "horizon").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(v).alias("complete_windows"),
        exact_mean(v, 4, rounded=True).alias("mean_cumulative_pct"),
    )


def cumulative_return_after_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's cumulative move over the sessions after each incident day it traded."""
    t = Tables(spark, tables_dir)
    return markets.cumulative_returns_after(t.price_bars, inc.incident_days(_cleaned(t)))


def incident_day_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the mean move on incident days differs from other trading days by more than chance.

    One row per attack type, over the days with an incident of that type, and
    one named ``All``; each compared by Welch's t test.
    """
    t = Tables(spark, tables_dir)
    cleaned = _cleaned(t)
    daily = markets.daily_change_by_day_class(t.price_bars, cleaned)
    v = F.col("avg_pct_difference")
    summary = lambda n: [F.count(v).alias(f"n{n}"), exact_mean(v, 4, rounded=True).alias(f"m{n}"), F.var_samp(v).alias(f"v{n}")]
    day = to_day(F.col("date")).alias("day")
    days = daily.where("on_incident_day").select(day, v)
    types = cleaned.where("attack_type != ''").select("attack_type", day).where("day is not null").distinct()
    by_type = days.join(types, "day").groupBy("attack_type").agg(*summary(1))
    groups = by_type.unionByName(days.groupBy(F.lit("All").alias("attack_type")).agg(*summary(1)))
    other = daily.where("not on_incident_day").agg(*summary(2))
    table = Window.partitionBy(F.lit(0))  # a row per attack type
    beside = {name: F.max(name).over(table) for name in ("n2", "m2", "v2")}
    both = groups.unionByName(other, allowMissingColumns=True).withColumns(beside).where("attack_type is not null")
    return stats.welch_test(both).select(
        "attack_type", F.col("n1").alias("days"), F.col("m1").alias("mean_change"), F.col("n2").alias("other_days"),
        F.col("m2").alias("other_mean"), "t_value", "degrees", "p_value",
    )


def sector_incident_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return markets.change_by_sector(t.price_bars, _cleaned(t), t.symbols)


def next_session_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return event_study.next_session_change(t.price_bars, _cleaned(t))


def abnormal_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return event_study.abnormal_returns(t.price_bars, _cleaned(t))


def incident_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.incident_clusters(Tables(spark, tables_dir).incidents)


def earlier_incidents_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.earlier_incidents_nearby(Tables(spark, tables_dir).incidents)


# --- housing ---------------------------------------------------------------


def house_prices_around_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return housing.prices_around_incidents(t.listings, t.incidents)


def state_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return housing.state_price_report(t.listings, t.incidents)


def state_price_report_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return housing.state_price_report(t.listings, t.incidents, scale=None)


def adjusted_state_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return housing.adjusted_state_prices(t.listings, t.incidents)


def state_price_severity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return housing.state_price_severity_report(t.listings, t.incidents)


def mean_price_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return housing.mean_price_by_state(Tables(spark, tables_dir).listings)


def state_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return housing.state_price_stats(Tables(spark, tables_dir).listings)


def listing_status_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return housing.listing_status_by_state(Tables(spark, tables_dir).listings)


def approx_median_price_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return housing.approx_median_price_by_state(Tables(spark, tables_dir).listings)


def state_incident_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and sale year: dated listings, their mean price and the year's incidents."""
    t = Tables(spark, tables_dir)
    return housing.state_year_price_trend(t.listings, t.incidents)


def state_price_attack_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation(state_price_report(spark, tables_dir), "avg_price", "num_attacks", "states")


# --- reviews ---------------------------------------------------------------


def monthly_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rev.monthly_rating_report(t.incidents, t.reviews)


def reviewed_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rev.reviewed_month_report(t.incidents, t.reviews)


def site_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rev.site_rating_report(t.incidents, t.reviews, t.parks)


def rating_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between lasting shifts of each park's rating, with the incidents in its country."""
    t = Tables(spark, tables_dir)
    return rating_periods.rating_change_points(rev.site_ratings(t.reviews, t.parks), rev.site_attacks(t.incidents, t.parks))


def incident_region_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rev.region_rating_report(t.incidents, t.reviews, t.parks)


def incidents_near_parks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents within 500 km of each park beside its mean rating, per month."""
    t = Tables(spark, tables_dir)
    known = t.park_places.join(t.parks.select("branch"), "branch", "left_semi")
    return places.incidents_near_sites(t.incidents, rev.site_ratings(t.reviews, t.parks), known)


def review_words_in_attack_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rev.words_in_attack_months(t.incidents, t.reviews, t.parks)


def monthly_casualty_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rev.monthly_casualty_rating_report(t.incidents, t.reviews)


def yearly_rating_attack_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rev.yearly_rating_attack_report(t.incidents, t.reviews)


def mean_rating_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.mean_rating_by_month(Tables(spark, tables_dir).reviews)


def mean_rating_by_site_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.mean_rating_by_month(Tables(spark, tables_dir).reviews, by=("branch",))


def rating_distribution_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.rating_distribution_by_site(Tables(spark, tables_dir).reviews)


def reviewer_location_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.reviewer_location_ratings(Tables(spark, tables_dir).reviews)


def attack_month_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation(monthly_rating_report(spark, tables_dir), "terror_attacks", "avg_reviews", "months")


def rating_attack_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per park: least-squares line of monthly mean rating on monthly incident count."""
    t = Tables(spark, tables_dir)
    reviewed = rev.reviewed_site_months(t.incidents, t.reviews, t.parks)
    return stats.least_squares(reviewed, "avg_reviews", "terror_attacks", "months", by=("site",))


def lagged_rating_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per park and lag of 0 to 3 months: correlation of incidents with the later mean rating."""
    t = Tables(spark, tables_dir)
    pairs = rev.lagged_rating_pairs(t.incidents, t.reviews, t.parks)
    return stats.correlation(pairs, "terror_attacks", "avg_reviews", "months", by=("site", "lag"))


# --- run totals ------------------------------------------------------------


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check figures of one run of the market and month reports.

    Counted incident lines and cleaned report rows come from one aggregation
    over the incident log.
    """
    t = Tables(spark, tables_dir)
    daily = markets.incident_day_returns(t.price_bars, _cleaned(t))

    def total(df: DataFrame, measure: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(measure).alias("measure"), "value")

    counts = t.incidents.agg(
        F.count(F.when(inc.month_condition(2010, 2017, 102), 1)).alias("accepted_incidents"),
        F.count(F.when(inc.cleaning_condition(), 1)).alias("report_rows"),
    )
    incident_totals = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("accepted_incidents").alias("measure"), F.col("accepted_incidents").alias("value")),
                F.struct(F.lit("report_rows").alias("measure"), F.col("report_rows").alias("value")),
            )
        ).alias("t")
    ).select("t.measure", "t.value")
    return (
        incident_totals.unionByName(total(rev.accepted_reviews(t.reviews), "accepted_reviews"))
        .unionByName(total(daily, "lookup_dates"))
    )


# --- quality and landing ---------------------------------------------------


def incident_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incident_quality(Tables(spark, tables_dir).incidents)


def listing_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.listing_quality(Tables(spark, tables_dir).listings)


def review_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.review_quality(Tables(spark, tables_dir).reviews)


def price_bar_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_bar_quality(Tables(spark, tables_dir).price_bars)


def duplicate_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_price_bars(Tables(spark, tables_dir).price_bars)


def duplicate_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_incidents(Tables(spark, tables_dir).incidents)


def land_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.land_incidents(Tables(spark, tables_dir).incidents)


def land_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.land_price_bars(Tables(spark, tables_dir).price_bars)


def land_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.land_listings(Tables(spark, tables_dir).listings)


def land_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.land_reviews(Tables(spark, tables_dir).reviews)
