"""Park reviews: accepted ratings per month and the month reports.

A review's visit month is the first two ``-`` parts of ``year_month``; later
parts (a day) are ignored.  Both the incident counts and the ratings are
reduced to one row per month (or per park and month) before they are joined,
so the joins only ever see calendar-bounded tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions import part, strip, to_int
from ripple.operators.incidents import month_rows


def parsed_reviews(reviews: DataFrame) -> DataFrame:
    """Adds ``rating_value``, ``visit_year`` and ``visit_month`` (``NULL`` when unparseable)."""
    ym = strip(F.col("year_month"))
    year = to_int(part(ym, "-", 0))
    month = to_int(part(ym, "-", 1))
    both = year.isNotNull() & month.isNotNull()
    return reviews.select(
        "*",
        to_int(F.col("rating")).alias("rating_value"),
        F.when(both, year).alias("visit_year"),
        F.when(both, month).alias("visit_month"),
    )


def accepted_reviews(
    reviews: DataFrame,
    first: int | None = 2010,
    last: int | None = 2017,
    min_fields: int | None = 6,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``year, month, rating, branch`` (plus the raw columns in ``keep``) of reviews the month report uses.

    Rating, visit year and visit month must all be integer text; the year must
    lie in ``first..last``; month and rating are not range-checked.
    ``min_fields=None`` drops the field-count check.
    """
    parsed = parsed_reviews(reviews)
    cond = parsed["rating_value"].isNotNull() & parsed["visit_year"].isNotNull()
    if min_fields is not None:
        cond = cond & (F.col("n_fields") >= min_fields)
    if first is not None:
        cond = cond & (F.col("visit_year") >= first)
    if last is not None:
        cond = cond & (F.col("visit_year") <= last)
    return parsed.where(cond).select(
        F.col("visit_year").alias("year"),
        F.col("visit_month").alias("month"),
        F.col("rating_value").alias("rating"),
        "branch",
        *keep,
    )


def mean_rating_by_month(reviews: DataFrame, first=2010, last=2017, min_fields=6, by=()) -> DataFrame:
    """``*by, year, month, avg_reviews, num_reviews`` over accepted reviews (mean unrounded)."""
    rows = accepted_reviews(reviews, first, last, min_fields)
    if "branch" in by:
        rows = rows.withColumn("branch", strip(F.col("branch")))
    return rows.groupBy(*by, "year", "month").agg(
        F.avg("rating").alias("avg_reviews"), F.count(F.lit(1)).alias("num_reviews")
    )


def monthly_rating_report(incidents: DataFrame, reviews: DataFrame, first=2010, last=2017) -> DataFrame:
    """``year, month, terror_attacks, avg_reviews`` for months on either side.

    Full outer join of incident counts (any country, at least 102 fields) and
    mean ratings (at least 6 fields): a month without incidents reports 0
    attacks and a month without reviews a mean of 0.0.
    """
    counts = month_rows(incidents, first, last, 102).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("terror_attacks")
    )
    ratings = mean_rating_by_month(reviews, first, last, 6).select("year", "month", "avg_reviews")
    return counts.join(ratings, ["year", "month"], "full").select(
        "year",
        "month",
        F.coalesce(F.col("terror_attacks"), F.lit(0)).alias("terror_attacks"),
        F.coalesce(F.col("avg_reviews"), F.lit(0.0)).alias("avg_reviews"),
    )


def monthly_casualty_rating_report(incidents: DataFrame, reviews: DataFrame, first=2010, last=2017) -> DataFrame:
    """The month report plus the month's ``killed`` and ``wounded`` (non-integer text adds 0)."""
    counted = month_rows(incidents, first, last, 102)
    counts = counted.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("terror_attacks"),
        F.sum(F.coalesce(to_int(F.col("nkill")), F.lit(0))).alias("killed"),
        F.sum(F.coalesce(to_int(F.col("nwound")), F.lit(0))).alias("wounded"),
    )
    ratings = mean_rating_by_month(reviews, first, last, 6).select("year", "month", "avg_reviews")
    return counts.join(ratings, ["year", "month"], "full").select(
        "year",
        "month",
        F.coalesce(F.col("terror_attacks"), F.lit(0)).alias("terror_attacks"),
        F.coalesce(F.col("avg_reviews"), F.lit(0.0)).alias("avg_reviews"),
        F.coalesce(F.col("killed"), F.lit(0)).alias("killed"),
        F.coalesce(F.col("wounded"), F.lit(0)).alias("wounded"),
    )


def reviewed_month_report(incidents: DataFrame, reviews: DataFrame, first=2010, last=2017) -> DataFrame:
    """``year, month, avg_reviews, terror_attacks`` for months with reviews.

    No field-count check on either side; a left join from the ratings, so a
    month with only incidents is absent and a month without incidents has 0.
    """
    ratings = mean_rating_by_month(reviews, first, last, None).select("year", "month", "avg_reviews")
    counts = month_rows(incidents, first, last, None).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("terror_attacks")
    )
    return ratings.join(counts, ["year", "month"], "left").select(
        "year", "month", "avg_reviews", F.coalesce(F.col("terror_attacks"), F.lit(0)).alias("terror_attacks")
    )


def site_attacks(incidents: DataFrame, parks: DataFrame, first=2010, last=2017) -> DataFrame:
    """``site, year, month, terror_attacks``: incidents in each park's stripped country.

    Incidents are first reduced to one row per (country, month), so only that
    small table meets the parks.
    """
    sites = parks.select(F.col("branch").alias("site"), F.col("country").alias("park_country"))
    per_country = (
        month_rows(incidents, first, last, 102)
        .groupBy(strip(F.col("country")).alias("country"), "year", "month")
        .agg(F.count(F.lit(1)).alias("terror_attacks"))
    )
    return per_country.join(sites, per_country["country"] == sites["park_country"]).select(
        "site", "year", "month", "terror_attacks"
    )


def site_ratings(reviews: DataFrame, parks: DataFrame, first=2010, last=2017) -> DataFrame:
    """``site, year, month, avg_reviews`` for reviewed months of known parks."""
    return (
        mean_rating_by_month(reviews, first, last, 6, by=("branch",))
        .join(parks.select(F.col("branch")), "branch", "left_semi")
        .select(F.col("branch").alias("site"), "year", "month", "avg_reviews")
    )


def site_rating_report(
    incidents: DataFrame, reviews: DataFrame, parks: DataFrame, first=2010, last=2017
) -> DataFrame:
    """``site, year, month, terror_attacks, avg_reviews`` per park and month.

    Incidents count for every park in their stripped country; reviews count
    for the park named by their stripped branch (unknown branches are
    ignored).  A full outer join of :func:`site_attacks` and
    :func:`site_ratings`, both one row per park and month.
    """
    attacks = site_attacks(incidents, parks, first, last)
    ratings = site_ratings(reviews, parks, first, last)
    return attacks.join(ratings, ["site", "year", "month"], "full").select(
        "site",
        "year",
        "month",
        F.coalesce(F.col("terror_attacks"), F.lit(0)).alias("terror_attacks"),
        F.coalesce(F.col("avg_reviews"), F.lit(0.0)).alias("avg_reviews"),
    )


def region_rating_report(
    incidents: DataFrame, reviews: DataFrame, parks: DataFrame, first=2010, last=2017
) -> DataFrame:
    """``site, state, year, month, terror_attacks, avg_reviews``, counting incidents in the park's own state only."""
    sites = parks.select(F.col("branch").alias("site"), F.col("country").alias("_country"), F.col("state").alias("_state"))
    per_state = (
        month_rows(incidents, first, last, 102)
        .groupBy(strip(F.col("country")).alias("_country"), strip(F.col("state")).alias("_state"), "year", "month")
        .agg(F.count(F.lit(1)).alias("terror_attacks"))
        .where("_state != ''")
    )
    attacks = per_state.join(sites, ["_country", "_state"]).select("site", "year", "month", "terror_attacks")
    both = attacks.join(site_ratings(reviews, parks, first, last), ["site", "year", "month"], "full")
    return both.join(sites, "site").select(
        "site", F.col("_state").alias("state"), "year", "month",
        F.coalesce("terror_attacks", F.lit(0)).alias("terror_attacks"),
        F.coalesce("avg_reviews", F.lit(0.0)).alias("avg_reviews"),
    )


def words_in_attack_months(
    incidents: DataFrame, reviews: DataFrame, parks: DataFrame, first=2010, last=2017
) -> DataFrame:
    """Per park and word: the share of reviews with the word in months with many incidents and in the others.

    A month of a park has many incidents if it has more than the park's mean
    month in :func:`site_rating_report`.  Copies of a review count once.  Each
    text is reduced to its distinct words in its own row; words are then counted
    in each task before they are shuffled.
    """
    months = site_rating_report(incidents, reviews, parks, first, last)
    usual = months.groupBy("site").agg(F.avg("terror_attacks").alias("_usual"))
    high = months.join(usual, "site").select("site", "year", "month", (F.col("terror_attacks") > F.col("_usual")).alias("high"))
    rows = accepted_reviews(reviews, first, last, keep=("review_id", "review_text"))
    review = F.struct(strip(F.col("branch")).alias("site"), "year", "month", "review_text")
    once = rows.groupBy("review_id").agg(F.max(review).alias("r"))
    counted = once.select("r.*").join(high, ["site", "year", "month"])
    both = [F.count(F.when(c, 1)) for c in (F.col("high"), ~F.col("high"))]
    totals = counted.groupBy("site").agg(both[0].alias("_high"), both[1].alias("_low"))
    # Lower case can add marks to a letter, which would then divide the word.
    letters = F.transform(F.split(F.coalesce("review_text", F.lit("")), r"[^\p{L}]+"), F.lower)
    words = counted.select("site", "high", F.explode(F.array_distinct(letters)).alias("word")).where("word != ''")
    found = words.groupBy("site", "word").agg(both[0].alias("high_reviews"), both[1].alias("low_reviews"))
    shares = found.join(totals, "site").select(
        "site", "word", "high_reviews", "low_reviews",
        F.try_divide("high_reviews", "_high").alias("high_share"), F.try_divide("low_reviews", "_low").alias("low_share"),
    )
    return shares.withColumn("difference", F.col("high_share") - F.col("low_share"))


def reviewed_site_months(incidents: DataFrame, reviews: DataFrame, parks: DataFrame, first=2010, last=2017):
    """``site, year, month, terror_attacks, avg_reviews`` for the reviewed park-months only."""
    attacks = site_attacks(incidents, parks, first, last)
    ratings = site_ratings(reviews, parks, first, last)
    return ratings.join(attacks, ["site", "year", "month"], "left").select(
        "site", "year", "month",
        F.coalesce(F.col("terror_attacks"), F.lit(0)).alias("terror_attacks"), "avg_reviews",
    )


def yearly_rating_attack_report(incidents: DataFrame, reviews: DataFrame, first=2010, last=2017) -> DataFrame:
    """``year, terror_attacks, num_reviews, avg_reviews`` (mean ``NULL`` without reviews)."""
    counts = month_rows(incidents, first, last, 102).groupBy("year").agg(
        F.count(F.lit(1)).alias("terror_attacks")
    )
    ratings = accepted_reviews(reviews, first, last, 6).groupBy("year").agg(
        F.count(F.lit(1)).alias("num_reviews"), F.avg("rating").alias("avg_reviews")
    )
    return counts.join(ratings, "year", "full").select(
        "year",
        F.coalesce(F.col("terror_attacks"), F.lit(0)).alias("terror_attacks"),
        F.coalesce(F.col("num_reviews"), F.lit(0)).alias("num_reviews"),
        "avg_reviews",
    )


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with at least 6 fields and an integer rating, any visit month."""
    rating = to_int(F.col("rating"))
    return reviews.where((F.col("n_fields") >= 6) & rating.isNotNull()).withColumn("rating", rating)


def rating_distribution_by_site(reviews: DataFrame) -> DataFrame:
    """``branch, rating, reviews, share`` of each park's counted reviews."""
    counts = (
        rated_reviews(reviews)
        .groupBy(strip(F.col("branch")).alias("branch"), "rating")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    totals = counts.groupBy(F.col("branch").alias("_branch")).agg(F.sum("reviews").alias("_total"))
    return counts.join(totals, F.col("branch").eqNullSafe(F.col("_branch"))).select(
        "branch", "rating", "reviews", (F.col("reviews") / F.col("_total")).alias("share")
    )


def reviewer_location_ratings(reviews: DataFrame) -> DataFrame:
    """``reviewer_location, num_reviews, avg_rating`` per stripped home country."""
    return (
        rated_reviews(reviews)
        .groupBy(strip(F.col("reviewer_location")).alias("reviewer_location"))
        .agg(F.count(F.lit(1)).alias("num_reviews"), F.avg("rating").alias("avg_rating"))
    )


def lagged_rating_pairs(
    incidents: DataFrame, reviews: DataFrame, parks: DataFrame, lags=(0, 1, 2, 3), first=2010, last=2017
) -> DataFrame:
    """``site, lag, rated_year, rated_month, terror_attacks, avg_reviews`` pairs.

    Each reviewed calendar month (1 to 12) of a park is paired, for every lag,
    with the incident count in the park's country ``lag`` months earlier (0 if
    none).  Pairs whose earlier month falls before ``first`` are left out,
    because incidents before it are not counted.  Both sides are per-park,
    per-month tables, so the pairs number at most parks × months × lags.
    """
    index = F.col("year") * 12 + F.col("month") - 1
    calendar = (F.col("month") >= 1) & (F.col("month") <= 12)
    rated = (
        site_ratings(reviews, parks, first, last)
        .where(calendar)
        .select("site", F.col("year").alias("rated_year"), F.col("month").alias("rated_month"),
                index.alias("_rated"), "avg_reviews")
        .withColumn("lag", F.explode(F.array(*[F.lit(lag) for lag in lags])))
        .withColumn("_source", F.col("_rated") - F.col("lag"))
        .where(F.col("_source") >= first * 12)
    )
    counts = (
        site_attacks(incidents, parks, first, last)
        .where(calendar)
        .select(F.col("site").alias("_site"), index.alias("_index"), "terror_attacks")
    )
    joined = rated.join(
        counts, (rated["site"] == counts["_site"]) & (rated["_source"] == counts["_index"]), "left"
    )
    return joined.select(
        "site", "lag", "rated_year", "rated_month",
        F.coalesce(F.col("terror_attacks"), F.lit(0)).alias("terror_attacks"), "avg_reviews",
    )
