"""House listings: accepted prices per state and the state price report.

Both sides of the state report are aggregated to one row per state *before*
they are joined: joining raw rows would multiply counts, and the aggregated
tables are tiny (one row per state text), so the join is a broadcast decided by
adaptive execution from their measured size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions import exact_mean, mean_of_state, mean_state, quantize, strip, to_day, to_double
from ripple.operators.incidents import (
    COUNTRY,
    casualties_by_state,
    clean_us_incidents,
    incidents_by_state,
    incidents_by_state_year,
)

# Decimals of a price that its exact sums keep.
PRICE_SCALE = 12


def accepted_listings(listings: DataFrame, min_fields: int = 9, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listings with a non-empty stripped ``state`` and a finite ``price``.

    ``state`` and ``status`` come out stripped and ``price`` as a double.  No
    outlier, sign or duplicate filter: repeats and absurd prices count.
    """
    state = strip(F.col("state"))
    price = to_double(F.col("price"))
    return listings.where((F.col("n_fields") >= min_fields) & (state != "") & price.isNotNull()).select(
        state.alias("state"), strip(F.col("status")).alias("status"), price.alias("price"), *keep
    )


def mean_price_by_state(listings: DataFrame, scale: int | None = 2) -> DataFrame:
    """``state, avg_price, listings``; the mean is rounded to ``scale`` places (``None``: unrounded)."""
    mean = exact_mean(F.col("price"), PRICE_SCALE)
    avg = quantize(mean, scale) if scale is not None else mean
    return accepted_listings(listings).groupBy("state").agg(
        avg.alias("avg_price"), F.count(F.lit(1)).alias("listings")
    )


def state_price_report(
    listings: DataFrame, incidents: DataFrame, country: str = COUNTRY, scale: int | None = 2
) -> DataFrame:
    """``state, avg_price, num_attacks`` for every state with accepted listings.

    A left join from listing prices: a state without incidents gets 0, a state
    with incidents but no listings is absent.  States compare case-sensitively.
    """
    prices = mean_price_by_state(listings, scale).select("state", "avg_price")
    counts = incidents_by_state(incidents, country)
    return prices.join(counts, "state", "left").select(
        "state", "avg_price", F.coalesce(F.col("num_attacks"), F.lit(0)).alias("num_attacks")
    )


def _common_slopes(moments: np.ndarray, with_price: np.ndarray) -> np.ndarray | None:
    """Least-squares slopes from the terms' sums of products within states; None if they aren't unique."""
    scale = np.sqrt(np.diag(moments))
    if not scale.all():
        return None
    related = moments / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < 1e-9:
        return None
    return np.linalg.solve(related, with_price / scale) / scale


def adjusted_state_prices(listings: DataFrame, incidents: DataFrame, country: str = COUNTRY) -> DataFrame:
    """``state, listings, adjusted_price, avg_price, num_attacks``: prices of like houses beside incident counts.

    The logarithm of a price is fitted by least squares as a constant of its
    state plus four terms whose slopes all states share: logarithms of house
    size and lot, bedrooms and bathrooms.  ``adjusted_price`` is that of a house with
    the mean terms of all ``listings``, those with a price and four sizes above 0.
    It is ``NULL`` if the slopes aren't unique.

    The fit needs only means and sums of products within each state, so
    listings are reduced to a row per state, and a few sums give the slopes.
    """
    sizes = ["house_size", "acre_lot", "bed", "bath"]
    numbers = accepted_listings(listings, keep=tuple(sizes)).withColumns({c: to_double(F.col(c)) for c in sizes})
    used = F.least("price", *sizes) > 0
    for name in sizes:
        used = used & F.col(name).isNotNull()
    values = [F.log("house_size"), F.log("acre_lot"), F.col("bed"), F.col("bath"), F.log("price")]
    terms = ["t0", "t1", "t2", "t3", "y"]
    rows = numbers.select("state", "price", *[F.when(used, v).alias(t) for t, v in zip(terms, values)])
    pairs = [(a, b) for i, a in enumerate(terms[:4]) for b in terms[i:]]
    states = rows.groupBy("state").agg(
        F.count("y").alias("listings"),
        quantize(exact_mean(F.col("price"), PRICE_SCALE), 2).alias("avg_price"),
        *[F.avg(t).alias(t) for t in terms],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
    ).where("listings > 0")
    weighted = lambda name: F.sum(F.col(name) * F.col("listings")).alias(name)
    sums = states.agg(F.sum("listings").alias("n"), *map(weighted, terms[:4]), *[weighted(f"{a}_{b}") for a, b in pairs]).first()
    slopes = None
    if sums["n"]:
        product = lambda a, b: sums[f"{min(a, b)}_{max(a, b)}"]
        moments = np.array([[product(a, b) for b in terms[:4]] for a in terms[:4]])
        slopes = _common_slopes(moments, np.array([product(a, "y") for a in terms[:4]]))
    adjusted = F.lit(None).cast("double")
    if slopes is not None:
        fitted = F.col("y")
        for term, slope in zip(terms, slopes):
            fitted = fitted + float(slope) * (F.lit(sums[term] / sums["n"]) - F.col(term))
        adjusted = F.exp(fitted)
    return states.join(incidents_by_state(incidents, country), "state", "left").select(
        "state", "listings", adjusted.alias("adjusted_price"), "avg_price",
        F.coalesce("num_attacks", F.lit(0)).alias("num_attacks"),
    )


def state_price_severity_report(listings: DataFrame, incidents: DataFrame, country: str = COUNTRY) -> DataFrame:
    """The state report plus ``killed, wounded, total_severity`` (0 where none)."""
    report = state_price_report(listings, incidents, country)
    casualties = casualties_by_state(incidents, country).select("state", "killed", "wounded", "total_severity")
    return report.join(casualties, "state", "left").select(
        "state",
        "avg_price",
        "num_attacks",
        F.coalesce(F.col("killed"), F.lit(0)).alias("killed"),
        F.coalesce(F.col("wounded"), F.lit(0)).alias("wounded"),
        F.coalesce(F.col("total_severity"), F.lit(0.0)).alias("total_severity"),
    )


def state_price_stats(listings: DataFrame) -> DataFrame:
    """``state, listings, min_price, max_price, avg_price`` (mean unrounded)."""
    return accepted_listings(listings).groupBy("state").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean(F.col("price"), PRICE_SCALE).alias("avg_price"),
    )


def listing_status_by_state(listings: DataFrame) -> DataFrame:
    """``state, status, listings, avg_price, share`` of each state's accepted listings.

    ``share`` divides by the state's total, computed as a second aggregate and
    joined back rather than with a window, so no state is gathered in one task.
    """
    accepted = accepted_listings(listings)
    by_status = accepted.groupBy("state", "status").agg(
        F.count(F.lit(1)).alias("listings"), exact_mean(F.col("price"), PRICE_SCALE).alias("avg_price")
    )
    totals = by_status.groupBy(F.col("state").alias("_state")).agg(F.sum("listings").alias("_total"))
    return by_status.join(totals, F.col("state") == F.col("_state")).select(
        "state", "status", "listings", "avg_price", (F.col("listings") / F.col("_total")).alias("share")
    )


def approx_median_price_by_state(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``state, listings, median_price``: an approximate median per state.

    ``percentile_approx`` keeps a mergeable quantile sketch per state, so a
    state holding a third of all listings is summarised in parallel; the
    returned value's rank is within ``n / accuracy`` of the middle rank.
    """
    return accepted_listings(listings).groupBy("state").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def prices_around_incidents(listings: DataFrame, incidents: DataFrame, days: int = 365) -> DataFrame:
    """A state's sale prices in the ``days`` after each incident day beside those before it.

    Sales and incidents are first reduced to one row per state and calendar
    day.  A window over a state's days then adds up the sales on either side,
    so no sale meets an incident in a join and no window outgrows the calendar.
    """
    sold = to_day(strip(F.col("prev_sold_date")))
    sales = (
        accepted_listings(listings, keep=("prev_sold_date",))
        .where((F.col("status") == "sold") & sold.isNotNull())
        .groupBy("state", sold.alias("day")).agg(*mean_state(F.col("price"), PRICE_SCALE, "price"))
    )
    state, date = strip(F.col("state")), to_day(F.col("date"))
    struck = (
        clean_us_incidents(incidents, extra=("state",))
        .where((state != "") & date.isNotNull())
        .groupBy(state.alias("state"), date.alias("day")).agg(F.count(F.lit(1)).alias("incidents"))
    )
    both = struck.join(sales, ["state", "day"], "full").withColumn("number", F.unix_date("day"))
    order = Window.partitionBy("state").orderBy("number")
    around = {"before": order.rangeBetween(-days, -1), "after": order.rangeBetween(1, days)}
    sums = [
        F.sum(f"price_{p}").over(window).alias(f"{side}_{p}") for side, window in around.items() for p in ("sum", "n", "rest")
    ]
    summed = both.select("state", "day", "incidents", *sums).where("incidents is not null")
    means = summed.select(
        "state", F.col("day").alias("incident_day"), "incidents",
        F.coalesce("before_n", F.lit(0)).alias("sales_before"), mean_of_state("before").alias("mean_before"),
        F.coalesce("after_n", F.lit(0)).alias("sales_after"), mean_of_state("after").alias("mean_after"),
    )
    change = F.try_divide(F.col("mean_after") - F.col("mean_before"), F.col("mean_before")) * 100
    return means.withColumn("pct_change", change)


def state_year_price_trend(listings: DataFrame, incidents: DataFrame, country: str = COUNTRY) -> DataFrame:
    """``state, year, listings, avg_price, incidents`` per state and sale year.

    Accepted listings (as in the state report) whose stripped
    ``prev_sold_date`` is a valid date are grouped by state and the year of
    that date; the mean price is rounded to cents.  Beside it stands the
    state's incident count of that year (0 if none); state-years with
    incidents but no dated listing are absent.  Both sides are reduced to one
    row per (state, year) before the join.
    """
    state = strip(F.col("state"))
    price = to_double(F.col("price"))
    sold = to_day(strip(F.col("prev_sold_date")))
    dated = listings.where((F.col("n_fields") >= 9) & (state != "") & price.isNotNull() & sold.isNotNull())
    prices = dated.groupBy(state.alias("state"), F.year(sold).cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("listings"),
        quantize(exact_mean(price, PRICE_SCALE), 2).alias("avg_price"),
    )
    counts = incidents_by_state_year(incidents, country)
    return prices.join(counts, ["state", "year"], "left").select(
        "state", "year", "listings", "avg_price", F.coalesce(F.col("incidents"), F.lit(0)).alias("incidents")
    )
