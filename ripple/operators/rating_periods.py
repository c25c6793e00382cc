"""Periods in which a park's rating level stays the same, and the shifts between them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Reviewed months in a period at least.
SHORTEST = 6
#: Costs that differ by less are equal, so rounding doesn't decide between divisions.
SAME = 1e-9


def divide(y: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the periods of ``y`` begin in the cheapest division, followed by ``len(y)``.

    A division costs the squared differences from its periods' means, and for
    each period twice the noise's variance times ``ln(len(y))``.  The variance comes
    from successive differences, so lasting shifts hardly add to it.  Of equally
    cheap divisions, one with the fewest periods is taken.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0, n]
    penalty = np.square(np.diff(y)).sum() / (n - 1) * np.log(n)
    centred = y - y.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (centred, centred**2))
    best: list[tuple[float, int, int] | None] = [(0.0, 0, 0)] + [None] * n  # cost, periods, start of the last one
    for end in range(shortest, n + 1):
        for start in range(end - shortest + 1):
            if (before := best[start]) is None:
                continue
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, periods, now = before[0] + spread + penalty, before[1] + 1, best[end]
            if now is None or cost < now[0] - SAME or (cost < now[0] + SAME and periods < now[1]):
                best[end] = (cost, periods, start)
    found = [n]
    while found[0]:
        found.insert(0, best[found[0]][2])
    return found


def rating_change_points(ratings: DataFrame, attacks: DataFrame) -> DataFrame:
    """One row per period of each site, with its mean rating and incidents and the shift from the period before.

    ``ratings`` (``site, year, month, avg_reviews``) and ``attacks`` (``terror_attacks``
    of the same months) have a row per site and month, so a site's rows never outgrow the calendar.
    """
    months = ratings.where(F.col("month").between(1, 12)).join(attacks, ["site", "year", "month"], "left").select(
        "site", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)).alias("day"),
        F.col("avg_reviews").alias("rating"), F.coalesce("terror_attacks", F.lit(0)).cast("double").alias("attacks"),
    )

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        starts = divide(rows["rating"].to_numpy())
        parts = [rows.iloc[start:end] for start, end in zip(starts, starts[1:])]
        means = pd.Series([part["rating"].mean() for part in parts])
        return pd.DataFrame({
            "site": rows["site"][0],
            "first_month": [part["day"].iloc[0] for part in parts],
            "last_month": [part["day"].iloc[-1] for part in parts],
            "months": [len(part) for part in parts],
            "mean_rating": means,
            "mean_attacks": [part["attacks"].mean() for part in parts],
            "shift": means.diff(),
        })

    found = months.groupBy("site").applyInPandas(
        periods,
        "site string, first_month date, last_month date, months long, mean_rating double, mean_attacks double, shift double",
    )
    return found.withColumn("shift", F.when(~F.isnan("shift"), F.col("shift")))
