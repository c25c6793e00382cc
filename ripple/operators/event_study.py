"""How markets moved around incident days: the next session, and moves beyond the market's own."""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripple.functions import exact_mean, quantize, to_day
from ripple.operators.incidents import CLEAN_COLUMNS, incident_days
from ripple.operators.markets import pct_bars
from ripple.sources.snapshots import stored


def _dated_changes(price_bars: DataFrame) -> DataFrame:
    """Percentage changes of all bars with a valid date, which is ``day``; it reads all spellings of a date alike."""
    valid = price_bars.where(to_day(F.col("date")).isNotNull())
    return pct_bars(valid).select("stock", to_day(F.col("date")).alias("day"), "pct_difference")


def session_changes(price_bars: DataFrame) -> DataFrame:
    """``session_day, session_change``: the mean change of all bars of each trading day, rounded to 4 places."""
    change = quantize(exact_mean(F.col("pct_difference"), 4, rounded=True), 4)
    return _dated_changes(price_bars).groupBy(F.col("day").alias("session_day")).agg(change.alias("session_change"))


def next_session_change(price_bars: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Each cleaned incident with ``session_day, days_waited, session_change`` of the first session from its day on.

    An as-of join.  Incident days and sessions are both bounded by the calendar, so
    they are put in one order, in which each day takes over the session that
    follows it, and the result is broadcast to the incidents.
    """
    session = F.struct("session_day", "session_change")
    sessions = session_changes(price_bars).select(F.col("session_day").alias("day"), session.alias("session"))
    days = incident_days(cleaned).select(F.col("incident_day").alias("day"), F.lit(None).cast(sessions.schema["session"].dataType).alias("session"))
    calendar = sessions.union(days).groupBy("day").agg(F.first("session", ignorenulls=True).alias("session"))
    from_the_end = Window.partitionBy(F.lit(0)).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    ahead = calendar.select("day", F.last("session", ignorenulls=True).over(from_the_end).alias("session"))
    day = to_day(F.col("date"))
    return cleaned.join(F.broadcast(ahead), day == F.col("day"), "left").select(
        *CLEAN_COLUMNS, "session.session_day",
        F.datediff("session.session_day", "day").cast("long").alias("days_waited"), "session.session_change",
    )


def market_lines(moved: np.ndarray, change: np.ndarray, history: int) -> tuple[np.ndarray, np.ndarray]:
    """``alpha, beta`` of ``change = alpha + beta * moved`` over the ``history`` values before each value.

    NaN where there are fewer values before, or ``moved`` is constant in them.
    """
    alpha, beta = np.full((2, len(change)), np.nan)
    if len(change) > history:
        x, y = (sliding_window_view(values, history)[:-1] for values in (moved, change))
        x_mean, y_mean = x.mean(axis=1), y.mean(axis=1)
        apart = x - x_mean[:, None]
        spread = np.where(x.max(axis=1) > x.min(axis=1), (apart**2).sum(axis=1), np.nan)
        beta[history:] = (apart * y).sum(axis=1) / spread
        alpha[history:] = y_mean - beta[history:] * x_mean
    return alpha, beta


def abnormal_returns(price_bars: DataFrame, cleaned: DataFrame, history: int = 120) -> DataFrame:
    """How far each stock moved on each incident day beyond what the market's move predicts for it.

    ``change = alpha + beta * market_change`` is fitted by least squares to the
    stock's last ``history`` trading days before the day.  The line is
    ``NULL`` while there are fewer, and if the market never moved differently in them.

    Bars are reduced to one row per stock and day.  The market's change is one row per
    day, so it is broadcast back.  Each stock's days, at most as many as the calendar has, are fitted
    together: a window function would go through the history again for every day.
    """
    day_of_stock = _dated_changes(price_bars).groupBy("stock", "day").agg(
        exact_mean(F.col("pct_difference"), 4, rounded=True).alias("change")
    )
    day_of_stock = stored(day_of_stock, "stock-days")
    market = day_of_stock.groupBy("day").agg(exact_mean(F.col("change"), 12).alias("market_change"))
    on_day = incident_days(cleaned).select(F.col("incident_day").alias("day"), F.lit(True).alias("on_day"))
    days = market.join(on_day, "day", "left")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        alpha, beta = market_lines(rows["market_change"].to_numpy(), rows["change"].to_numpy(), history)
        rows = rows.assign(alpha=alpha, beta=beta)
        return rows[rows["on_day"].eq(True)].drop(columns="on_day")

    fitted = day_of_stock.join(F.broadcast(days), "day").select("stock", "day", "change", "market_change", "on_day")
    fitted = fitted.groupBy("stock").applyInPandas(
        fit, "stock string, day date, change double, market_change double, alpha double, beta double"
    )
    line = [F.nanvl(name, F.lit(None).cast("double")).alias(name) for name in ("alpha", "beta")]
    return fitted.select("stock", F.col("day").alias("incident_day"), "change", "market_change", *line).withColumn(
        "abnormal_change", F.col("change") - (F.col("alpha") + F.col("beta") * F.col("market_change"))
    )
