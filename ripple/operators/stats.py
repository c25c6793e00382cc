"""Correlations, least-squares lines and approximate summaries.

All of them are single aggregations with Spark's built-in, mergeable
aggregate functions (``corr``, ``regr_*``, ``percentile_approx``), so they run as partial aggregates on every
partition followed by a small merge; no group is gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _varies(c: str) -> Column:
    return F.min(c) != F.max(c)


def correlation(df: DataFrame, x: str, y: str, count_name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, count_name, correlation``: row count and Pearson correlation of ``x`` and ``y``.

    One row, or one per ``by`` group.  ``NULL`` when there are fewer than two
    rows or either column is constant (for which the built-in ``corr`` fails
    the job in ANSI mode).
    """
    defined = (F.count(F.lit(1)) >= 2) & _varies(x) & _varies(y)
    spread = [F.stddev_pop(F.when(F.col(other).isNotNull(), F.col(own))) for own, other in ((x, y), (y, x))]
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(
        F.count(F.lit(1)).alias(count_name),
        F.when(defined, F.try_divide(F.covar_pop(x, y), spread[0] * spread[1])).alias("correlation"),
    )


def least_squares(df: DataFrame, y: str, x: str, count_name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, count_name, intercept, slope, r2`` of the ordinary least-squares line y = a + b x.

    All three are ``NULL`` when there are fewer than two rows or ``x`` is
    constant.
    """
    defined = (F.count(F.lit(1)) >= 2) & _varies(x)
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(
        F.count(F.lit(1)).alias(count_name),
        F.when(defined, F.regr_intercept(y, x)).alias("intercept"),
        F.when(defined, F.regr_slope(y, x)).alias("slope"),
        F.when(defined, F.regr_r2(y, x)).alias("r2"),
    )


def approx_median(df: DataFrame, key: Column, value: str, count_name: str, accuracy: int = 10000) -> DataFrame:
    """``key, count_name, median``: exact count and an approximate median per key.

    The median's rank is within ``n / accuracy`` of the middle rank.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, 0.5, accuracy).alias("median"),
    )


def distinct_values(df: DataFrame, key: str, value: str, count_name: str) -> DataFrame:
    """``key, count_name, distinct``: row count and number of distinct ``value`` per key, both exact.

    Rows are first counted per (key, value), in each task before the shuffle,
    so a key with most of the rows is spread over its values.
    """
    per_value = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    return per_value.groupBy(key).agg(F.sum("_rows").alias(count_name), F.count(value).alias("distinct"))


def _log_gamma(z: Column) -> Column:
    """Natural logarithm of the gamma function for ``z > 0``, by Stirling's series at ``z + 10``."""
    shifted = z + 10.0
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5) - 1 / (1680 * shifted**7)
    steps = [F.log(z + float(i)) for i in range(10)]
    return (shifted - 0.5) * F.log(shifted) - shifted + float(0.5 * math.log(2 * math.pi)) + series - sum(steps[1:], steps[0])


def _incomplete_beta(x: Column, a: Column, b: Column, terms: int = 400) -> Column:
    """The regularised incomplete beta function for ``x`` below ``(a + 1) / (a + b + 2)``, as a continued fraction.

    The fraction is evaluated forwards by the ratios of neighbouring
    convergents' numerators (``up``) and denominators (``down``).
    """

    def step(so_far: Column, i: Column) -> Column:
        m = F.floor(i / 2).cast("double")
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        term = F.when(i % 2 == 0, even).otherwise(odd)
        up, down = 1 + term / so_far["up"], 1 / (1 + term * so_far["down"])
        return F.struct(up.alias("up"), down.alias("down"), (so_far["value"] * up * down).alias("value"))

    one = F.lit(1.0)
    start = F.struct(one.alias("up"), F.lit(0.0).alias("down"), one.alias("value"))
    value = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), start, step, lambda done: done["value"])
    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
    return F.exp(a * F.log(x) + b * F.log1p(-x) - log_beta) / (a * value)


def student_p_value(t: Column, degrees: Column) -> Column:
    """Chance of a value at least as far from 0 as ``t`` under Student's t distribution."""
    x, a, b = degrees / (degrees + t * t), degrees / 2, F.lit(0.5)
    tail = F.when(x < (a + 1) / (a + b + 2), _incomplete_beta(x, a, b)).otherwise(1 - _incomplete_beta(1 - x, b, a))
    return F.when(t == 0, 1.0).when(x == 0, 0.0).otherwise(tail)


def welch_test(groups: DataFrame) -> DataFrame:
    """Adds ``t_value, degrees, p_value``: whether two means differ by more than chance.

    ``groups`` has counts ``n1, n2``, means ``m1, m2`` and sample variances
    ``v1, v2``.  The three are null if a count is below 2 or neither group varies.
    """
    a, b = F.try_divide("v1", "n1"), F.try_divide("v2", "n2")
    defined = (F.col("n1") >= 2) & (F.col("n2") >= 2) & (a + b > 0)
    t = F.when(defined, (F.col("m1") - F.col("m2")) / F.sqrt(a + b))
    degrees = F.when(defined, (a + b) ** 2 / (a**2 / (F.col("n1") - 1) + b**2 / (F.col("n2") - 1)))
    tested = groups.withColumn("t_value", t).withColumn("degrees", degrees)
    return tested.withColumn("p_value", student_p_value(F.col("t_value"), F.col("degrees")))
