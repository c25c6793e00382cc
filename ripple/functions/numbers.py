"""Exact rounding and order-independent means.

Reports print numbers rounded to a fixed number of places the way C's
``printf("%.4f")`` and Python's ``round(x, 2)`` do: to the decimal nearest the
*exact binary value* of the double, exact ties going to the even neighbour.
Spark's ``round``, ``bround`` and ``format_string`` round the shortest decimal
form instead, which differs on values such as 0.00015 (stored as
0.000149999...), so :func:`quantize` computes the exact product ``x * 10**n``
as an unevaluated sum ``p + err`` (Dekker's two-product with Veltkamp's split)
and decides ties from the sign of ``err``.  It is plain double arithmetic, so it
runs inside generated code with no UDF.

:func:`exact_mean` sums values as decimals, so a mean does not depend on how
rows were split into partitions or on the order a shuffle delivers them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# 2**27 + 1, Veltkamp's constant that splits a double into two 26-bit halves.
_SPLITTER = 134217729.0

# Decimal digits; a sum leaves 12 of them for the number of rows.
_DIGITS, _ROW_DIGITS = 38, 12


def _decimal_limit(scale: int) -> float:
    """Magnitude from which values are summed as doubles, so that a decimal sum cannot overflow."""
    return min(1e15, float(10 ** (_DIGITS - _ROW_DIGITS - scale)))


def quantize(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, nearest to the exact binary value.

    Exact ties (such as 0.03125 at four places) go to the even neighbour and
    negative zero becomes zero.  ``NULL``, NaN and infinities pass through, as
    do magnitudes so large that rounding cannot change the double.
    """
    scale = float(10**places)
    p = x * scale
    c = x * _SPLITTER
    hi = c - (c - x)
    lo = x - hi
    # p + err == x * scale exactly; scale has under 27 significant bits.
    err = (hi * scale - p) + lo * scale
    r = F.rint(p)
    tie = F.abs(p - r) == 0.5
    n = F.when(tie & (err > 0), p + 0.5).when(tie & (err < 0), p - 0.5).otherwise(r)
    # From 2**53 / scale up, neighbouring doubles lie more than 10**-places
    # apart, so the rounded decimal reads back as x itself.
    return F.when(F.abs(x) < 2.0**53 / scale, n / scale + 0.0).otherwise(x)


def exact_mean(x: Column, scale: int, rounded: bool = False) -> Column:
    """Aggregate: the mean of a double column, independent of row order.

    Values are summed as ``decimal(38, scale)`` (exact for values that carry at
    most ``scale`` decimals, such as already-rounded prices or percentages).
    Values too large for that are summed as doubles, and both sums together
    are divided by the count.

    ``rounded=True`` says every value is already rounded to ``scale`` places.
    Then a value below ``2**52 / 10**scale`` in magnitude is summed as the
    integer ``rint(x * 10**scale)``, which has exactly the digits the decimal
    cast would give but skips the cast's trip through the number's text; the
    sum is the same decimal either way.
    """
    fits = F.abs(x) < _decimal_limit(scale)
    total = _decimal_sum(x, fits, scale)
    if rounded:
        factor = float(10**scale)
        small = F.abs(x) < 2.0**52 / factor
        units = F.sum(F.when(small, F.rint(x * factor)).cast("long").cast(DecimalType(_DIGITS, 0)))
        step = F.lit(Decimal(1).scaleb(-scale))
        total = _or_zero(units, 0) * step + _or_zero(_decimal_sum(x, fits & ~small, scale), scale)
    return _mean(total, F.sum(F.when(~fits, x)), F.count(x))


def _decimal_sum(x: Column, where: Column, scale: int) -> Column:
    return F.sum(F.when(where, x).cast(DecimalType(_DIGITS, scale)))


def _or_zero(total: Column, scale: int) -> Column:
    return F.coalesce(total, F.lit(0).cast(DecimalType(_DIGITS, scale)))


def _mean(total: Column, rest: Column, count: Column) -> Column:
    both = F.coalesce(total.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))
    return F.try_divide(both, count.cast("double"))


# Names of the parts of a mergeable mean, after a prefix.
MEAN_PARTS = ("sum", "n", "rest")


def mean_state(x: Column, scale: int, prefix: str) -> list[Column]:
    """Aggregates holding :func:`exact_mean` as parts that add up across batches.

    ``<prefix>_sum`` (decimal sum), ``<prefix>_n`` (non-null count) and
    ``<prefix>_rest`` (double sum of the values too large for the decimal).
    Parts of two batches combine by adding them (:func:`merged_mean_state`), so
    a streaming or incremental job keeps these per key instead of the rows.
    """
    fits = F.abs(x) < _decimal_limit(scale)
    return [
        _decimal_sum(x, fits, scale).alias(f"{prefix}_sum"),
        F.count(x).alias(f"{prefix}_n"),
        F.sum(F.when(~fits, x)).alias(f"{prefix}_rest"),
    ]


def merged_mean_state(prefix: str) -> list[Column]:
    """Aggregates adding up the parts written by :func:`mean_state`."""
    return [F.sum(f"{prefix}_{p}").alias(f"{prefix}_{p}") for p in MEAN_PARTS]


def mean_of_state(prefix: str) -> Column:
    """The mean held by the parts ``<prefix>_*``, equal to :func:`exact_mean` of the rows."""
    return _mean(*[F.col(f"{prefix}_{p}") for p in ("sum", "rest", "n")])
