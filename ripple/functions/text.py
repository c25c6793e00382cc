"""Text-level parsing of raw fields.

The raw exports keep every field as text.  These helpers turn a text column
into the value a report uses, returning ``NULL`` where the text does not parse
instead of raising, so a bad line drops out of a report rather than failing the
job (Spark runs with ANSI mode on, where a plain ``cast`` would throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace() is true for them):
# tab, line feed, vertical tab, form feed, carriage return, the four ASCII
# information separators, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Integer text: an optional sign and ASCII digits, nothing else.
INT_TEXT = r"^[+-]?[0-9]+$"

# Decimal number text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Guards try_cast, which would also accept
# Java suffixes such as "1.5d".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date written year-month-day, the month and day with or without a
# leading zero; the year has exactly four digits and is not 0000.
DAY_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; ``NULL`` stays ``NULL``."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, with an empty result turned into ``NULL``."""
    s = strip(c)
    return F.when(s != "", s)


def is_int_text(c: Column | str) -> Column:
    """True when the text is integer text (it is not stripped here)."""
    return _col(c).rlike(INT_TEXT)


def to_int(c: Column | str, stripped: bool = True) -> Column:
    """The integer a text holds, or ``NULL``.

    The text is stripped first unless ``stripped`` is False.  Text outside the
    64-bit range is ``NULL`` too.
    """
    s = strip(c) if stripped else _col(c)
    return F.when(s.rlike(INT_TEXT), s.try_cast("long"))


def to_double(c: Column | str, stripped: bool = True) -> Column:
    """The finite number a decimal text holds, or ``NULL``.

    ``nan``, ``inf`` and numbers too large for a double are rejected, because a
    single non-finite value would poison every mean it enters.
    """
    s = strip(c) if stripped else _col(c)
    d = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_TEXT) & ~F.isnan(d) & (F.abs(d) != float("inf")), d)


def to_day(c: Column | str) -> Column:
    """A valid calendar date in year-month-day form, or ``NULL``.

    The text is *not* stripped: edge spaces make it invalid, as does day or
    month ``00`` and a day past the end of its month.
    """
    s = _col(c)
    return F.when(
        s.rlike(DAY_TEXT) & (F.substring(s, 1, 4) != "0000"),
        F.try_to_date(s, "yyyy-M-d"),
    )


def pad2(c: Column | str) -> Column:
    """Left-pad with zeros to two characters; longer text is never cut."""
    s = _col(c)
    return F.when(F.length(s) < 2, F.lpad(s, 2, "0")).otherwise(s)


def part(c: Column | str, sep: str, i: int) -> Column:
    """The ``i``-th (0-based) piece of ``c`` split on the literal ``sep``, or ``NULL``."""
    return F.get(F.split(_col(c), _regex_literal(sep)), i)


def symbol_of(file_name: Column | str) -> Column:
    """A price file's symbol: its base name without the final ``.txt``."""
    return F.regexp_replace(_col(file_name), r"\.txt$", "")


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in s)
