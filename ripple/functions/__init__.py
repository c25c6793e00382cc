"""Column expressions shared by every job.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.  The raw tables hold
every field as text exactly as it was read, so the helpers here decide what a
field *means*: stripped text, integer text, a finite decimal number, a calendar
date, and a number rounded the way a C ``printf("%.4f")`` rounds it.
"""

from ripple.functions.text import (
    blank_to_null,
    is_int_text,
    pad2,
    part,
    strip,
    symbol_of,
    to_day,
    to_double,
    to_int,
)
from ripple.functions.numbers import exact_mean, mean_of_state, mean_state, merged_mean_state, quantize

__all__ = [
    "blank_to_null",
    "exact_mean",
    "mean_of_state",
    "mean_state",
    "merged_mean_state",
    "is_int_text",
    "pad2",
    "part",
    "quantize",
    "strip",
    "symbol_of",
    "to_day",
    "to_double",
    "to_int",
]

