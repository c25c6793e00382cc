"""Property tests: rounding agrees with C/Python formatting, mean parts merge exactly."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripple.functions import exact_mean, mean_of_state, mean_state, merged_mean_state, quantize

FINITE = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(FINITE, min_size=1, max_size=200), places=st.sampled_from([2, 4]))
def test_quantize_equals_python_formatting(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(quantize(F.col("x"), places)).collect()]
    for v, q in zip(values, got):
        assert q == float(f"%.{places}f" % v) + 0.0, v


@SETTINGS
@given(
    values=st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=300),
    batches=st.integers(min_value=1, max_value=7),
)
def test_mean_parts_merge_to_the_mean_of_all_rows(spark, values, batches):
    rows = [(i % batches, v / 10**4) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "batch int, x double")
    whole = df.agg(exact_mean(F.col("x"), 4).alias("m")).collect()[0][0]
    parts = df.groupBy("batch").agg(*mean_state(F.col("x"), 4, "p"))
    merged = parts.agg(*merged_mean_state("p")).select(mean_of_state("p")).collect()[0][0]
    exact = sum(values) / 10**4 / len(values)
    assert merged == whole
    assert math.isclose(whole, exact, rel_tol=1e-12, abs_tol=1e-12)
