"""Column functions: text parsing, exact rounding and mergeable means."""

from __future__ import annotations

import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ripple.functions import (
    exact_mean,
    mean_of_state,
    mean_state,
    merged_mean_state,
    pad2,
    part,
    quantize,
    strip,
    symbol_of,
    to_day,
    to_double,
    to_int,
)


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("s", StringType())]))


def test_strip_removes_the_same_edge_space_as_python(spark):
    values = ["  a b ", "\ta\t", " x ", "\r\nx\r\n", "", "   ", "a\u0085", "​x"]
    got = [r[0] for r in _texts(spark, values).select(strip(F.col("s"))).collect()]
    assert got == [v.strip() for v in values]


def test_pad2_pads_but_never_cuts(spark):
    got = [r[0] for r in _texts(spark, ["1", "", "12", "123"]).select(pad2(F.col("s"))).collect()]
    assert got == ["01", "00", "12", "123"]


def test_part_is_null_past_the_end(spark):
    got = [r[0] for r in _texts(spark, ["2015-4", "2015", "2015-4-15"]).select(part(F.col("s"), "-", 1)).collect()]
    assert got == ["4", None, "4"]


def test_to_int_accepts_only_integer_text(spark):
    values = ["12", " 1", "+3", "-4", "2.0", "1e3", "x", "", None, "99999999999999999999"]
    got = [r[0] for r in _texts(spark, values).select(to_int(F.col("s"))).collect()]
    assert got == [12, 1, 3, -4, None, None, None, None, None, None]


def test_to_double_rejects_non_finite_text(spark):
    values = ["1.5", " 2 ", "nan", "inf", "-Infinity", "n/a", "", "1e400", "350000.0"]
    got = [r[0] for r in _texts(spark, values).select(to_double(F.col("s"))).collect()]
    assert got == [1.5, 2.0, None, None, None, None, None, None, 350000.0]


def test_to_day_reads_unpadded_dates_and_rejects_bad_ones(spark):
    values = ["2015-1-5", "2015-01-05", " 2015-01-05", "2015-00-05", "2015-02-30", "n/a", "", "2016-02-29", "2015"]
    got = [r[0] for r in _texts(spark, values).select(to_day(F.col("s"))).collect()]
    assert [d.isoformat() if d else None for d in got] == [
        "2015-01-05", "2015-01-05", None, None, None, None, None, "2016-02-29", None,
    ]


def test_symbol_drops_only_the_final_txt(spark):
    got = [r[0] for r in _texts(spark, ["aa.us.txt", "b c.us.txt", "x.txt.txt"]).select(symbol_of(F.col("s"))).collect()]
    assert got == ["aa.us", "b c.us", "x.txt"]


def _doubles(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("x", DoubleType())]))


def _adversarial(n: int, seed: int = 7) -> list[float]:
    rng = random.Random(seed)
    out = [0.00015, 0.00025, -0.00005, 0.03125, 2.5e-5, 1.00005, -1.00005, 123.45675, 0.5, -0.0]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            out.append(rng.randint(-10**7, 10**7) / 10**5 + rng.choice([0, 5e-5, -5e-5]))
        elif kind < 0.8:
            out.append(rng.uniform(-1e4, 1e4))
        else:
            out.append(struct.unpack("<d", struct.pack("<Q", rng.getrandbits(62)))[0])
    return [v for v in out if abs(v) < 1e300]


def test_quantize_matches_printf_at_four_places(spark):
    values = _adversarial(3000)
    got = [r[0] for r in _doubles(spark, values).select(quantize(F.col("x"), 4)).collect()]
    for v, q in zip(values, got):
        assert q == float("%.4f" % v) + 0.0, v


def test_quantize_matches_python_round_at_two_places(spark):
    values = _adversarial(3000, seed=11)
    got = [r[0] for r in _doubles(spark, values).select(quantize(F.col("x"), 2)).collect()]
    for v, q in zip(values, got):
        assert q == round(v, 2) + 0.0, v


def test_quantize_passes_null_through(spark):
    assert _doubles(spark, [None]).select(quantize(F.col("x"), 4)).collect()[0][0] is None


@pytest.mark.parametrize("big", [False, True])
def test_mean_parts_of_two_batches_equal_the_mean_of_all_rows(spark, big):
    rng = random.Random(3)
    values = [round(rng.uniform(-50, 50), 4) for _ in range(500)] + ([3e15] if big else [])
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "batch int, x double")
    whole = df.agg(exact_mean(F.col("x"), 4).alias("m")).collect()[0][0]
    parts = df.groupBy("batch").agg(*mean_state(F.col("x"), 4, "p"))
    merged = parts.agg(*merged_mean_state("p")).select(mean_of_state("p").alias("m")).collect()[0][0]
    assert merged == pytest.approx(whole, rel=1e-12)
    if not big:
        assert whole == pytest.approx(sum(values) / len(values), rel=1e-12)


def test_quantize_near_the_largest_magnitudes_with_fractions(spark):
    values = [225179981368.59375, -225179981368.59375, 450359962737.03125, 900719925474.0001, 2.0**53 / 1e4,
              1e12 + 0.5, 123456789012.34567]
    got = [r[0] for r in _doubles(spark, values).select(quantize(F.col("x"), 4)).collect()]
    assert got == [float("%.4f" % v) for v in values]
    got2 = [r[0] for r in _doubles(spark, values).select(quantize(F.col("x"), 2)).collect()]
    assert got2 == [round(v, 2) for v in values]


@pytest.mark.parametrize("extra", [[], [4.6e11 + 0.0625], [2e15], [None]])
def test_rounded_mean_equals_the_decimal_mean(spark, extra):
    rng = random.Random(5)
    # Values already rounded to 4 places, as every percentage change is.
    values = [rng.randint(-10**9, 10**9) / 10**4 for _ in range(400)] + [0.0001, -0.0002, 123.4567] + extra
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "k int, x double")
    plain = df.groupBy("k").agg(exact_mean(F.col("x"), 4).alias("m")).orderBy("k").collect()
    fast = df.groupBy("k").agg(exact_mean(F.col("x"), 4, rounded=True).alias("m")).orderBy("k").collect()
    assert [r["m"] for r in fast] == [r["m"] for r in plain]
