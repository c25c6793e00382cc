"""Rating periods and prices of like houses against plain programs on rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from table_helpers import raw_table

from ripple.operators import housing, rating_periods


def divisions(n, shortest, start=0):
    if n - start >= shortest:
        yield [start, n]
    for end in range(start + shortest, n - shortest + 1):
        for rest in divisions(n, shortest, end):
            yield [start, *rest]


@pytest.mark.parametrize("seed", range(12))
def test_periods_are_the_cheapest_of_all_divisions(seed):
    chance = random.Random(seed)
    levels = [chance.choice([3.0, 4.0, 4.2]) for _ in range(4)]
    y = np.array([levels[i // 7] + chance.gauss(0, 0.2) for i in range(chance.randrange(10, 28))])
    n = len(y)
    noise = np.square(np.diff(y)).sum() / (2 * (n - 1))

    def cost(found):
        return sum(np.square(y[a:b] - y[a:b].mean()).sum() + 2 * noise * math.log(n) for a, b in zip(found, found[1:]))

    best = min(divisions(n, 6), key=cost) if n >= 12 else [0, n]
    assert rating_periods.divide(y) == best


def test_level_and_short_histories_are_one_period(spark):
    assert rating_periods.divide(np.full(40, 3.1)) == [0, 40]
    months = [("a", 2010 + i // 12, i % 12 + 1, 2.0 if i < 10 else 4.0) for i in range(20)]
    ratings = spark.createDataFrame([*months, ("a", 2012, 13, 1.0), ("b", 2011, 5, 5.0)], "site string, year long, month long, avg_reviews double")
    attacks = spark.createDataFrame([("a", 2010, 1, 20), ("a", 2015, 1, 9)], "site string, year long, month long, terror_attacks long")
    found = sorted(rating_periods.rating_change_points(ratings, attacks).collect())
    assert [(r.site, str(r.first_month), str(r.last_month), *r[3:]) for r in found] == [
        ("a", "2010-01-01", "2010-10-01", 10, 2.0, 2.0, None),
        ("a", "2010-11-01", "2011-08-01", 10, 4.0, 0.0, 2.0),
        ("b", "2011-05-01", "2011-05-01", 1, 5.0, 0.0, None),
    ]


def listing(chance, state, **more):
    row = dict(state=state, status="sold", price=str(chance.randrange(50_000, 900_000)), house_size=str(chance.randrange(500, 4000)),
               acre_lot=f"{chance.uniform(0.1, 3):.2f}", bed=str(chance.randrange(1, 6)), bath=str(chance.randrange(1, 4)))
    return row | more


def test_adjusted_prices_equal_a_fit_with_a_column_for_each_state(spark):
    chance = random.Random(6)
    good = [listing(chance, state) for state in "AABBBCD" for _ in range(9)] + [listing(chance, "E")]
    odd = [listing(chance, "A", bed=""), listing(chance, "B", price="0"), listing(chance, "F", acre_lot="-1"), listing(chance, "", bed="2")]
    found = housing.adjusted_state_prices(raw_table(spark, "listings", good + odd), raw_table(spark, "incidents", [])).collect()
    names = sorted({row["state"] for row in good})
    value = lambda row: [math.log(float(row["house_size"])), math.log(float(row["acre_lot"])), float(row["bed"]), float(row["bath"])]
    terms = np.array([value(row) for row in good])
    states = np.array([[row["state"] == name for name in names] for row in good], dtype=float)
    fit = np.linalg.lstsq(np.hstack([states, terms]), np.log([float(row["price"]) for row in good]), rcond=None)[0]
    expected = np.exp(fit[: len(names)] + terms.mean(axis=0) @ fit[len(names):])
    assert sorted(r.state for r in found) == names
    for r in found:
        assert r.adjusted_price == pytest.approx(expected[names.index(r.state)], rel=1e-9)
        assert r.listings == sum(row["state"] == r.state for row in good) and r.num_attacks == 0


def test_adjusted_prices_are_null_without_a_unique_fit(spark):
    chance = random.Random(7)
    same = [listing(chance, state, bath="2") for state in "AB" for _ in range(9)]
    incidents = raw_table(spark, "incidents", [])
    found = housing.adjusted_state_prices(raw_table(spark, "listings", same), incidents).collect()
    assert [r.adjusted_price for r in found] == [None, None]
    assert housing.adjusted_state_prices(raw_table(spark, "listings", []), incidents).count() == 0
