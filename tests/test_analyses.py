"""Analyses that join tables in place or time, compared with plain programs over small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from table_helpers import assert_same_rows, raw_table, rows_of

from ripple.operators import housing, markets, reviews, stats
from ripple.operators.incidents import clean_us_incidents

US = "United States"


def incident(number, day, **more):
    parts = dict(zip(("year", "month", "day"), str(day).split("-")))
    return dict(dict(incident_id=number, country=US, nkill="1", nwound="0", attack_type="Arson", **parts), **more)


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(half)))


def test_house_prices_around_incidents(spark):
    chance = random.Random(12)
    day = lambda: date(2015, 1, 1) + timedelta(days=chance.randrange(900))
    sales = [(chance.choice(["Ohio", "Utah"]), day(), chance.choice([10.5, 20.25, 3e14])) for _ in range(300)]
    struck = [(chance.choice(["Ohio", "Utah", "Iowa"]), day()) for _ in range(40)]
    listings = [dict(state=f" {s}", status="sold ", price=str(p), prev_sold_date=str(d)) for s, d, p in sales]
    listings += [dict(state="Ohio", status="for_sale", price="9", prev_sold_date="2015-06-01"), dict(state="Ohio", status="sold", price="9")]
    incidents = [incident(i, d, state=s) for i, (s, d) in enumerate(struck + struck[:3])] + [incident(99, "2015-0-1", state="Ohio")]
    expected = []
    for state, day in set(struck):
        sides = []
        for sign in (1, -1):
            prices = [p for s, d, p in sales if s == state and 1 <= sign * (day - d).days <= 365]
            sides += [len(prices), math.fsum(prices) / len(prices) if prices else None]
        change = (sides[3] - sides[1]) / sides[1] * 100 if sides[0] and sides[2] else None
        expected.append((state, day, (struck + struck[:3]).count((state, day)), *sides, change))
    found = housing.prices_around_incidents(raw_table(spark, "listings", listings), raw_table(spark, "incidents", incidents))
    assert_same_rows(rows_of(found), expected)


PARKS = [("P", "Park P", US, "Ohio", "Town", "1990"), ("Q", "Park Q", "France", "Nord", "Ville", "1991")]


@pytest.fixture(scope="module")
def visits(spark):
    chance = random.Random(13)
    months = [(2015, m) for m in range(1, 7)]
    incidents = [
        incident(i, f"2015-{chance.choice([1, 1, 1, 2, 3, 5])}-3", country=chance.choice([US, "France"]), state=chance.choice(["Ohio", " Nord ", "", None]))
        for i in range(80)
    ]
    texts = ["Safe, SAFE and Très-sûr!", None, "we saw police; it was safe", "don't 123 go", ""]
    made = [
        dict(review_id=i, rating=str(chance.randrange(1, 6)), year_month="{}-{}".format(*chance.choice(months)),
             branch=chance.choice(["P", " Q", "R"]), review_text=chance.choice(texts))
        for i in range(60)
    ]
    parks = spark.createDataFrame(PARKS, "branch string, park_name string, country string, state string, city string, opened string")
    return raw_table(spark, "incidents", incidents), raw_table(spark, "reviews", made + made[:9]), parks, incidents, made


def test_incidents_in_the_parks_own_state(spark, visits):
    incident_table, review_table, parks, incidents, _ = visits
    by_country = {r[:3]: r for r in rows_of(reviews.site_rating_report(incident_table, review_table, parks))}
    counts = defaultdict(int)
    for row in incidents:
        for park in PARKS:
            if row["country"] == park[2] and (row["state"] or "").strip() == park[3]:
                counts[park[0], 2015, int(row["month"])] += 1
    found = rows_of(reviews.region_rating_report(incident_table, review_table, parks))
    assert {(r[0], *r[2:4]): r[4] for r in found if r[4]} == dict(counts)
    assert all(r[1] == {"P": "Ohio", "Q": "Nord"}[r[0]] and r[5] == by_country[(r[0], *r[2:4])][4] for r in found)


def test_words_in_attack_months(spark, visits):
    incident_table, review_table, parks, _, made = visits
    months = defaultdict(dict)
    for site, year, month, attacks, _ in rows_of(reviews.site_rating_report(incident_table, review_table, parks)):
        months[site][month] = attacks
    seen, totals = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for review in made:
        site, month = review["branch"].strip(), int(review["year_month"].split("-")[1])
        if site == "R":
            continue
        low = months[site][month] <= sum(months[site].values()) / len(months[site])
        totals[site][low] += 1
        for word in set(re.findall(r"[^\W\d_]+", (review["review_text"] or "").lower())):
            seen[site, word][low] += 1
    expected = []
    for (site, word), n in seen.items():
        shares = [a / b if b else None for a, b in zip(n, totals[site])]
        expected.append((site, word, *n, *shares, None if None in shares else shares[0] - shares[1]))
    assert_same_rows(rows_of(reviews.words_in_attack_months(incident_table, review_table, parks)), expected)


def test_change_by_sector_weighs_days_equally(spark):
    bar = lambda name, line, day, close: dict(file_name=f"{name}.txt", line_no=line, date=day, open="10", close=close, file_time=datetime(2020, 1, 1))
    bars = raw_table(spark, "price_bars", [
        bar("a.us", 2, "2015-03-04", "11"), bar("a.us", 3, "2015-03-04", "13"), bar("b.us", 2, "2015-03-04", "10"),
        bar("a.us", 4, "2015-03-05", "12"), bar("a.us", 5, "2015-03-09", "9"), bar("c.us", 2, "2015-03-09", "8"),
        bar("c.us", 3, "n/a", "8"),
    ])
    cleaned = clean_us_incidents(raw_table(spark, "incidents", [incident(1, "2015-3-4"), incident(2, "2015-3-5")]))
    symbols = spark.createDataFrame([("a.us", "A", " Energy ", "X"), ("b.us", "B", "Energy", "X"), ("c.us", "C", " ", "X")],
                                    "symbol string, company string, sector string, exchange string")
    assert_same_rows(rows_of(markets.change_by_sector(bars, cleaned, symbols)), [
        ("Energy", 2, 2, (40 / 3 + 20) / 2, 1, -10.0, (40 / 3 + 20) / 2 + 10),
        ("Unclassified", 1, 0, None, 1, -20.0, None),
    ])


def test_p_values_of_students_distribution(spark):
    # Closed forms: one degree of freedom is the Cauchy distribution, two and four have algebraic tails.
    cases = [(t, n) for t in (0.0, 0.3, -1.0, 2.5, 12.0) for n in (1.0, 2.0, 4.0)]

    def plain(t, n):
        t = abs(t)
        if n == 1:
            return 1 - 2 / math.pi * math.atan(t)
        u = t / math.sqrt(n + t * t)
        return 1 - u if n == 2 else 1 - u * (1 + (1 - u * u) / 2)

    table = spark.createDataFrame([*cases, (1.959964, 1e7), (3.0, 2500.5)], "t double, n double")
    found = {(r.t, r.n): r.p for r in table.select("t", "n", stats.student_p_value(F.col("t"), F.col("n")).alias("p")).collect()}
    assert all(found[case] == pytest.approx(plain(*case), rel=1e-9, abs=1e-12) for case in cases)
    assert found[1.959964, 1e7] == pytest.approx(0.05, rel=1e-5)
    assert found[3.0, 2500.5] == pytest.approx(0.002726, rel=1e-3)
    groups = spark.createDataFrame([(1, 1.0, None, 5, 1.0, 1.0), (4, 1.0, 0.0, 5, 2.0, 0.0), (4, 3.0, 1.0, 4, 3.0, 1.0)],
                                   "n1 long, m1 double, v1 double, n2 long, m2 double, v2 double")
    assert [r[-3:] for r in map(tuple, stats.welch_test(groups).collect())] == [(None,) * 3, (None,) * 3, (0.0, 6.0, 1.0)]


def test_correlations_and_lines(spark):
    rows = [("up", 1.0, 3.0), ("up", 2.0, 5.0), ("up", 4.0, 9.0), ("mixed", 0.0, 0.0), ("mixed", 1.0, 2.0), ("mixed", 2.0, 1.0),
            ("flat", 1.0, 1.0), ("flat", 2.0, 1.0), ("steep", 1.0, 1.0), ("steep", 1.0, 2.0), ("one", 1.0, 1.0)]
    table = spark.createDataFrame(rows, "k string, x double, y double")
    assert_same_rows(rows_of(stats.correlation(table, "x", "y", "n", by=("k",))), [
        ("flat", 2, None), ("mixed", 3, 0.5), ("one", 1, None), ("steep", 2, None), ("up", 3, 1.0),
    ])
    lines = {r.k: (r.intercept, r.slope, r.r2) for r in stats.least_squares(table, "y", "x", "n", by=("k",)).collect()}
    assert lines["up"] == pytest.approx((1.0, 2.0, 1.0)) and lines["mixed"] == pytest.approx((0.5, 0.5, 0.25))
    assert lines["flat"][:2] == pytest.approx((1.0, 0.0)) and lines["steep"] == lines["one"] == (None, None, None)
