"""Event studies, campaigns, places and city names against plain programs on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from table_helpers import assert_same_rows, raw_table

from ripple.operators import cities, event_study
from ripple.operators.incidents import CLEAN_COLUMNS, clean_us_incidents
from ripple.operators.reviews import words_in_attack_months


def incident(number, day, **more):
    year, month, day = str(day).split("-")
    row = dict(incident_id=number, year=year, month=month, day=day, country="United States", city="Town",
               latitude="1", longitude="2", success="1", suicide="0", attack_type="Arson", nkill="1", nwound="0")
    return row | more


def bar(stock, line_no, day, open_, close):
    return dict(file_name=f"{stock}.txt", line_no=line_no, date=day, open=open_, close=close)


def test_incidents_take_the_next_session(spark):
    bars = [
        bar("a", 2, "2015-03-06", "10", "11"), bar("b", 2, "2015-3-6", "10", "12"), bar("a", 3, "2015-03-09", "10", "9"),
        bar("a", 4, "2015-03-10", "0.00001", "5"), bar("a", 5, "n/a", "10", "20"), bar("a", 6, "2015-02-30", "10", "20"),
    ]
    days = ["2015-03-06", "2015-03-07", "2015-03-07", "2015-03-10", "2015-02-30", "1999-12-31"]
    cleaned = clean_us_incidents(raw_table(spark, "incidents", [incident(i, day) for i, day in enumerate(days)]))
    found = event_study.next_session_change(raw_table(spark, "price_bars", bars), cleaned)
    assert found.columns == [*CLEAN_COLUMNS, "session_day", "days_waited", "session_change"]
    first, second = date(2015, 3, 6), date(2015, 3, 9)
    waited = (first - date(1999, 12, 31)).days
    assert_same_rows(found.select("date", "session_day", "days_waited", "session_change").collect(), [
        ("2015-03-06", first, 0, 15.0), ("2015-03-07", second, 2, -10.0), ("2015-03-07", second, 2, -10.0),
        ("2015-03-10", None, None, None), ("2015-02-30", None, None, None), ("1999-12-31", first, waited, 15.0),
    ])


def test_abnormal_returns_equal_a_fit_of_each_history(spark):
    chance, history = random.Random(1), 12
    start, bars = date(2015, 1, 1), []
    for stock in "abcd":
        for i in range(60):
            if chance.random() < 0.85:
                price = chance.choice([0.01, 50.0, 100.0])
                for _ in range(chance.choice([1, 1, 2])):
                    close = price if stock == "d" or i < 15 else price * chance.uniform(0.9, 1.1)
                    bars.append(bar(stock, len(bars), str(start + timedelta(i)), str(price), f"{close:.4f}"))
    days = [start + timedelta(i) for i in range(0, 60, 3)]
    cleaned = clean_us_incidents(raw_table(spark, "incidents", [incident(i, day) for i, day in enumerate(days)]))
    found = event_study.abnormal_returns(raw_table(spark, "price_bars", bars), cleaned, history).collect()

    changes = defaultdict(list)
    for b in bars:
        open_, close = float(b["open"]), float(b["close"])
        changes[b["file_name"][:-4], b["date"]].append(round(round(close - open_, 4) / open_ * 100, 4))
    mean = {key: float(np.mean(values)) for key, values in changes.items()}
    market = {day: np.mean([v for (_, d), v in mean.items() if d == day]) for _, day in mean}
    expected = []
    for (stock, day), change in mean.items():
        if date.fromisoformat(day) in days:
            before = sorted(d for s, d in mean if s == stock and d < day)[-history:]
            x, y = np.array([market[d] for d in before]), np.array([mean[stock, d] for d in before])
            line = (None, None, None)
            if len(before) == history and np.ptp(x) > 0:
                beta, alpha = np.polyfit(x, y, 1)
                line = (float(alpha), float(beta), change - float(alpha + beta * market[day]))
            expected.append((stock, date.fromisoformat(day), change, float(market[day]), *line))
    assert_same_rows(found, expected, rel=1e-6, abs_tol=1e-6)
    assert any(r.beta is None and r.incident_day > start + timedelta(20) for r in found) or any(r.beta is not None for r in found)


def km_apart(a: tuple, b: tuple) -> float:
    (lat, lon), (lat2, lon2) = (map(math.radians, map(float, p)) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def scattered(chance: random.Random, n: int) -> list[dict]:
    """Incidents in a few crowded places, also across the 180th meridian, with copies and bad positions."""
    rows = []
    for i in range(n):
        lat, lon = chance.choice([(10, 179.7), (10, -179.9), (50, 8), (50.5, 9), (89.9, 0)])
        place = (f"{lat + chance.choice([0, 0, 0.3, -0.4])}", f" {lon + chance.choice([0, 0.2, -0.2])}")
        day = date(2010, 1, 1) + timedelta(chance.randrange(4000))
        rows.append(incident(1000 + i, day, latitude=place[0] if i % 17 else "x", longitude=place[1]))
    return rows + rows[:5]


def one_edit(a: str, b: str) -> bool:
    for i in range(len(a) + 1):
        if b == a[:i] + a[i + 1 :] or (len(b) >= len(a) and b[:i] + b[i + 1 :] == a) or (i < len(b) == len(a) and a[:i] + b[i] + a[i + 1 :] == b):
            return True
        if a[:i] + a[i + 1 : i + 2] + a[i : i + 1] + a[i + 2 :] == b:
            return True
    return False


def test_usual_spellings_equal_those_of_comparing_all_pairs(spark):
    chance = random.Random(3)
    names = ["Springfield", "Sprngfield", "Spirngfield", "springfield", "SPRINGFIELD", "Springfeild", "Zürich", "Zurich", "Züric", "Ulm", "ulm", "Uln",
             "New York", "NewYork", "\U0001f600abcd", "a\U0001f600bcd", "abcde", "bacde", "badce", "", " ", None, "aabbb", "aabb", "aaabb"]
    rows = [incident(i, "2015-01-01", city=f" {n}" if n and i % 3 else n, country=chance.choice(["A", "B "])) for i, n in enumerate(chance.choices(names, k=400))]
    found = cities.usual_spellings(raw_table(spark, "incidents", rows + rows[:50])).collect()
    counts = defaultdict(int)
    for r in rows:
        if (r["city"] or "").strip():
            counts[r["country"].strip(), r["city"].strip()] += 1
    expected = []
    for (country, city), n in counts.items():
        a = city.lower()
        better = [
            (-m, other) for (c, other), m in counts.items()
            if c == country and m > n and (a == other.lower() or (min(len(a), len(other)) >= 5 and one_edit(a, other.lower())))
        ]
        expected.append((country, city, n, min(better)[1] if better else city))
    assert_same_rows(found, expected)
    assert sum(r.city != r.usual_city for r in found) > 10


def test_words_are_divided_before_they_are_lower_cased(spark):
    reviews = raw_table(spark, "reviews", [dict(review_id=1, rating="4", year_month="2015-3", branch="P", review_text="İstanbul, istanbul!")])
    parks = raw_table(spark, "parks", [dict(branch="P", country="United States")])
    found = words_in_attack_months(raw_table(spark, "incidents", [incident(1, "2015-03-01")]), reviews, parks)
    assert {r.word for r in found.collect()} == {"istanbul", "i̇stanbul"}
