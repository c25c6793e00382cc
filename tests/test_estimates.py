"""Queries with no single right answer, checked against what they promise.

The approximate medians must be a value whose rank lies within 1% of the
middle rank, the approximate distinct counts within 5% (exact below 100), and
the event-window returns must equal a brute-force computation.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import pandas as pd
import pytest

from ripple.operators.housing import accepted_listings
from ripple.plans import jobs
from ripple.sources.tables import SCHEMAS, read_table, table_path

from table_helpers import data_root

WS = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)"


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _rank_ok(values: list[float], v: float) -> bool:
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    middle = math.ceil(n / 2)
    nearest = min(max(middle, lo), hi)
    return hi >= lo and abs(nearest - middle) <= 0.01 * n


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_approx_median_price_is_a_middle_ranked_price(spark, folder):
    got = {r["state"]: r for r in jobs.approx_median_price_by_state(spark, folder).collect()}
    accepted = [tuple(r) for r in jobs.state_price_stats(spark, folder).select("state", "listings").collect()]
    prices = defaultdict(list)
    for state, price in accepted_listings(read_table(spark, folder, "listings")).select("state", "price").collect():
        prices[state].append(price)
    assert set(got) == {s for s, _ in accepted}
    for state, n in accepted:
        assert got[state]["listings"] == n == len(prices[state])
        assert _rank_ok(prices[state], got[state]["median_price"]), state


def test_approx_median_change_is_a_middle_ranked_change(spark, folder):
    got = {r["date"]: r for r in jobs.approx_pct_change_median_by_day(spark, folder).collect()}
    changes = defaultdict(list)
    for date, pct in jobs.bars_with_pct_change(spark, folder).selectExpr("trim(date)", "pct_difference").collect():
        changes[date].append(pct)
    assert set(got) == set(changes)
    for date, values in changes.items():
        assert got[date]["bars"] == len(values)
        assert _rank_ok(values, got[date]["median_change"]), date


def test_approx_distinct_cities_is_close_and_exact_when_small(spark, folder):
    exact = dict(
        _con(folder).execute(f"""
            SELECT trim(state, {WS}) s, count(DISTINCT trim(city, {WS}))
            FROM incidents
            WHERE n_fields >= 13 AND trim(country, {WS}) = 'United States'
              AND trim(state, {WS}) <> '' AND trim(city, {WS}) <> ''
            GROUP BY 1""").fetchall()
    )
    got = {r["state"]: r["cities"] for r in jobs.approx_distinct_cities_by_state(spark, folder).collect()}
    assert set(got) == set(exact)
    for state, true in exact.items():
        if true < 100:
            assert got[state] == true, state
        else:
            assert abs(got[state] - true) <= 0.05 * true, state


def _sessions(folder):
    """Per symbol, {session date: close} by a plain walk over the price lines."""
    bars = _con(folder).execute("SELECT file_name, line_no, date, close, n_fields FROM price_bars").df()

    def to_close(s):
        try:
            v = float(s.strip())
        except (AttributeError, ValueError):
            return None
        return v if math.isfinite(v) and v > 0 else None

    def to_session(s):
        try:
            d = pd.to_datetime(s, format="%Y-%m-%d", errors="raise").date() if s and s == s.strip() else None
        except (ValueError, TypeError):
            return None
        return d

    sessions = defaultdict(dict)
    for row in bars.sort_values("line_no").itertuples():
        if row.n_fields < 5:
            continue
        day, close = to_session(row.date), to_close(row.close)
        if day is None or close is None:
            continue
        sessions[row.file_name[: -len(".txt")]][day] = close  # later lines win
    return sessions


def _windows(sessions, horizons=(1, 5, 10)):
    """(stock, session, horizon, base, end session, end close, rounded pct) for every session."""
    for stock, by_day in sessions.items():
        ordered = sorted(by_day)
        for i, day in enumerate(ordered):
            for h in horizons:
                if i + h < len(ordered):
                    end = ordered[i + h]
                    pct = (by_day[end] - by_day[day]) / by_day[day] * 100.0
                    yield stock, day, h, by_day[day], end, by_day[end], float("%.4f" % pct)
                else:
                    yield stock, day, h, by_day[day], None, None, None


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_cumulative_returns_match_a_brute_force_walk(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    days = {r[0] for r in jobs.incident_days(spark, folder).collect()}
    expected = [w for w in _windows(_sessions(folder)) if w[1] in days]
    got = [tuple(r) for r in jobs.cumulative_return_after_incident(spark, folder).collect()]

    def key(r):
        return r[0], r[1], r[2]

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_event_windows_by_attack_type_match_a_brute_force_walk(spark, folder):
    types_by_day = defaultdict(set)
    for day, attack_type in (
        jobs.clean_us_incidents(spark, folder).selectExpr("try_to_date(date, 'yyyy-M-d')", "attack_type").collect()
    ):
        if day is not None:
            types_by_day[day].add(attack_type)
    groups = defaultdict(list)
    for stock, day, h, *_rest, pct in _windows(_sessions(folder)):
        for attack_type in types_by_day.get(day, {None}):
            groups[(attack_type, h)].append(pct)
    got = {(r["attack_type"], r["horizon"]): r for r in jobs.event_window_by_attack_type(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        complete = [v for v in values if v is not None]
        row = got[key]
        assert (row["windows"], row["complete_windows"]) == (len(values), len(complete))
        if complete:
            assert row["mean_cumulative_pct"] == pytest.approx(sum(complete) / len(complete), rel=1e-9, abs=1e-9)
        else:
            assert row["mean_cumulative_pct"] is None
