"""Reports over a few made-up rows, with results worked out by hand from each report's rules."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from table_helpers import assert_same_rows, raw_table, rows_of

from ripple.plans import jobs

US = "United States"
DELIVERED = datetime(2020, 1, 10)
D = date.fromisoformat


def incident(number, day, country=US, state="Ohio", nkill="1", nwound="0", attack_type="Bombing", **more):
    year, month, day = day.split("-")
    return dict(incident_id=number, year=year, month=month, day=day, country=country, state=state, city=" Town ",
                latitude="1.5", longitude="x", success="1", suicide="0", attack_type=attack_type,
                nkill=nkill, nwound=nwound, **more)


def bar(file_name, line_no, day, open_, close, **more):
    return dict(file_name=file_name, line_no=line_no, date=day, open=open_, high="1", low="1", close=close,
                volume="5", file_time=DELIVERED, **more)


INCIDENTS = [
    incident(1, "2015-3-4"),
    incident(1, "2015-3-4"),                                            # a copy
    incident(2, "2015-3-5", state=" Utah ", nkill="3", attack_type="Arson"),
    incident(3, "2015-3-6", nkill="", nwound="x"),                      # not counted by the cleaning job
    incident(4, "2015-3-7", state="Ohio", nwound="2"),                  # no trading
    incident(5, "2016-0-1", state="", nkill=None, nwound="1"),          # missing casualties
    incident(6, "2016-2-30", state="Utah"),                             # no such day
    incident(7, "2015-3-4", country="France", state="Nord"),
    incident(8, "2015-3-4", n_fields=50),
    incident(9, "x-3-4"),
]
BARS = [
    bar("aa.us.txt", 2, "2015-03-04", "10", "11"),                      # +10
    bar("aa.us.txt", 3, "2015-03-04", "10", "12"),                      # +20, a second bar of the day
    bar("aa.us.txt", 4, "2015-03-05", "10", "9"),                       # -10
    bar("aa.us.txt", 5, "2015-03-09", "10", "13"),                      # +30, no incident
    bar("aa.us.txt", 6, "2015-03-10", "0", "5"),                        # no open
    bar("bb.us.txt", 2, "2015-3-4", "10", "15"),                        # +50, other text of an incident day
    bar("bb.us.txt", 3, "n/a", "10", "bad\r"),
    dict(file_name="bb.us.txt", line_no=4, date="2015-03-04", open="1", high="1", low="1", n_fields=4, file_time=DELIVERED),
    dict(file_name="bb.us.txt", line_no=5, date="", n_fields=1, file_time=DELIVERED),
]
REVIEWS = [
    dict(review_id=1, rating="4", year_month="2015-3", reviewer_location=" Chile", branch="P", review_text=" a "),
    dict(review_id=2, rating=" 5 ", year_month="2015-03-15", branch=" P "),
    dict(review_id=3, rating="1", year_month="2016-7", branch="Q"),
    dict(review_id=4, rating="x", year_month="2015-3", branch="P"),
    dict(review_id=5, rating="2", year_month="missing", branch="P"),
    dict(review_id=6, rating="2", year_month="2009-1", branch="P"),
    dict(review_id=7, rating="2", year_month="2015-3", n_fields=3),
    dict(review_id=8, rating="3", year_month="2015-3", branch="elsewhere"),
]
LISTINGS = [
    dict(state="Ohio", price="100.0", prev_sold_date=" 2015-01-02 "), dict(state=" ", price="1"), dict(price="1"),
    dict(state="Ohio", price="nan"), dict(state="Ohio", price="1", n_fields=5),
]
PARKS = [("P", "Park P", US, "Ohio", "Town", "1990"), ("Q", "Park Q", "France", "Nord", "Ville", "1991")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in [("incidents", INCIDENTS), ("price_bars", BARS), ("reviews", REVIEWS), ("listings", LISTINGS)]:
        raw_table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    schema = "branch string, park_name string, country string, state string, city string, opened string"
    spark.createDataFrame(PARKS, schema).write.parquet(f"{folder}/parks.parquet")
    return folder


EXPECTED = {
    # 2015-03-04 has +10, +20 and, from the line without a close, -100; its other spelling is a date text of its own.
    "incident_day_returns": [("2015-03-04", -23.3333), ("2015-03-05", -10.0), ("2015-3-4", 50.0)],
    "baseline_daily_change": [("2015-03-09", 1, 30.0)],
    "incident_vs_baseline_change": [("incident", 3, (50 - 10 - 23.3333) / 3, 2 / 3), ("other", 1, 30.0, 0.0)],
    "change_by_attack_type": [("Arson", 1, 1, -10.0), ("Bombing", 5, 2, -23.3333)],
    "state_market_change": [("Ohio", 4, 3, 1, -23.3333), ("Utah", 2, 2, 1, -10.0)],
    "run_totals": [("accepted_incidents", 8), ("accepted_reviews", 4), ("lookup_dates", 3), ("report_rows", 6)],
    "symbol_history": [
        ("aa.us.txt", "aa.us", 5, 4, D("2015-03-04"), D("2015-03-10"), DELIVERED),
        ("bb.us.txt", "bb.us", 4, 1, D("2015-03-04"), D("2015-03-04"), DELIVERED),
    ],
    "incident_streaks": [(D("2015-03-04"), D("2015-03-05"), 2, 3), (D("2015-03-07"), D("2015-03-07"), 1, 1)],
    "site_rating_report": [
        ("P", 2015, 3, 5, 4.5), ("P", 2016, 0, 1, 0.0), ("P", 2016, 2, 1, 0.0), ("Q", 2015, 3, 1, 0.0), ("Q", 2016, 7, 0, 1.0),
    ],
    "incident_quality": [("accepted", 4), ("bad_casualties", 2), ("invalid_date", 2), ("not_us", 1), ("short_row", 1)],
    "listing_quality": [("accepted", 1), ("bad_price", 1), ("blank_state", 2), ("short_row", 1)],
    "review_quality": [("accepted", 4), ("bad_month", 1), ("bad_rating", 1), ("out_of_range", 1), ("short_row", 1)],
    # lines, blank, short, bad dates, bad prices, zero opens, repeated
    "price_bar_quality": [("aa.us.txt", 5, 0, 0, 0, 0, 1, 0), ("bb.us.txt", 4, 1, 1, 1, 1, 0, 1)],
    "duplicate_price_bars": [("aa.us", "2015-03-04", 2, 2)],
    "duplicate_incidents": [(1, 2, True)],
    # All five dates have a total severity of 1 to 3; two of them had trading.
    "market_move_by_casualty_band": [("up to 5", 1, 5, 6, 2, (-10 - 23.3333) / 2)],
    "state_incident_price_trend": [("Ohio", 2015, 1, 100.0, 5)],
    # One reviewed month each, so nothing to correlate.
    "lagged_rating_response": [(site, lag, 1, None) for site in "PQ" for lag in range(4)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, tables, name):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, tables)), EXPECTED[name])


def test_market_years(spark, tables):
    found = rows_of(jobs.yearly_market_incident_summary(spark, tables).where("year is not null"))
    assert_same_rows(found, [(2015, 4, 3, 3, (50 - 10 - 23.3333) / 3), (2016, 1, 0, 0, None)])


def test_last_lookup_line_of_a_date_wins(spark, tables):
    found = rows_of(jobs.attach_external_daily_change(spark, tables), "date", "pct_difference")
    assert found == [
        ("2015-03-04", -100.0), ("2015-03-04", -100.0), ("2015-03-05", -10.0), ("2015-03-07", None),
        ("2016-02-30", None), ("x-03-04", None),
    ]


def test_three_most_severe_of_each_year(spark, tables):
    found = rows_of(jobs.top_severe_incidents_per_year(spark, tables), "year", "rank", "date", "severity")
    assert found == [
        ("2015", 1, "2015-03-05", 3.0), ("2015", 2, "2015-03-07", 2.0), ("2015", 3, "2015-03-04", 1.0),
        ("2016", 1, "2016-02-30", 1.0), ("x-03", 1, "x-03-04", 1.0),
    ]


def test_landed_incidents(spark, tables):
    found = rows_of(jobs.land_incidents(spark, tables), "incident_id", "city", "longitude", "nkill", "nwound", "reject_reason")
    assert found[3:] == [
        (3, "Town", None, None, None, "bad_casualties"), (4, "Town", None, 1, 2, None), (5, "Town", None, None, 1, None),
        (6, "Town", None, 1, 0, None), (7, "Town", None, 1, 0, None), (8, "Town", None, 1, 0, "short_row"),
        (9, "Town", None, 1, 0, "bad_year"),
    ]


def test_landed_price_bars(spark, tables):
    found = rows_of(jobs.land_price_bars(spark, tables).where("stock = 'bb.us'"), "line_no", "session", "open", "close", "reject_reason")
    assert found == [
        (2, D("2015-03-04"), 10.0, 15.0, None), (3, None, 10.0, None, "bad_date"),
        (4, D("2015-03-04"), 1.0, None, "short_row"), (5, None, None, None, "blank_line"),
    ]


def test_landed_reviews(spark, tables):
    columns = ["review_id", "rating", "visit_year", "visit_month", "reviewer_location", "review_text", "branch", "reject_reason"]
    found = rows_of(jobs.land_reviews(spark, tables), *columns)
    assert found == [
        (1, 4, 2015, 3, "Chile", " a ", "P", None), (2, 5, 2015, 3, None, None, "P", None),
        (3, 1, 2016, 7, None, None, "Q", None), (4, None, 2015, 3, None, None, "P", "bad_rating"),
        (5, 2, None, None, None, None, "P", "bad_month"), (6, 2, 2009, 1, None, None, "P", None),
        (7, 2, 2015, 3, None, None, None, "short_row"), (8, 3, 2015, 3, None, None, "elsewhere", None),
    ]


def test_a_class_without_days_has_a_row(spark, tmp_path):
    raw_table(spark, "incidents", [incident(1, "2015-3-4")]).write.parquet(f"{tmp_path}/incidents.parquet")
    raw_table(spark, "price_bars", [bar("a.us.txt", 2, "2015-03-04", "10", "9")]).write.parquet(f"{tmp_path}/price_bars.parquet")
    assert rows_of(jobs.incident_vs_baseline_change(spark, str(tmp_path))) == [("incident", 1, -10.0, 1.0), ("other", 0, None, None)]


def test_strict_merge_checks_lines_even_if_only_counted(spark, tables):
    with pytest.raises(Exception, match="unparseable open or close in bb.us.txt line 3"):
        jobs.merge_price_files_strict(spark, tables).count()


def test_unrounded_means_keep_every_digit(spark, tmp_path):
    prices = ["0.12345678901", "0.1", "1e14", "2e14"]
    rows = [dict(state="Ohio", price=p) for p in prices[:2]] + [dict(state="Utah", price=p) for p in prices[1:]]
    raw_table(spark, "listings", rows).write.parquet(f"{tmp_path}/listings.parquet")
    found = {r.state: r.avg_price for r in jobs.state_price_stats(spark, str(tmp_path)).collect()}
    assert found == {"Ohio": pytest.approx(0.111728394505, rel=1e-12), "Utah": pytest.approx((3e14 + 0.1) / 3, rel=1e-15)}


def test_significance_of_incident_days(spark, tables):
    found = rows_of(jobs.incident_day_significance(spark, tables))
    # One other day only, so no test is possible.
    assert_same_rows(found, [
        ("All", 3, (50 - 10 - 23.3333) / 3, 1, 30.0, None, None, None), ("Arson", 1, -10.0, 1, 30.0, None, None, None),
        ("Bombing", 2, (50 - 23.3333) / 2, 1, 30.0, None, None, None),
    ])
