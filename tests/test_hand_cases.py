"""Hand-worked cases over a few made-up raw rows: reject paths, defaults and join misses.

Every incident, price line, listing and review here is invented for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ripple.operators import housing, incidents as inc, markets, reviews as rev

from table_helpers import raw_table, rows_of

US = "United States"
T0 = datetime(2020, 1, 10)


def incident(i, y, m, d, country=US, nkill="1", nwound="2", **kw):
    return dict(incident_id=i, year=y, month=m, day=d, country=country, nkill=nkill, nwound=nwound,
                city="Town", latitude="1.5", longitude="-2.5", success="1", suicide="0",
                attack_type="Bombing", **kw)


def bar(file_name, line_no, date, open_, close, **kw):
    return dict(file_name=file_name, line_no=line_no, date=date, open=open_, close=close, file_time=T0, **kw)


def test_cleaning_rules(spark):
    df = raw_table(spark, "incidents", [
        incident(1, "2015", "3", "4", country="  United States "),   # padded country: kept
        incident(2, "2015", "3", "4", country="united states"),      # case differs: dropped
        incident(3, "2015", "0", "0", nkill="", nwound=""),          # unknown month/day kept; blanks are 0
        incident(4, "2015", "3", "4", nkill="2.0"),                  # decimal count: dropped
        incident(5, "2015", "3", "4", nkill=" 1", nwound=" 3 "),     # padded integers: kept
        incident(6, "2015", "3", "4", n_fields=101),                 # short line: dropped
        incident(7, "2015", "3", "4", nkill=None),                   # missing field: dropped
        incident(8, "2015", "3", "4", nwound="unknown"),             # text count: dropped
    ])
    got = rows_of(inc.clean_us_incidents(df, extra=("incident_id",)), "incident_id", "date", "country",
                  "nkill", "nwound", "severity")
    assert got == [
        (1, "2015-03-04", US, 1, 2, 2.0),
        (3, "2015-00-00", US, 0, 0, 0.0),
        (5, "2015-03-04", US, 1, 3, 2.5),
    ]


def test_severity_sort_breaks_ties_on_the_line(spark):
    df = raw_table(spark, "incidents", [
        incident(1, "2015", "3", "5", nkill="1", nwound="0"),
        incident(2, "2014", "3", "4", nkill="0", nwound="2"),
        incident(3, "2016", "1", "1", nkill="9", nwound="0"),
    ])
    got = [(r["date"], r["severity"]) for r in inc.sort_by_severity(inc.clean_us_incidents(df)).collect()]
    assert got == [("2016-01-01", 9.0), ("2014-03-04", 1.0), ("2015-03-05", 1.0)]


def test_market_chain_semi_join_then_left_join(spark):
    incidents = raw_table(spark, "incidents", [
        incident(1, "2015", "3", "4"),
        incident(2, "2015", "3", "4"),        # two incidents on one day must not repeat a bar
        incident(3, "2015", "3", "7"),        # a Saturday: no trading, NULL change
        incident(4, "2015", "0", "4"),        # invalid date: never matches
    ])
    bars = raw_table(spark, "price_bars", [
        bar("aa.us.txt", 2, "2015-03-04", "10", "11"),       # +10 %
        bar("aa.us.txt", 3, "2015-03-04", "10", "11"),       # repeated bar counts again
        bar("bb.us.txt", 2, "2015-3-4", "20", "19"),         # unpadded date: matches the day, own text group
        bar("bb.us.txt", 3, "2015-03-04", "0.00004", "1"),   # open rounds to 0: dropped
        bar("cc.us.txt", 2, "2015-03-04", "n/a", "5"),       # bad open reads as 0: dropped
        bar("cc.us.txt", 3, "2015-03-05", "10", "12"),       # not an incident day
        bar("cc.us.txt", 4, None, None, None, n_fields=1),   # blank last line
    ])
    cleaned = inc.clean_us_incidents(incidents)
    daily = markets.incident_day_returns(bars, cleaned)
    assert rows_of(daily) == [("2015-03-04", 10.0), ("2015-3-4", -5.0)]
    report = markets.attach_daily_change(cleaned, daily)
    assert rows_of(report, "date", "avg_pct_difference") == [
        ("2015-00-04", None), ("2015-03-04", 10.0), ("2015-03-04", 10.0), ("2015-03-07", None),
    ]


def test_merge_rounds_after_subtracting(spark):
    bars = raw_table(spark, "price_bars", [bar("x.us.txt", 2, "2015-03-04", "1.00004", "1.00016")])
    got = markets.merge_price_bars(bars, "zero").collect()[0]
    assert (got["open"], got["close"], got["difference"]) == (1.0, 1.0002, 0.0001)


def test_state_report_left_join_and_defaults(spark):
    listings = raw_table(spark, "listings", [
        dict(state="Texas", price="100.0", status="sold"),
        dict(state=" Texas ", price="200.0", status="sold"),
        dict(state="Ohio", price="n/a", status="sold"),      # bad price: dropped
        dict(state="", price="5.0", status="sold"),          # blank state: dropped
        dict(state="Maine", price="1.005", status="sold"),   # rounds half to the exact binary value
        dict(state="Texas", price="1.0", n_fields=5),        # short line: dropped
    ])
    incidents = raw_table(spark, "incidents", [
        incident(1, "2015", "1", "1", state="Texas"),
        incident(2, "2015", "1", "1", state=" Texas", nkill="x"),   # counted: the state report uses raw rows
        incident(3, "2015", "1", "1", state="Alaska"),              # no listings: absent
    ])
    got = rows_of(housing.state_price_report(listings, incidents))
    assert got == [("Maine", 1.0, 0), ("Texas", 150.0, 2)]


def test_month_reports_full_and_left(spark):
    incidents = raw_table(spark, "incidents", [
        incident(1, "2015", "3", "1", country="France"),   # any country counts
        incident(2, "2015", "0", "1"),                     # month 0 is a month
        incident(3, "2009", "3", "1"),                     # out of range
        incident(4, "2015", "3", "1", n_fields=50),        # short line: only the distributed report counts it
    ])
    reviews = raw_table(spark, "reviews", [
        dict(review_id=1, rating="4", year_month="2015-3", branch="P"),
        dict(review_id=2, rating="5", year_month="2015-03-15", branch="P"),
        dict(review_id=3, rating="x", year_month="2015-3", branch="P"),
        dict(review_id=4, rating="2", year_month="2016-7", branch="P"),
        dict(review_id=5, rating="2", year_month="missing", branch="P"),
    ])
    full = rows_of(rev.monthly_rating_report(incidents, reviews))
    assert full == [(2015, 0, 1, 0.0), (2015, 3, 1, 4.5), (2016, 7, 0, 2.0)]
    left = rows_of(rev.reviewed_month_report(incidents, reviews))
    assert left == [(2015, 3, 4.5, 2), (2016, 7, 2.0, 0)]
