"""Plan shape and invariants of the batch jobs.

Every job's physical plan stays in the JVM (no Python evaluation node), has no
Cartesian product or nested-loop join, and reads only the columns it uses with
its filters pushed into the Parquet scan.  The results do not depend on the
number of shuffle partitions, and repeating input rows changes counts only
where repeats are meant to count.
"""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from ripple.operators import incidents as inc
from ripple.operators import markets
from ripple.plans import jobs
from ripple.sources.tables import read_table

from table_helpers import assert_same_rows

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("_plan_check")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM _plan_check").collect()[0][0]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf001, name):
    text = plan_text(spark, getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, f"{name}: {node}"


def test_market_report_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan_text(spark, jobs.incident_market_report(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    incident_scans = [s for s in schemas if "nkill" in s]
    assert incident_scans and all("summary" not in s and "weapon_type" not in s for s in incident_scans)
    bar_scans = [s for s in schemas if "open:" in s]
    assert bar_scans and all("volume" not in s and "high" not in s for s in bar_scans)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("GreaterThanOrEqual(n_fields,102)" in p for p in pushed)


def test_market_report_broadcasts_the_calendar_bounded_sides(spark, sf001):
    text = plan_text(spark, jobs.incident_market_report(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", ["incident_market_report", "state_price_report", "monthly_rating_report",
                                  "site_rating_report", "listing_status_by_state", "incident_streaks"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many, rel=0, abs_tol=0)


def test_report_has_one_row_per_cleaned_incident(spark, sf001):
    assert jobs.incident_market_report(spark, sf001).count() == jobs.clean_us_incidents(spark, sf001).count()


def test_repeating_incidents_does_not_change_daily_returns(spark, sf001):
    incidents = read_table(spark, sf001, "incidents")
    bars = read_table(spark, sf001, "price_bars")
    once = _rows(markets.incident_day_returns(bars, inc.clean_us_incidents(incidents)))
    twice = _rows(markets.incident_day_returns(bars, inc.clean_us_incidents(incidents.unionByName(incidents))))
    assert_same_rows(once, twice, rel=0, abs_tol=0)


def test_month_counts_add_up_to_the_accepted_incidents(spark, sf001):
    totals = dict(_rows(jobs.run_totals(spark, sf001)))
    by_month = jobs.incidents_by_month(spark, sf001).agg(F.sum("terror_attacks")).collect()[0][0]
    assert by_month == totals["accepted_incidents"]
    report_rows = jobs.incident_market_report(spark, sf001).count()
    assert totals["report_rows"] == report_rows


def test_tables_are_read_without_a_shuffle(spark, sf001):
    text = plan_text(spark, inc.clean_us_incidents(read_table(spark, sf001, "incidents")))
    assert "Exchange" not in text
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(n_fields,102\)", text)


def test_bars_meet_the_incident_days_before_their_prices_are_parsed(spark, sf001):
    bars = markets.pct_bars_on_incident_days(
        read_table(spark, sf001, "price_bars"), inc.clean_us_incidents(read_table(spark, sf001, "incidents"))
    )
    tree = plan_text(spark, bars).split("\n\n")[0]
    join = next(line for line in tree.splitlines() if "BroadcastHashJoin LeftSemi" in line)
    above = tree[: tree.index(join)]
    assert "Project" in above and "Exchange" not in above
