"""Streaming, merging and staged jobs give the batch results, across stops and re-runs.

The few hand-written rows (incidents, price lines, listings, reviews) are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from bisect import bisect_left, bisect_right
from datetime import datetime

from pyspark.sql import functions as F

from ripple.plans import jobs, staged, upserts
from ripple.sources import snapshots
from ripple.sources.tables import read_table
from ripple.streaming import reports, returns

from table_helpers import assert_same_rows, raw_table, rows_of

US = "United States"


def _incident(i, y, m, d, **kw):
    row = dict(incident_id=i, year=y, month=m, day=d, country=US, nkill="1", nwound="0", city="Town",
               latitude="1", longitude="2", success="1", suicide="0", attack_type="Armed Assault")
    row.update(kw)
    return row


def _bar(name, line, date, open_, close, t=datetime(2020, 1, 2)):
    return dict(file_name=name, line_no=line, date=date, open=open_, close=close, file_time=t)


def _collect(df):
    return [tuple(r) for r in df.collect()]


def test_returns_stream_equals_batch_across_a_restart(spark, sf0001, scratch):
    landing, ckpt, out = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    bars = read_table(spark, sf0001, "price_bars")
    incidents = read_table(spark, sf0001, "incidents")
    group = F.pmod(F.xxhash64("file_name"), F.lit(3))
    bars.where(group == 0).write.parquet(landing)
    query = returns.start_incident_day_returns(spark, landing, incidents, ckpt, out)
    query.processAllAvailable()
    bars.where(group == 1).write.mode("append").parquet(landing)
    query.processAllAvailable()
    query.stop()
    bars.where(group == 2).write.mode("append").parquet(landing)
    query = returns.start_incident_day_returns(spark, landing, incidents, ckpt, out)
    query.processAllAvailable()
    query.stop()
    expected = _collect(jobs.incident_day_returns(spark, sf0001))
    assert_same_rows(_collect(returns.read_incident_day_returns(spark, out)), expected)


def test_a_late_file_updates_an_old_date_in_place(spark, scratch):
    landing, ckpt, out = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    incidents = raw_table(spark, "incidents", [_incident(1, "2015", "3", "4"), _incident(2, "2019", "1", "2")])
    raw_table(spark, "price_bars", [_bar("a.us.txt", 2, "2015-03-04", "10", "11"),
                                    _bar("a.us.txt", 3, "2019-01-02", "10", "9")]).write.parquet(landing)
    query = returns.start_incident_day_returns(spark, landing, incidents, ckpt, out)
    query.processAllAvailable()
    assert rows_of(returns.read_incident_day_returns(spark, out)) == [("2015-03-04", 10.0), ("2019-01-02", -10.0)]
    late = raw_table(spark, "price_bars", [_bar("b.us.txt", 2, "2015-03-04", "10", "13", datetime(2020, 6, 1))])
    late.write.mode("append").parquet(landing)
    query.processAllAvailable()
    query.stop()
    assert rows_of(returns.read_incident_day_returns(spark, out)) == [("2015-03-04", 20.0), ("2019-01-02", -10.0)]


def test_month_stream_takes_both_sides_in_any_order(spark, scratch):
    inc_dir, rev_dir = f"{scratch}/inc", f"{scratch}/rev"
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    raw_table(spark, "incidents", [_incident(1, "2015", "3", "4")]).write.parquet(inc_dir)
    raw_table(spark, "reviews", [dict(review_id=1, rating="4", year_month="2016-1", branch="P")]).write.parquet(rev_dir)
    query = reports.start_monthly_rating_report(spark, inc_dir, rev_dir, ckpt, out)
    query.processAllAvailable()
    assert rows_of(reports.read_monthly_rating_report(spark, out)) == [(2015, 3, 1, 0.0), (2016, 1, 0, 4.0)]
    late = raw_table(spark, "reviews", [dict(review_id=2, rating="2", year_month="2015-3", branch="P")])
    late.write.mode("append").parquet(rev_dir)
    query.processAllAvailable()
    query.stop()
    assert rows_of(reports.read_monthly_rating_report(spark, out)) == [(2015, 3, 1, 2.0), (2016, 1, 0, 4.0)]


def test_incident_stream_emits_each_row_once_across_a_restart(spark, sf0001, scratch):
    landing, ckpt, out = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    incidents = read_table(spark, sf0001, "incidents")
    bars = read_table(spark, sf0001, "price_bars")
    half = F.col("incident_id") % 2 == 0
    incidents.where(half).write.parquet(landing)
    query = reports.start_incident_market_report(spark, landing, bars, ckpt, out)
    query.processAllAvailable()
    query.stop()
    incidents.where(~half).write.mode("append").parquet(landing)
    query = reports.start_incident_market_report(spark, landing, bars, ckpt, out)
    query.processAllAvailable()
    query.stop()
    expected = _collect(jobs.incident_market_report(spark, sf0001))
    assert_same_rows(_collect(reports.read_incident_market_report(spark, out)), expected)


def test_state_stream_equals_batch(spark, sf0001, scratch):
    landing, ckpt, out = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    listings = read_table(spark, sf0001, "listings")
    incidents = read_table(spark, sf0001, "incidents")
    first = F.pmod(F.xxhash64(*listings.columns), F.lit(2)) == 0
    listings.where(first).write.parquet(landing)
    query = reports.start_state_price_report(spark, landing, incidents, ckpt, out)
    query.processAllAvailable()
    listings.where(~first).write.mode("append").parquet(landing)
    query.processAllAvailable()
    query.stop()
    expected = _collect(jobs.state_price_report(spark, sf0001))
    assert_same_rows(_collect(reports.read_state_price_report(spark, out)), expected)


def test_cleaned_incident_merge_inserts_replaces_and_is_idempotent(spark, scratch):
    store = f"{scratch}/store"
    first = raw_table(spark, "incidents", [_incident(20150304000001, "2015", "3", "4"),
                                           _incident(20150304000001, "2015", "3", "4"),
                                           _incident(20160101000002, "2016", "1", "1", country="France")])
    upserts.merge_cleaned_incidents(spark, first, store)
    assert rows_of(upserts.read_cleaned_incidents(spark, store), "incident_id", "nkill") == [(20150304000001, 1)]
    second = raw_table(spark, "incidents", [_incident(20150304000001, "2015", "3", "4", nkill="7"),
                                            _incident(20170101000003, "2017", "1", "1")])
    for _ in range(2):
        upserts.merge_cleaned_incidents(spark, second, store)
    got = rows_of(upserts.read_cleaned_incidents(spark, store), "incident_id", "nkill", "severity")
    assert got == [(20150304000001, 7, 7.0), (20170101000003, 1, 1.0)]


def test_daily_change_merge_replaces_a_redelivered_file(spark, scratch):
    store = f"{scratch}/store"
    incidents = raw_table(spark, "incidents", [_incident(1, "2015", "3", "4")])
    a_old = raw_table(spark, "price_bars", [_bar("a.us.txt", 2, "2015-03-04", "10", "11")])
    b = raw_table(spark, "price_bars", [_bar("b.us.txt", 2, "2015-03-04", "10", "13")])
    a_new = raw_table(spark, "price_bars", [_bar("a.us.txt", 2, "2015-03-04", "10", "9"),
                                            _bar("a.us.txt", 3, "2015-03-04", "10", "9")])
    upserts.merge_daily_change(spark, a_old, incidents, store)
    upserts.merge_daily_change(spark, b, incidents, store)
    assert rows_of(upserts.read_daily_change(spark, store)) == [("2015-03-04", 20.0)]
    for _ in range(2):
        upserts.merge_daily_change(spark, a_new, incidents, store)
    # a's two new bars (-10 %) replace its old one (+10 %); b (+30 %) stays.
    assert rows_of(upserts.read_daily_change(spark, store)) == [("2015-03-04", round((30 - 10 - 10) / 3, 4))]


def test_state_merge_touches_only_its_states_and_counts_a_batch_once(spark, scratch):
    store = f"{scratch}/store"
    upserts.merge_state_prices(spark, raw_table(spark, "listings", [dict(state="Ohio", price="10.0"),
                                                                    dict(state="Utah", price="1.0")]), store, 0)
    buckets = dict(rows_of(spark.read.parquet(store), "state", "bucket"))
    assert buckets["Utah"] != buckets["Ohio"]
    utah = f"bucket={buckets['Utah']}"
    before = sorted(os.listdir(os.path.join(store, utah)))
    batch = raw_table(spark, "listings", [dict(state="Ohio", price="20.0"), dict(state="Ohio", price="20.0")])
    upserts.merge_state_prices(spark, batch, store, 1)
    upserts.merge_state_prices(spark, batch, store, 1)
    assert sorted(os.listdir(os.path.join(store, utah))) == before
    incidents = raw_table(spark, "incidents", [_incident(1, "2015", "1", "1", state="Ohio")])
    got = rows_of(upserts.read_state_price_report(spark, store, incidents))
    assert got == [("Ohio", round(50 / 3, 2), 1), ("Utah", 1.0, 0)]


def test_state_batches_count_once_in_any_order(spark, scratch):
    store = f"{scratch}/store"
    for number, price in [(0, "10"), (2, "20"), (1, "90"), (2, "20")]:
        upserts.merge_state_prices(spark, raw_table(spark, "listings", [dict(state="Ohio", price=price)]), store, number)
    assert rows_of(upserts.read_state_price_report(spark, store, raw_table(spark, "incidents", []))) == [("Ohio", 40.0, 0)]


def test_a_redelivered_file_can_lose_its_only_year(spark, scratch):
    store = f"{scratch}/store"
    incidents = raw_table(spark, "incidents", [_incident(1, "2014", "3", "4"), _incident(2, "2015", "3", "4")])
    both = [_bar("a.us.txt", 2, "2014-03-04", "10", "11"), _bar("a.us.txt", 3, "2015-03-04", "10", "12")]
    upserts.merge_daily_change(spark, raw_table(spark, "price_bars", both), incidents, store)
    for _ in range(2):
        upserts.merge_daily_change(spark, raw_table(spark, "price_bars", both[1:]), incidents, store)
        assert rows_of(upserts.read_daily_change(spark, store)) == [("2015-03-04", 20.0)]
    upserts.merge_daily_change(spark, raw_table(spark, "price_bars", both), incidents, store)
    assert rows_of(upserts.read_daily_change(spark, store)) == [("2014-03-04", 10.0), ("2015-03-04", 20.0)]


def test_a_delivery_writes_only_the_rows_of_its_own_files(spark, scratch):
    store = f"{scratch}/store"
    incidents = raw_table(spark, "incidents", [_incident(1, "2015", "3", "4")])

    def merge(name, close):
        bars = raw_table(spark, "price_bars", [_bar(name, 2, "2015-03-04", "10", close)])
        upserts.merge_daily_change(spark, bars, incidents, store)
        return {os.path.join(at, f) for at, _, files in os.walk(store) for f in files if f.endswith(".parquet")}

    first = merge("a.us.txt", "11")
    assert first and first < merge("b.us.txt", "13")
    assert rows_of(upserts.read_daily_change(spark, store)) == [("2015-03-04", 20.0)]


def test_a_stream_keeps_its_table_in_few_state_partitions(spark, scratch):
    raw_table(spark, "price_bars", [_bar("a.us.txt", 2, "2015-03-04", "10", "11")]).write.parquet(f"{scratch}/landing")
    incidents = raw_table(spark, "incidents", [_incident(1, "2015", "3", "4")])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = returns.start_incident_day_returns(spark, f"{scratch}/landing", incidents, f"{scratch}/checkpoint", f"{scratch}/out")
        try:
            assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
            query.processAllAvailable()
        finally:
            query.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([name for name in os.listdir(f"{scratch}/checkpoint/state/0") if name.isdigit()]) <= 8
    assert rows_of(returns.read_incident_day_returns(spark, f"{scratch}/out")) == [("2015-03-04", 10.0)]


def test_stages_of_other_tables_are_not_reused(spark, scratch):
    tables, stage_dir = f"{scratch}/tables", f"{scratch}/stages"
    raw_table(spark, "incidents", [_incident(1, "2015", "3", "4")]).write.parquet(f"{tables}/incidents.parquet")
    for close, change in (("11", 10.0), ("12", 20.0)):
        bars = raw_table(spark, "price_bars", [_bar("a.us.txt", 2, "2015-03-04", "10", close)])
        bars.write.mode("overwrite").parquet(f"{tables}/price_bars.parquet")
        report = staged.run_market_report(spark, tables, stage_dir)
        assert rows_of(report, "avg_pct_difference") == [(change,)]


def test_staged_report_resumes_from_the_first_incomplete_stage(spark, sf0001, scratch):
    run_dir = f"{scratch}/stages"
    stage_dir = staged.input_folder(spark, sf0001, run_dir)
    assert staged.run_market_report(spark, sf0001, run_dir, stop_after="merge_price_files") is None
    assert staged.complete_stages(spark, stage_dir) == ["clean_us_incidents", "merge_price_files"]
    # A third stage that stopped while being written: files but no commit marker.
    partial = snapshots.write_snapshot(spark.range(3).selectExpr("'junk' AS date"),
                                       staged.stage_folder(stage_dir, "bars_on_incident_days"), 0)
    os.remove(os.path.join(partial, snapshots.SUCCESS))
    assert staged.complete_stages(spark, stage_dir) == ["clean_us_incidents", "merge_price_files"]
    report = staged.run_market_report(spark, sf0001, run_dir)
    assert staged.complete_stages(spark, stage_dir) == staged.STAGES
    expected = _collect(jobs.incident_market_report(spark, sf0001))
    assert _collect(report) == expected
    again = staged.run_market_report(spark, sf0001, run_dir)
    assert _collect(again) == expected


def test_state_severity_stream_takes_listings_and_incidents_in_any_order(spark, sf0001, scratch):
    list_dir, inc_dir = f"{scratch}/listings", f"{scratch}/incidents"
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    listings = read_table(spark, sf0001, "listings")
    incidents = read_table(spark, sf0001, "incidents")
    half = F.col("incident_id") % 2 == 0
    incidents.where(half).write.parquet(inc_dir)
    listings.limit(0).write.parquet(list_dir)
    query = reports.start_state_price_severity_report(spark, list_dir, inc_dir, ckpt, out)
    query.processAllAvailable()
    assert reports.read_state_price_severity_report(spark, out).count() == 0  # no listings yet
    listings.write.mode("append").parquet(list_dir)
    query.processAllAvailable()
    incidents.where(~half).write.mode("append").parquet(inc_dir)
    query.processAllAvailable()
    query.stop()
    expected = _collect(jobs.state_price_severity_report(spark, sf0001))
    assert_same_rows(_collect(reports.read_state_price_severity_report(spark, out)), expected)


def test_price_quantiles_stay_within_their_rank_whatever_the_batches(spark, scratch):
    chance = random.Random(6)
    rows = [dict(status="sold", state=chance.choice(["Ohio", " Ohio", "Utah"]), price=f"{chance.choice([5, chance.randrange(1, 10**6)])}.0") for _ in range(4000)]
    rows += [dict(status="sold", state="Iowa", price="7.0"), dict(status="sold", state="Iowa", price="n/a")]
    chance.shuffle(rows)
    for number in (2, 0, 1, 0, 2):  # out of order, and two of them again
        upserts.merge_price_quantiles(spark, raw_table(spark, "listings", rows[number::3]), scratch, number)
    found = upserts.read_price_quantiles(spark, scratch).collect()
    assert len(found) == 27
    for r in found:
        prices = sorted(float(x["price"]) for x in rows if x["state"].strip() == r.state and x["price"] != "n/a")
        assert r.listings == len(prices)
        first, last = bisect_left(prices, r.price) + 1, bisect_right(prices, r.price)
        rank, slack = math.ceil(r.part * len(prices) / 10), 0.01 * len(prices)
        assert first <= last and first <= rank + slack and last >= rank - slack
