"""Reports written to files: layout, header, order, and replacement of earlier output."""

from __future__ import annotations

import csv
import glob
import os

from ripple.plans import jobs


def _csv_rows(folder):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, encoding="utf-8", newline="") as f:
            rows.append(list(csv.reader(f)))
    return rows


def test_command_line_runs_a_report_into_a_new_folder(spark, sf0001, scratch):
    from ripple.__main__ import main, report_names

    assert "incident_market_report" in report_names() and "state_price_report" in report_names()
    out = os.path.join(scratch, "cli")
    main(["monthly_rating_report", sf0001, out])
    (rows,) = _csv_rows(out)
    assert rows[0] == ["year", "month", "terror_attacks", "avg_reviews"]
    assert len(rows) - 1 == jobs.monthly_rating_report(spark, sf0001).count()


def test_two_commands_lead_from_exports_to_the_market_report(spark, scratch):
    # Made-up exports: one incident with a quoted comma and quote, and one price file.
    from ripple.__main__ import main

    fields = [""] * 135
    for position, value in {0: "201503040001", 1: "2015", 2: "3", 3: "4", 8: "United States", 12: 'The "Hill", Upper',
                            29: "Arson", 98: "2", 101: "1"}.items():
        fields[position] = value
    incidents, prices = os.path.join(scratch, "incidents.csv"), os.path.join(scratch, "prices")
    with open(incidents, "w", encoding="latin-1", newline="") as f:
        csv.writer(f).writerows([[f"h{i}" for i in range(135)], fields])
    os.makedirs(prices)
    with open(os.path.join(prices, "aa.us.txt"), "w", encoding="utf-8") as f:
        f.write("Date,Open,High,Low,Close,Volume,OpenInt\n2015-03-04,10,12,9,11,100,0\n")
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "report")
    main(["import", tables, "--incidents", incidents, "--price-bars", prices])
    main(["incident_market_report", tables, out])
    header, row = [r for part in _csv_rows(out) for r in part]
    found = dict(zip(header, row))
    assert found["date"] == "2015-03-04" and found["city"] == 'The "Hill", Upper'
    assert (found["severity"], found["avg_pct_difference"]) == ("2.5", "10.0")
