"""Delivery checks, profiles as of a day and lines of description sections, on rows written by hand."""

from __future__ import annotations

import datetime as dt

from jobmart.operators.deliveries import profiles_asof
from jobmart.plans.deliveries import gate_deliveries
from jobmart.plans.demand import line_demand
from jobmart.sources.layers import read_layer


def test_broken_deliveries_are_held_back_unchanged(spark, scratch):
    sizes = {"d1": (10, 0), "d2": (10, 1), "d3": (4, 0), "d4": (9, 3), "d5": (9, 3)}
    rows = [(day, "  " if i < blank else "x") for day, (n, blank) in sizes.items() for i in range(n)]
    report = gate_deliveries(spark.createDataFrame(rows, "day string, city string"), "day", scratch)
    got = {r.day: (r.rows, r.blanks, r.usual_share, r.jumped, r.broken) for r in report.collect()}
    assert got == {"d1": (10, 0, None, False, False), "d2": (10, 1, 0.0, True, True), "d3": (4, 0, 0.1, False, True),
                   "d4": (9, 3, 0.1, True, True), "d5": (9, 3, 3 / 9, False, False)}
    held = read_layer(spark, f"{scratch}/held").collect()
    passed = read_layer(spark, f"{scratch}/passed").collect()
    assert {r.day for r in passed} == {"d1", "d5"} and sorted(map(tuple, held + passed)) == sorted(rows)


def test_a_posting_keeps_the_profile_of_its_day(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    loads = [(at(1, 2), "A", "o", "10", None), (at(1, 2), "A", "o", "10", None), (at(2, 23), "A", "o", "20", "IT"), (at(2, 23), "B", "o", "1", "x"),
             (at(2, 23), "B", "o", "2", "x"), (at(4, 0), "C", "o", "5", "y"), (at(2, 23), None, "o", "5", "y")]
    loads = spark.createDataFrame(loads, "loaded_at timestamp, company_name string, company_overview string, company_scale string, company_field string")
    asked = [("A", dt.date(2025, 2, 28)), ("A", dt.date(2025, 3, 1)), ("A", dt.date(2025, 3, 2)), ("B", dt.date(2025, 3, 3)), ("C", dt.date(2025, 3, 3)),
             ("C", dt.date(2025, 3, 4)), ("A", None), (None, dt.date(2025, 3, 3))]
    got = profiles_asof(spark.createDataFrame(asked, "company_name string, day date"), loads).collect()
    found = {(r.company_name, r.day): (r.loaded_at and r.loaded_at.day, r.profiles, r.known_scale, r.known_field) for r in got}
    assert [found[a] for a in asked] == [(None, 0, None, None), (1, 1, "10", None), (2, 1, "20", "IT"), (2, 2, None, None), (2, 0, None, None),
                                         (4, 1, "5", "y"), (None, 0, None, None), (2, 0, None, None)]


def test_a_line_counts_once_per_posting(spark):
    rows = [("1", "Quyền lợi", "Laptop\n laptop \n\nThưởng", "ACME", "10 - 20 triệu"), ("1", "quyền  LỢI", "LAPTOP", "ACME", "10 - 20 triệu"),
            ("2", "Quyền lợi", "laptop", "acme ", "20 - 30 triệu"), ("3", None, "laptop", None, "Thỏa thuận"), ("4", "Khác", None, "B", None)]
    got = line_demand(spark.createDataFrame(rows, "job_id string, title string, content string, company_name string, salary string"))
    assert {(r.section, r.line): (r.postings, r.companies, r.median_midpoint) for r in got.collect()} == {
        ("quyền lợi", "laptop"): (2, 1, 20.0), ("quyền lợi", "thưởng"): (1, 1, 15.0), (None, "laptop"): (1, 0, None)}
