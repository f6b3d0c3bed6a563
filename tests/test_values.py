"""Typed values parsed from free text: salaries, dates and integers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobmart.functions.values import first_dmy_date, first_int, parse_any_date, salary_fields


def _salaries(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "salary string")
    rows = df.withColumns(salary_fields("salary")).collect()
    return {r.salary: (r.currency, r.salary_min, r.salary_max, r.negotiable) for r in rows}


def test_salary_forms(spark):
    got = _salaries(spark, [
        "10 - 15 triệu",
        "15.000.000 - 20.000.000 VND",
        "Trên 10 triệu",
        "Tới 25 triệu",
        "1,000 - 2,000 USD",
        "Thoả thuận",
        "Thỏa thuận",
        "12 triệu",
        "",
        None,
    ])
    assert got["10 - 15 triệu"] == ("VND", 10.0, 15.0, False)
    assert got["15.000.000 - 20.000.000 VND"] == ("VND", 15.0, 20.0, False)
    assert got["Trên 10 triệu"] == ("VND", 10.0, None, False)
    assert got["Tới 25 triệu"] == ("VND", None, 25.0, False)
    assert got["1,000 - 2,000 USD"] == ("USD", 1000.0, 2000.0, False)
    assert got["Thoả thuận"] == (None, None, None, True)
    assert got["Thỏa thuận"] == (None, None, None, True)
    assert got["12 triệu"] == ("VND", 12.0, 12.0, False)
    assert got[""] == (None, None, None, False)
    assert got[None][:3] == (None, None, None)


def test_salary_decomposed_text_is_normalized(spark):
    decomposed = "Thỏa thuận"
    got = _salaries(spark, [decomposed])
    assert got[decomposed][3] is True


def test_first_real_date_wins(spark):
    df = spark.createDataFrame(
        [("31/02/2025 hoặc 1/3/2025",), ("Hạn nộp: 2025-01-20",), ("hết hạn",), (None,), ("123/12/20251",)], "t string")
    got = {r.t: r.d for r in df.select("t", parse_any_date("t").alias("d")).collect()}
    assert got["31/02/2025 hoặc 1/3/2025"] == dt.date(2025, 3, 1)
    assert got["Hạn nộp: 2025-01-20"] == dt.date(2025, 1, 20)
    assert got["hết hạn"] is None
    assert got[None] is None
    assert got["123/12/20251"] is None
    only_dmy = df.select(first_dmy_date("t").alias("d")).filter(F.col("d").isNotNull()).count()
    assert only_dmy == 1


def test_first_int(spark):
    df = spark.createDataFrame([("2 năm",), ("Không yêu cầu",), ("99999999999 năm",), (None,)], "t string")
    got = [r.n for r in df.select(first_int("t").alias("n")).collect()]
    assert got == [2, None, None, None]
