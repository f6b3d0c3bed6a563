"""The daily reload over several days in one place, restarts, and failed deliveries."""

from __future__ import annotations

import pytest

from jobmart.operators import crawl
from jobmart.plans.inputs import table
from jobmart.schemas import FEED_HEADERS
from jobmart.sources.layers import read_layer, write_layer

HEADERS = {column: header for header, column in FEED_HEADERS.items()}


class Stop(Exception):
    """Stops a run after a step."""


def test_a_replaced_layer_is_there_at_any_time(spark, scratch):
    path = f"{scratch}/layer"
    write_layer(spark.range(3), path)
    before = read_layer(spark, path)
    write_layer(before.filter("id > 0"), path)  # may read what it replaces
    assert (before.count(), read_layer(spark, path).count()) == (3, 2)
    write_layer(read_layer(spark, path).filter("id > 1"), path, files=1)
    assert read_layer(spark, path).count() == 1


def test_days_and_weeks_are_utc_in_any_session_time_zone(spark):
    rows = spark.sql("SELECT timestamp_micros(1735590600000000) AS fetched_at, 200 AS status, 'u' AS url")  # Monday 2024-12-30 20:30 UTC
    got = []
    try:
        for zone in ("UTC", "Asia/Ho_Chi_Minh"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            day = crawl.status_daily(rows).first()["day"]
            got.append((str(day), str(rows.select(crawl.week_of("fetched_at")).first()[0])))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("2024-12-30", "2024-12-30")] * 2
