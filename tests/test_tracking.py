"""Postings followed by their number, against rows written by hand and the batch funnel."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobmart.operators import tracking
from jobmart.plans import crawl
from jobmart.operators.crawl import read_links
from jobmart.streaming.funnel import CrawlFunnel


def _day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def test_survival_counts_open_postings_until_their_last_day(spark):
    seen = {"a-j1.html": [0, 4], "b-j2.html?x=1": [0], "new-name-j2.html": [2], "c-j3.html": [0, 4], "d-j4.html": [60, 70], "/old-j9.html/e-j5.html": [1, 1], "none.html": [0, 9]}
    links = spark.createDataFrame([(url, _day(n)) for url, days in seen.items() for n in days], "href string, fetched_at timestamp")
    got = {r.days: (r.at_risk, r.ended, r.share_listed) for r in tracking.listing_survival(links.union(links), F.lit(_day(70).date())).collect()}
    assert got == {0: (5, 1, pytest.approx(4 / 5)), 2: (4, 1, pytest.approx(4 / 5 * 3 / 4)), 4: (3, 2, pytest.approx(4 / 5 * 3 / 4 / 3))}


def _add(table, folder: str, name: str, order: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def test_funnel_equals_the_batch_report_after_every_delivery(spark, small, scratch):
    inputs = {name: pq.read_table(os.path.join(small, f"{name}.parquet")) for name in ("fetch_log", "page_archive", "link_lines")}
    # Later answers first: the retry rule must judge their URLs anew when the earlier ones arrive.
    inputs["fetch_log"] = inputs["fetch_log"].sort_by([("attempt", "descending"), ("fetch_id", "ascending")])
    seen = os.path.join(scratch, "seen")
    os.makedirs(seen)
    pq.write_table(inputs["link_lines"], os.path.join(seen, "link_lines.parquet"))
    for step, (answers, lines) in enumerate([(0.2, 0.5), (0.6, 0.5), (1, 1)]):
        funnel = CrawlFunnel(spark, f"{scratch}/funnel")
        funnel.set_links(read_links(spark.read.parquet(f"{seen}/link_lines.parquet")))
        for name, part in (("fetch_log", answers), ("page_archive", lines)):
            rows = inputs[name]
            done = pq.read_table(f"{seen}/{name}.parquet").num_rows if step else 0
            upto = int(rows.num_rows * part)
            _add(rows.slice(done, upto - done), f"{scratch}/{name}", f"part-{step}", step)
            pq.write_table(rows.slice(0, upto), f"{seen}/{name}.parquet")
        funnel.follow_answers(f"{scratch}/fetch_log", f"{scratch}/answers")
        funnel.follow_archive(f"{scratch}/page_archive", f"{scratch}/archive")
        assert sorted(funnel.read().collect()) == sorted(crawl.crawl_funnel(spark, seen).collect())
