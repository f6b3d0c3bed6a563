"""Streams over tables that grow by files: several micro-batches, restarts and late rows.

Each case cuts a table into Parquet files by its order column, with
increasing modification times so the file source takes them in order, runs
the stream over the first part, adds the rest and runs it again from the same
checkpoint.  The final result must equal the batch job or a brute force.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from jobmart.operators.stats import max_before
from jobmart.plans import crawl
from jobmart.streaming import archive as SA
from jobmart.streaming.links import link_dedupe


def _deliver(table, order_col: str, folder: str, parts: int, start: int, stop: int) -> None:
    """Write parts ``start``..``stop``-1 of ``table`` (cut by ``order_col``) as files with rising mtimes."""
    rows = table.sort_by(order_col)
    size = -(-rows.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(rows.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_extract_and_latest_survive_restart(spark, small, scratch):
    archive = pq.read_table(os.path.join(small, "page_archive.parquet"))
    src = os.path.join(scratch, "archive")
    _deliver(archive, "line_no", src, 4, 0, 2)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    table_root, table_ck = os.path.join(scratch, "latest"), os.path.join(scratch, "latest_ck")
    SA.extract_archive(spark, src, out, ck, files_per_trigger=1)
    SA.latest_posting(spark, src, table_root, table_ck, files_per_trigger=1)
    _deliver(archive, "line_no", src, 4, 2, 4)
    SA.extract_archive(spark, src, out, ck, files_per_trigger=1)
    table = SA.latest_posting(spark, src, table_root, table_ck, files_per_trigger=1)

    postings, rejects = SA.extracted(spark, out)
    expected, expected_rejects = crawl.archive_postings(spark, small)
    cols = ["line_no", "url", "job_title", "company_name", "salary", "due_date", "sections"]
    assert postings.count() == postings.select("line_no").distinct().count()
    assert _rows(postings, cols) == _rows(expected, cols)
    assert _rows(rejects, ["line_no", "error"]) == _rows(expected_rejects, ["line_no", "error"])

    latest_cols = SA.LATEST_COLUMNS + ["downloads"]
    assert _rows(table.read(), latest_cols) == _rows(crawl.dedupe_postings_by_url(spark, small), latest_cols)


def test_late_line_moves_first_seen_day(spark, scratch):
    # Made-up archive lines: url "u1" is seen again in a later file with an earlier fetch time.
    t = dt.datetime(2025, 2, 10, 12, tzinfo=dt.timezone.utc)
    lines = pa.table({
        "line_no": pa.array([1, 2, 3, 4, 5], pa.int64()),
        "fetched_at": pa.array([t, t + dt.timedelta(days=1), t + dt.timedelta(days=2), t - dt.timedelta(days=3),
                                t + dt.timedelta(days=2)], pa.timestamp("us", tz="UTC")),
        "line": ['{"url": "u1", "html": "<p/>"}', '{"url": "u2", "html": null}', "not json",
                 '{"url": "u1", "html": "<p/>"}', '{"html": "<p/>"}'],
    })
    src = os.path.join(scratch, "archive")
    _deliver(lines, "line_no", src, 5, 0, 3)
    SA.new_postings_daily(spark, src, os.path.join(scratch, "first"), os.path.join(scratch, "ck"))
    _deliver(lines, "line_no", src, 5, 3, 5)
    daily = SA.new_postings_daily(spark, src, os.path.join(scratch, "first"), os.path.join(scratch, "ck"))
    got = {(r.day, r.new_urls) for r in daily.read().collect()}
    assert got == {(dt.date(2025, 2, 7), 1), (dt.date(2025, 2, 11), 1)}


def _brute_hourly(rows, lateness):
    counts, top = {}, None
    for fetch_id, _url, status, at in sorted(rows):
        if top is None or at >= top - lateness:
            key = (at.replace(minute=0, second=0, microsecond=0), status)
            counts[key] = counts.get(key, 0) + 1
        top = at if top is None else max(top, at)
    return counts


def test_max_before_matches_running_maximum(spark):
    rng = random.Random(3)
    ids = rng.sample(range(100_000), 3000)
    rows = [(i, rng.randint(0, 10_000)) for i in ids]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.prior for r in max_before(df, "k", "v", "prior", carry=50).collect()}
    top = 50
    for k, v in sorted(rows):
        assert got[k] == top
        top = max(top, v)


def test_links_emitted_once_with_first_line(spark, scratch):
    # Made-up link file lines with padding, blanks and repeats across files.
    texts = ["  https://a/1 ", "https://a/2", "\t", "https://a/1", "https://a/3\r", "https://a/2 ", "", "https://a/4",
             "https://a/3", "https://a/1"]
    table = pa.table({"line_no": pa.array(range(1, len(texts) + 1), pa.int64()), "line": texts})
    src = os.path.join(scratch, "links")
    _deliver(table, "line_no", src, 5, 0, 2)
    link_dedupe(spark, src, os.path.join(scratch, "emitted"), os.path.join(scratch, "ck"))
    _deliver(table, "line_no", src, 5, 2, 5)
    emitted = link_dedupe(spark, src, os.path.join(scratch, "emitted"), os.path.join(scratch, "ck"))
    got = _rows(emitted.read(), ["url", "line_no"])
    assert got == [("https://a/1", 1), ("https://a/2", 2), ("https://a/3", 5), ("https://a/4", 8)]
