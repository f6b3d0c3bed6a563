"""Downloader rules over recorded responses, link files and page archive lines."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from jobmart.operators.crawl import MAX_ATTEMPTS, pending_links, read_links, retry_outcomes, usable_pages
from jobmart.sources.archive import MALFORMED, NO_HTML, page_rows, parse_lines

T0 = dt.datetime(2025, 1, 10, 8, 0, 0)
RESPONSES = "fetch_id bigint, url string, attempt int, fetched_at timestamp, status int, body string"


def _deciding_answer(rows):
    """Brute force of the retry rule: the first non-429 answer among attempts 1..3 decides."""
    eligible = [r for r in rows if 1 <= r[2] <= MAX_ATTEMPTS and r[4] != 429]
    if not eligible:
        return None
    return min(eligible, key=lambda r: (r[2], r[3], r[0]))


def _usable(rows):
    d = _deciding_answer(rows)
    return d is not None and d[4] == 200 and d[5] not in (None, "")


def test_retry_rule_cases(spark):
    rows = [
        (1, "a", 1, T0, 429, None), (2, "a", 2, T0, 200, "<p>a</p>"),
        (3, "b", 1, T0, 500, None), (4, "b", 2, T0, 200, "<p>b</p>"),
        (5, "c", 1, T0, 429, None), (6, "c", 2, T0, 429, None), (7, "c", 3, T0, 429, None), (8, "c", 4, T0, 200, "x"),
        (9, "d", 1, T0, 200, ""),
        (10, "e", 1, T0, 200, "<p>e</p>"), (11, "e", 1, T0, 200, "<p>e</p>"),
    ]
    df = spark.createDataFrame(rows, RESPONSES)
    kept = {r.url: r.attempt for r in usable_pages(df).collect()}
    assert kept == {"a": 2, "e": 1}
    outcomes = {r.url: (r.answers, r.throttled, r.max_attempt, r.kept) for r in retry_outcomes(df).collect()}
    assert outcomes["a"] == (2, 1, 2, True)
    assert outcomes["b"] == (2, 0, 2, False)
    assert outcomes["c"] == (4, 3, 4, False)
    assert outcomes["d"] == (1, 0, 1, False)
    assert outcomes["e"] == (2, 0, 1, True)


def test_retry_rule_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        url = f"u{rng.randrange(40)}"
        if i % 7 == 0:
            url = "hot"
        rows.append((i, url, rng.randrange(0, 5), T0 + dt.timedelta(seconds=rng.randrange(50)),
                     rng.choice([200, 200, 429, 404, 500]), rng.choice(["<html/>", "", None])))
    df = spark.createDataFrame(rows, RESPONSES).repartition(7)
    by_url: dict[str, list] = {}
    for r in rows:
        by_url.setdefault(r[1], []).append(r)
    expected = {u for u, rs in by_url.items() if _usable(rs)}
    assert {r.url for r in usable_pages(df).collect()} == expected
    kept = {r.url: r.kept for r in retry_outcomes(df).collect()}
    assert kept == {u: u in expected for u in by_url}


def test_link_file_lines(spark):
    lines = spark.createDataFrame(
        [(1, "  https://x/a \r"), (2, ""), (3, "\t"), (4, "https://x/a"), (5, "https://x/b?src=list#top")],
        "line_no int, line string")
    links = read_links(lines)
    assert [r.url for r in links.orderBy("line_no").collect()] == ["https://x/a", "https://x/a", "https://x/b?src=list#top"]
    pages = spark.createDataFrame([("https://x/b", "<p/>"), ("https://x/a", "")], "url string, html string")
    pending = {r.url: (r.first_line_no, r.copies) for r in pending_links(links, pages).collect()}
    assert pending == {"https://x/a": (1, 2)}


def test_archive_lines_reject_with_reasons(spark):
    lines = spark.createDataFrame([
        (1, T0, '{"url": "https://x/1", "html": "<p>one</p>"}'),
        (2, T0, '{"url": "https://x/2", "html": null}'),
        (3, T0, '{"url": "https://x/3", "html": "<p>'),
        (4, T0, "not json at all"),
        (5, T0, '{"url": "https://x/5", "html": "<p>năm</p>", "extra": 1}'),
    ], "line_no int, fetched_at timestamp, line string")
    pages, rejects = page_rows(parse_lines(lines))
    assert sorted(r.line_no for r in pages.collect()) == [1, 5]
    reasons = {r.line_no: r.error for r in rejects.collect()}
    assert reasons == {2: NO_HTML, 3: MALFORMED, 4: MALFORMED}
    assert pages.filter(F.col("line_no") == 5).first().html == "<p>năm</p>"
