"""Warehouse jobs against rows worked out by hand; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

from jobmart.functions import keys
from jobmart.operators import crawl, star
from jobmart.plans import reports, warehouse
from jobmart.plans.crawl import compact_archive, store_extracted
from jobmart.schemas import TRUSTED_COLUMNS
from jobmart.sources import archive

PROFILE = "company_name string, company_overview string, company_scale string, company_field string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 3, n)


def test_company_history_follows_each_run_of_loads(spark):
    a, b, returned = ("A", None, "10", None), ("B", "x", "5", "IT"), ("A", None, "99", None)
    loads = {1: [a, a, b], 2: [a, returned], 5: [returned, b], 6: [b]}
    rows = [(day(n), *profile) for n, profiles in loads.items() for profile in profiles]
    published = spark.createDataFrame([("id-2", *a), ("id-1", *a), ("other", "C", None, None, None)], "company_id string, " + PROFILE)
    history = warehouse.company_history(spark.createDataFrame(rows, "loaded_at timestamp, " + PROFILE), published).collect()
    assert sorted((r.company_name, r.company_scale, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history) == sorted(
        [("A", "10", 1, 5), ("A", "99", 2, 6), ("B", "5", 1, 2), ("B", "5", 5, None)], key=lambda r: (r[:3], r[3] or 0))
    ids = {(r.company_name, r.company_scale): r.company_id for r in history}
    assert ids["A", "10"] == "id-1" and len({r.company_id for r in history}) == 3 and len(ids["B", "5"]) == 32


def _trusted(spark, *rows: dict):
    schema = ", ".join(f"{c} string" for c in TRUSTED_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in TRUSTED_COLUMNS) for r in rows], schema)


def test_subtotals_add_up_and_tell_a_null_industry_from_a_total(spark):
    rows = [dict(job_id="1", job_city="Huế", industry="IT", job_type="full", company_name="A", number_candidate="2"),
            dict(job_id="2", job_city="Huế", industry=None, job_type="full", company_name="A", number_candidate="n/a"),
            dict(job_id="3", job_city="Hà Nội", industry="IT", job_type="full", company_name="B", number_candidate="3")]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in warehouse.subtotals(star.build_star(_trusted(spark, *rows))).collect()}
    assert got["", None, None, None] == (3, 2, 5)
    assert got["industry", None, None, None] == (1, 1, None) and got["industry", None, "IT", None] == (2, 2, 5)
    assert got["job_city,job_type", "Huế", None, "full"] == (2, 1, 2)
    levels: dict[str, int] = {}
    for key, value in got.items():
        levels[key[0]] = levels.get(key[0], 0) + value[0]
    assert len(levels) == 8 and set(levels.values()) == {3}


def test_unrouted_titles(spark):
    described = [
        "[{'title': 'quyền  lợi', 'content': 'a'}, {'title': 'Khác', 'content': 'b'}, {'title': 'Khác', 'content': 'c'}]",
        "[{'title': 'quyền lợi', 'content': 'a'}, {'title': 'Quyền lợi', 'content': 'known'}]",
        "[{'title': 'Khác', 'content': None}, {'title': None, 'content': 'x'}]".replace("None", "null"), "junk", None]
    web = spark.createDataFrame([("t", d) for d in described] + [(None, described[0])], "job_title string, job_description string")
    assert {tuple(r) for r in reports.unrouted_titles(web).collect()} == {
        ("quyền lợi", 2, 2, "Quyền lợi", 1), ("Khác", 2, 1, None, None), (None, 1, 1, None, None)}


def test_change_log_compares_each_download_with_the_one_before(spark):
    rows = [(3, "u", day(3), "Dev", "10"), (1, "u", day(1), "Dev", None), (2, "u", day(2), "Dev", "10"), (9, "u", day(2), None, "error page"),
            (4, "u", day(3), "Lead", None), (5, None, day(1), "Dev", "1"), (6, "v", day(1), "Dev", "1")]
    postings = spark.createDataFrame(rows, "line_no long, url string, fetched_at timestamp, job_title string, salary string")
    log = crawl.change_log(postings, ["job_title", "salary"])
    assert {(r.line_no, r.field, r.old_value, r.new_value) for r in log.collect()} == {
        (2, "salary", None, "10"), (4, "job_title", "Dev", "Lead"), (4, "salary", "10", None)}


def test_row_ids_are_the_same_when_a_large_group_is_split(spark, monkeypatch):
    rows = spark.createDataFrame([("same",)] * 25 + [("other",), (None,)], "a string")
    whole = sorted(r.job_id for r in keys.with_row_id(rows, "s").collect())
    monkeypatch.setattr(keys, "ROW_ID_CHUNK", 4)
    assert sorted(r.job_id for r in keys.with_row_id(rows, "s").collect()) == whole and len(set(whole)) == 27


def test_pages_are_stored_with_their_rejects_apart(spark, scratch):
    pages = spark.createDataFrame(
        [(1, '<h1 class="job-detail__info--title">Dev</h1>', None), (2, None, "malformed")], "line_no long, html string, error string")
    postings = store_extracted(pages, scratch)
    assert [(r.line_no, r.job_title) for r in postings.collect()] == [(1, "Dev")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [(2, "malformed")]


def test_relative_links_meet_absolute_pages(spark):
    links = spark.createDataFrame([("/viec-lam/a.html?x=1",), ("https://other.example/b#top",)], "href string")
    assert [r[0] for r in links.select(crawl.posting_key("href", "https://site.example")).collect()] == [
        "https://site.example/viec-lam/a.html", "https://other.example/b"]


def test_a_second_merge_adds_no_company(spark, scratch):
    path = f"{scratch}/dim_company"
    spark.createDataFrame([("id-1", "A", None, "10", None, day(1))], "company_id string, " + PROFILE + ", loaded_at timestamp").write.parquet(path)
    postings = spark.createDataFrame([("A", None, "10", None), ("A", None, "20", None), ("B", "x", None, "IT"), (None, "x", None, None)] * 2, PROFILE)
    first = sorted(map(tuple, warehouse.merge_companies(spark, path, postings).collect()), key=str)
    again = sorted(map(tuple, warehouse.merge_companies(spark, path, postings).collect()), key=str)
    assert again == first and len(first) == 3 and "id-1" in {r[0] for r in first}


def test_compacted_archive_keeps_every_version_and_malformed_line(spark, scratch):
    a, b, broken, no_url = '{"url": "u", "html": "é\\n1"}', '{"url": "u", "html": "2"}', '{"url": "u", "ht', '{"html": "2"}'
    rows = [(n, day(d), line) for n, d, line in [(1, 1, a), (2, 3, a), (3, 2, b), (4, 1, broken), (5, 1, no_url), (6, 4, a)]]
    lines = spark.createDataFrame(rows, "line_no long, fetched_at timestamp, line string")
    versions = compact_archive(lines, scratch)
    got = {(r.url, r.html): (r.line_no, r.first_fetched.day, r.last_fetched.day, r.downloads) for r in versions.collect()}
    assert got == {("u", "é\n1"): (6, 1, 4, 3), ("u", "2"): (3, 2, 2, 1), (None, "2"): (5, 1, 1, 1)}
    assert [r[0] for r in spark.read.text(f"{scratch}/quarantine").collect()] == [broken]
    reread = archive.read_archive_files(spark, f"{scratch}/archive").collect()
    assert {(r.url, r.html, r.error) for r in reread} == {(*key, None) for key in got}
