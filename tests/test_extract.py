"""Posting fields and listing links extracted from HTML pages."""

from __future__ import annotations

import pyarrow as pa

from jobmart.functions import html
from jobmart.operators import extract
from jobmart.operators.extract import extract_links, extract_postings, posting_record

# A made-up posting page with the site's class names.
PAGE = """<html><body>
<h1 class="job-detail__info--title"> Kỹ sư dữ liệu </h1>
<div class="job-detail__info--section">
  <div class="job-detail__info--section-content-title">Mức lương</div>
  <div class="job-detail__info--section-content-value">15 - 25 triệu</div>
</div>
<div class="job-detail__info--section">
  <div class="job-detail__info--section-content-title">Địa điểm</div>
  <div class="job-detail__info--section-content-value">Hà Nội</div>
</div>
<div class="job-detail__info--section">
  <div class="job-detail__info--section-content-title">Kinh nghiệm</div>
  <div class="job-detail__info--section-content-value">2 năm</div>
</div>
<div class="job-detail__info--deadline">Hạn nộp hồ sơ: 20/01/2025</div>
<div class="job-description__item"><h3>Mô tả công việc</h3>
  <div class="job-description__item--content"><p>Xây dựng</p><p>pipeline</p></div></div>
<div class="job-description__item"><h3>Quyền lợi</h3>
  <div class="job-description__item--content"></div></div>
<div class="company-name"><a class="name">Công ty ABC</a></div>
<div class="company-scale"><span class="company-value">100-499 nhân viên</span></div>
<script>var x = "<div class='job-detail__info--title'>no</div>";</script>
</body></html>"""


def test_posting_record_fields():
    rec = posting_record(PAGE)
    assert rec["job_title"] == "Kỹ sư dữ liệu"
    assert rec["salary"] == "15 - 25 triệu"
    assert rec["job_city"] == "Hà Nội"
    assert rec["year_of_experience"] == "2 năm"
    assert "20/01/2025" in rec["due_date"]
    assert rec["company_name"] == "Công ty ABC"
    assert rec["company_scale"] == "100-499 nhân viên"
    assert rec["company_address"] is None
    titles = [s["title"] for s in rec["sections"]]
    assert titles == ["Mô tả công việc"]
    assert "Xây dựng" in rec["sections"][0]["content"] and "pipeline" in rec["sections"][0]["content"]


def test_empty_page_gives_nulls():
    rec = posting_record("<html><body><p>gone</p></body></html>")
    assert rec["job_title"] is None and rec["salary"] is None and rec["sections"] == []


def test_extract_over_partitions(spark):
    rows = [(i, f"https://x/{i}", PAGE if i % 3 else "<html></html>") for i in range(30)]
    pages = spark.createDataFrame(rows, "line_no int, url string, html string").repartition(4)
    postings, rejects = extract_postings(pages)
    got = postings.collect()
    assert len(got) == 30 and rejects.count() == 0
    titled = [r for r in got if r.job_title == "Kỹ sư dữ liệu"]
    assert len(titled) == 20
    assert all(r.sections[0].title == "Mô tả công việc" for r in titled)


def test_listing_links_in_order(spark):
    html = """<div class="title"><a href="/viec-lam/1?x=1">one</a></div>
              <h3 class="title big"><a href="https://x/2">two</a><a href="">none</a></h3>
              <div class="other"><a href="/skip">skip</a></div>"""
    pages = spark.createDataFrame([(1, html), (2, None)], "page_no int, html string")
    links = [(r.page_no, r.pos, r.href) for r in extract_links(pages).orderBy("pos").collect()]
    assert links == [(1, 0, "/viec-lam/1?x=1"), (1, 1, "https://x/2")]


def test_text_around_a_stray_less_than_sign_keeps_its_spaces():
    page = html.parse("<div class='company-name'>A < B <b> C </b><!-- x --> D</div>")
    assert html.text_nodes(page) == "A < BCD"


def test_a_long_batch_of_pages_is_extracted_in_pieces():
    pages = 2 * extract.PAGES_AT_A_TIME + 50
    batch = pa.RecordBatch.from_pydict({"line_no": list(range(pages)), "html": [PAGE] * pages})
    pieces = list(extract._posting_batches(iter([batch]), "html"))
    assert max(p.num_rows for p in pieces) == extract.PAGES_AT_A_TIME
    assert [n for p in pieces for n in p.column("line_no").to_pylist()] == list(range(pages))
    assert {t for p in pieces for t in p.column("job_title").to_pylist()} == {"Kỹ sư dữ liệu"}


def test_a_long_batch_of_listing_pages_is_searched_in_pieces():
    pages = extract.PAGES_AT_A_TIME + 50
    listing = '<div class="results"><a href="/viec-lam/a">a</a></div>'
    batch = pa.RecordBatch.from_pydict({"page_no": list(range(pages)), "html": [listing] * pages})
    pieces = list(extract._link_batches(iter([batch]), "html", "results"))
    assert [p.num_rows for p in pieces] == [extract.PAGES_AT_A_TIME, 50]
    assert [n for p in pieces for n in p.column("page_no").to_pylist()] == list(range(pages))
