"""Crawl jobs: listing links, the link file, recorded downloads, the page archive and extraction.

Each function takes a session and the folder of input tables.  Jobs that
write a file or layer write it below the session's work folder and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.sections import sections_to_json
from jobmart.functions.text import strip_url_suffix
from jobmart.functions.values import salary_fields
from jobmart.operators import crawl as C
from jobmart.operators.extract import extract_links, extract_marked, extract_postings as extract_records
from jobmart.operators.stats import exact_median
from jobmart.plans.inputs import table
from jobmart.schemas import EXTRACTED_COLUMNS, WEB_RAW_COLUMNS
from jobmart.session import fresh_dir
from jobmart.sources import archive as A
from jobmart.sources.csvfiles import read_csv, read_lines, write_csv, write_lines
from jobmart.sources.layers import list_files, path_exists, read_layer, write_layer

# Pages fetched before this day form the archive's first delivery.
FIRST_DELIVERY_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def parsed_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every archive line parsed: line_no, fetched_at, url, html, error."""
    return A.parse_lines(table(spark, base, "page_archive"))


def read_page_archive(spark: SparkSession, base: str) -> DataFrame:
    """One row per archive line: url and html of a JSON object, or error 'malformed'."""
    return parsed_archive(spark, base).select("line_no", "url", "html", "error")


def read_pages(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(pages, rejects) of the archive; rejects keep their line and reason."""
    return A.split_pages(parsed_archive(spark, base))


def archive_postings(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(postings with fetched_at, rejects) from the archive: bad lines, NULL pages, failed parses."""
    pages, bad_pages = A.page_rows(parsed_archive(spark, base))
    postings, failed = extract_records(pages)
    rejects = (bad_pages.select("line_no", "fetched_at", "url", "error")
               .unionByName(failed.select("line_no", "fetched_at", "url", "error")))
    return postings, rejects


def store_extracted(pages: DataFrame, root: str) -> DataFrame:
    """Parse every page once, store all lines and, apart, the rejects with their reason; return the postings.

    ``pages`` has ``html`` and ``error``; a row with an error isn't parsed.
    """
    lines = read_layer(pages.sparkSession, write_layer(extract_marked(pages), f"{root}/lines"))
    rejects = lines.filter(F.col("error").isNotNull())
    write_layer(rejects.select(*[c for c in pages.columns if c != "html"]), f"{root}/rejects")
    return lines.filter(F.col("error").isNull()).drop("error")


def extract_postings(spark: SparkSession, base: str) -> DataFrame:
    """Extract every archived page; store postings and rejects; return the stored postings."""
    postings = store_extracted(A.mark_pages(parsed_archive(spark, base)), fresh_dir(spark, "extracted"))
    return postings.select(*EXTRACTED_COLUMNS)


def dedupe_postings_by_url(spark: SparkSession, base: str) -> DataFrame:
    """The latest download of each posting URL (greatest fetch time, then line number)."""
    postings, _ = archive_postings(spark, base)
    return C.latest_by_url(postings, ["url", "line_no", "fetched_at", "job_title", "company_name", "salary", "due_date"])


#: Fields that employers edit.
TRACKED_FIELDS = ["job_title", "company_name", "company_scale", "company_field", "company_address", "salary",
                  "year_of_experience", "job_city", "due_date"]


def posting_change_log(spark: SparkSession, base: str) -> DataFrame:
    """What employers changed in their postings between downloads."""
    return C.change_log(archive_postings(spark, base)[0], TRACKED_FIELDS)


def listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Posting links of every fetched listing page, with its page number."""
    return extract_links(table(spark, base, "listing_pages"))


def crawl_listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Extract posting links from every listing fetch and write the link file, one href per line."""
    links = listing_links(spark, base).select("listing_url", "fetched_at", "pos", "href")
    stored = read_layer(spark, write_layer(links, fresh_dir(spark, "listing_links")))
    write_lines(stored, "href", fresh_dir(spark, "link_file"))
    return stored


def read_link_file(spark: SparkSession, base: str) -> DataFrame:
    """The link file's lines stripped, blanks skipped, repeats kept."""
    return C.read_links(table(spark, base, "link_lines")).select("line_no", "url")


def read_link_text(spark: SparkSession, path: str) -> DataFrame:
    """A link file written as text: stripped non-blank lines as ``url``."""
    return C.read_links(read_lines(spark, path))


def usable_pages(spark: SparkSession, base: str) -> DataFrame:
    """Per URL, the deciding recorded answer when it is a usable page."""
    return C.usable_pages(table(spark, base, "fetch_log"))


def retry_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per URL: answers, throttled answers, largest attempt and whether a page was kept."""
    return C.retry_outcomes(table(spark, base, "fetch_log"))


def crawl_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Downloader answers and distinct URLs per UTC day and status."""
    return C.status_daily(table(spark, base, "fetch_log"))


def compact_archive(lines: DataFrame, root: str) -> DataFrame:
    """Rewrite archive lines below ``root`` with each page version once; the given lines stay as they are.

    ``versions`` holds the pages with their download times, ``archive`` the same
    pages as JSON Lines, and ``quarantine`` the malformed lines, unchanged.
    """
    spark = lines.sparkSession
    parsed = A.parse_lines(lines.withColumn("raw", F.col("line")))
    write_lines(parsed.filter(F.col("error").isNotNull()), "raw", f"{root}/quarantine")
    versions = read_layer(spark, write_layer(C.page_versions(parsed.filter(F.col("error").isNull())), f"{root}/versions"))
    write_lines(versions.select(A.archive_record("url", "html").alias("line")), "line", f"{root}/archive")
    return versions


def compact_page_archive(spark: SparkSession, base: str) -> DataFrame:
    """The page archive with each page version stored once."""
    return compact_archive(table(spark, base, "page_archive"), fresh_dir(spark, "compacted"))


def repost_changes(spark: SparkSession, base: str) -> DataFrame:
    """Pages downloaded at least twice and their number of distinct versions."""
    pages, _ = read_pages(spark, base)
    return C.repost_changes(pages).select("url", "downloads", "versions", "first_fetched", "last_fetched")


def posting_volume_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Downloads and first-seen URLs per week (Monday, UTC)."""
    pages, _ = read_pages(spark, base)
    return C.volume_by_week(pages)


def listing_position_changes(spark: SparkSession, base: str) -> DataFrame:
    """How each posting moved through the listing pages over the crawl days."""
    return C.listing_positions(listing_links(spark, base))


def company_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """When each company was seen on the crawled site, with its pages and URLs."""
    postings, _ = archive_postings(spark, base)
    return C.activity_span(postings)


def resume_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Links still to fetch: those without a non-empty archived page."""
    pages, _ = read_pages(spark, base)
    return C.pending_links(read_link_file(spark, base), pages)


def crawl_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Distinct URLs at each crawl stage, counted independently."""
    pages, _ = read_pages(spark, base)
    postings, _ = archive_postings(spark, base)
    stages = [
        C.distinct_urls(read_link_file(spark, base), "linked"),
        C.distinct_urls(table(spark, base, "fetch_log"), "fetched"),
        C.distinct_urls(C.usable_urls(table(spark, base, "fetch_log")), "usable"),
        C.distinct_urls(pages.filter(F.col("html").isNotNull() & (F.col("html") != "")), "archived"),
        C.distinct_urls(postings.filter(F.col("job_title").isNotNull() & (F.col("job_title") != "")), "extracted"),
    ]
    return reduce(DataFrame.unionByName, stages)


def salary_trend_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly count and exact median of the VND salary midpoint at each URL's latest download."""
    latest = dedupe_postings_by_url(spark, base).withColumns(salary_fields("salary"))
    mids = (latest.filter((F.col("currency") == "VND") & F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())
            .select(C.week_of("fetched_at").alias("week"),
                    ((F.col("salary_min") + F.col("salary_max")) / 2).alias("midpoint")))
    return exact_median(mids, ["week"], "midpoint", "median_midpoint", count_out="postings").select(
        "week", "postings", "median_midpoint")


def web_csv_rows(postings: DataFrame) -> DataFrame:
    """Extracted postings in the web CSV's column order, sections as JSON text."""
    return postings.withColumn("job_description", sections_to_json(F.col("sections"))).select(*WEB_RAW_COLUMNS)


def export_web_csv_to(postings: DataFrame, path: str) -> bool:
    """Overwrite the web CSV at ``path``; with no postings write nothing and keep the old file.

    Returns whether a file was written.
    """
    if postings.isEmpty():
        return False
    write_csv(web_csv_rows(postings), path)
    return True


def export_web_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the extracted postings as the web CSV and read it back."""
    postings, _ = archive_postings(spark, base)
    path = fresh_dir(spark, "web_csv")
    if not export_web_csv_to(postings, path) and not path_exists(spark, path):
        return spark.createDataFrame([], web_csv_rows(postings).schema)
    return read_csv(spark, path, multiline=True).select(*WEB_RAW_COLUMNS)


def append_pages_to(pages: DataFrame, path: str, first: bool) -> str:
    """Write pages as JSON Lines records: the first delivery creates the archive, later ones append."""
    records = pages.select("url", "html")
    records.write.mode("errorifexists" if first else "append").option("ignoreNullFields", "false").json(path)
    return path


def append_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write the pages fetched before 2025 as the archive, append the rest, and read it back.

    The second delivery only adds files; the first delivery's files are checked
    to be unchanged.
    """
    pages, _ = read_pages(spark, base)
    path = fresh_dir(spark, "page_archive")
    cut = F.lit(FIRST_DELIVERY_END)
    append_pages_to(pages.filter(F.col("fetched_at") < cut), path, first=True)
    before = list_files(spark, path)
    append_pages_to(pages.filter(F.col("fetched_at") >= cut), path, first=False)
    after = list_files(spark, path)
    changed = [name for name, stamp in before.items() if after.get(name) != stamp]
    if changed:
        raise IOError(f"appending rewrote earlier archive files: {changed}")
    return A.read_archive_files(spark, path).select("url", "html")


def _stage(df: DataFrame, stage: str, col: str = "url") -> DataFrame:
    """One row: stage, rows and distinct absolute URLs without query and fragment."""
    return df.select(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"),
                     F.countDistinct(C.posting_key(col)).alias("urls"))


def crawl_job_site(spark: SparkSession, base: str) -> DataFrame:
    """The whole crawl in one run, with the rows and distinct URLs each stage left behind.

    Listing pages give posting links, written as the link file.  The
    recorded downloads of linked URLs go through the retry rule; usable pages
    of links that the archive does not hold yet are appended to it as JSON
    Lines.  Every archived page is extracted and written as the web CSV.
    Links and pages meet on the absolute URL without query and fragment, and
    only distinct keys take part in the joins.
    """
    root = fresh_dir(spark, "crawl")
    links = read_layer(spark, write_layer(
        listing_links(spark, base).select("listing_url", "fetched_at", "pos", "href"), f"{root}/listing_links"))
    link_file = write_lines(links, "href", f"{root}/link_file")
    linked = read_link_text(spark, link_file)
    keys = linked.select(C.posting_key("url").alias("_key")).distinct()

    downloads = C.usable_pages(table(spark, base, "fetch_log")).withColumn("_key", strip_url_suffix("url"))
    fetched = read_layer(spark, write_layer(downloads.join(keys, "_key", "left_semi").drop("_key"),
                                            f"{root}/downloads"))
    pages, _ = A.page_rows(parsed_archive(spark, base))
    held = pages.filter(F.col("html") != "").select(strip_url_suffix("url").alias("_key")).distinct()
    new_pages = (fetched.withColumn("_key", strip_url_suffix("url")).join(held, "_key", "left_anti")
                 .select("url", F.col("body").alias("html")))
    delta = append_pages_to(new_pages, f"{root}/archive_delta", first=True)
    archived = pages.select("url", "html").unionByName(A.read_archive_files(spark, delta).select("url", "html"))

    stored = store_extracted(archived.withColumn("error", F.lit(None).cast("string")), root)
    csv_path = f"{root}/web_csv"
    export_web_csv_to(stored, csv_path)
    exported = (read_csv(spark, csv_path, multiline=True) if path_exists(spark, csv_path)
                else spark.createDataFrame([], "url string"))
    stages = [
        _stage(links, "listing_links", "href"),
        _stage(linked, "link_file"),
        _stage(fetched, "downloaded"),
        _stage(A.read_archive_files(spark, delta), "appended"),
        _stage(archived, "archived"),
        _stage(stored, "extracted"),
        _stage(exported, "web_csv"),
    ]
    return reduce(DataFrame.unionByName, stages)


# Reference SQL (DuckDB dialect, input tables as views under their names) for the
# jobs above whose result plain SQL can state.  Times are bucketed in UTC.

# Stripped non-blank link file lines, repeats kept.
LINK_FILE_LINES_SQL = """
SELECT line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS url
FROM link_lines
WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
"""

# Downloader answers and distinct URLs per UTC day and status.
ANSWERS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, status,
       COUNT(*) AS responses, COUNT(DISTINCT url) AS urls
FROM fetch_log
GROUP BY 1, 2
"""

# The deciding answer per URL under the retry rule, where it is a usable page.
USABLE_ANSWERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY attempt, fetched_at, fetch_id) AS rn
  FROM fetch_log
  WHERE attempt BETWEEN 1 AND 3 AND status <> 429
)
SELECT url, attempt, fetched_at, body
FROM ranked
WHERE rn = 1 AND status = 200 AND body IS NOT NULL AND body <> ''
"""

# Answers, throttled answers, largest attempt and whether a page was kept, per URL.
RETRIES_PER_URL_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY attempt, fetched_at, fetch_id) AS rn
  FROM fetch_log
  WHERE attempt BETWEEN 1 AND 3 AND status <> 429
),
kept AS (
  SELECT url FROM ranked WHERE rn = 1 AND status = 200 AND body IS NOT NULL AND body <> ''
)
SELECT f.url, COUNT(*) AS answers, COUNT(*) FILTER (WHERE f.status = 429) AS throttled,
       MAX(f.attempt) AS max_attempt, bool_or(k.url IS NOT NULL) AS kept
FROM fetch_log f LEFT JOIN kept k ON f.url = k.url
GROUP BY f.url
"""

# Every archive line: url and html of a JSON object, else error 'malformed'.
ARCHIVE_LINES_SQL = """
SELECT line_no,
       CASE WHEN ok THEN json_extract_string(line, '$.url') END AS url,
       CASE WHEN ok THEN json_extract_string(line, '$.html') END AS html,
       CASE WHEN ok THEN NULL ELSE 'malformed' END AS error
FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok FROM page_archive)
"""

_ARCHIVE_PAGES = """
  SELECT line_no, fetched_at, url, html FROM (""" + ARCHIVE_LINES_SQL + """) JOIN page_archive USING (line_no)
  WHERE error IS NULL
"""

# Downloads and first-seen URLs per week (Monday, UTC).
PAGES_PER_WEEK_SQL = f"""
WITH pages AS ({_ARCHIVE_PAGES}),
dated AS (SELECT url, CAST(date_trunc('week', timezone('UTC', fetched_at)) AS DATE) AS week FROM pages WHERE url IS NOT NULL),
firsts AS (SELECT url, MIN(week) AS week FROM dated GROUP BY url)
SELECT d.week, d.downloads, coalesce(f.new_urls, 0) AS new_urls
FROM (SELECT week, COUNT(*) AS downloads FROM dated GROUP BY week) d
LEFT JOIN (SELECT week, COUNT(*) AS new_urls FROM firsts GROUP BY week) f ON d.week = f.week
"""

# URLs with two or more pages: downloads, distinct versions, first and last fetch.
REPEATED_PAGES_SQL = f"""
WITH pages AS ({_ARCHIVE_PAGES})
SELECT url, COUNT(*) AS downloads, COUNT(DISTINCT html) AS versions,
       MIN(fetched_at) AS first_fetched, MAX(fetched_at) AS last_fetched
FROM pages
WHERE url IS NOT NULL
GROUP BY url
HAVING COUNT(*) >= 2
"""

# Link texts with no non-empty archived page, compared without query and fragment.
PENDING_LINKS_SQL = f"""
WITH links AS ({LINK_FILE_LINES_SQL}),
pages AS ({_ARCHIVE_PAGES}),
done AS (
  SELECT DISTINCT split_part(split_part(url, '?', 1), '#', 1) AS k
  FROM pages WHERE url IS NOT NULL AND html IS NOT NULL AND html <> ''
)
SELECT url, MIN(line_no) AS first_line_no, COUNT(*) AS copies
FROM links
WHERE split_part(split_part(url, '?', 1), '#', 1) NOT IN (SELECT k FROM done)
GROUP BY url
"""
