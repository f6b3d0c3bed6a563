"""Crawl operators over recorded downloads, links and extracted pages.

The downloader's rules (retries, throttling, usable answers) are applied to a
table of recorded responses instead of live requests, so each rule is one
grouped aggregation with map-side combine: a URL fetched many times ships
one partial result per task, never all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.text import strip_line, strip_url_suffix

THROTTLED = 429
OK = 200
MAX_ATTEMPTS = 3
# Host prefixed to a site-relative posting link.
SITE_ROOT = "https://vieclam.example.vn"


def read_links(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines stripped of spaces, tabs, CR and LF at both ends; blank lines skipped; repeats kept."""
    keep = [c for c in lines.columns if c != line_col]
    return (lines.select(*keep, strip_line(line_col).alias("url"))
            .filter(F.col("url") != ""))


def _decision(attempts: int) -> tuple[Column, Column]:
    """(eligible, order) for the downloader's rule: the first non-429 answer within ``attempts`` decides."""
    eligible = F.col("attempt").between(1, attempts) & (F.col("status") != THROTTLED)
    order = F.struct("attempt", "fetched_at", "fetch_id")
    return eligible, order


def _deciding(attempts: int) -> Column:
    eligible, order = _decision(attempts)
    answer = F.struct("status", "attempt", "fetched_at", "body")
    return F.min_by(F.when(eligible, answer), F.when(eligible, order))


def is_usable(answer: Column) -> Column:
    """A deciding answer that is a 200 with a non-empty body."""
    return (answer["status"] == OK) & answer["body"].isNotNull() & (answer["body"] != "")


def _kept(attempts: int) -> Column:
    """Whether the deciding answer of a group is usable; page bodies stay out of the shuffle."""
    eligible, order = _decision(attempts)
    usable = (F.col("status") == OK) & F.col("body").isNotNull() & (F.col("body") != "")
    return F.min_by(F.when(eligible, usable), F.when(eligible, order))


def usable_urls(responses: DataFrame, attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """URLs whose deciding answer is usable, without the pages."""
    return responses.groupBy("url").agg(_kept(attempts).alias("kept")).filter("kept").select("url")


def verdicts(responses: DataFrame, attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per URL, the place of its deciding answer (``decided``) and whether that is usable (``kept``); NULL while none decides."""
    eligible, order = _decision(attempts)
    return responses.groupBy("url").agg(F.min(F.when(eligible, order)).alias("decided"), _kept(attempts).alias("kept"))


def merged_verdicts(parts: DataFrame) -> DataFrame:
    """The verdicts over all answers, from those over parts of them."""
    return parts.groupBy("url").agg(F.min("decided").alias("decided"), F.min_by("kept", "decided").alias("kept"))


def usable_pages(responses: DataFrame, attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per URL, the deciding answer when it is usable: url, attempt, fetched_at, body.

    Among attempts 1..``attempts`` ordered by attempt, fetch time and fetch id,
    the first answer that is not 429 decides.  A run logged twice gives equal
    candidates, so it cannot change the result.
    """
    decided = responses.groupBy("url").agg(_deciding(attempts).alias("d"))
    return decided.filter(is_usable(F.col("d"))).select(
        "url", F.col("d.attempt").alias("attempt"), F.col("d.fetched_at").alias("fetched_at"),
        F.col("d.body").alias("body"))


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def retry_outcomes(responses: DataFrame, attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per URL: answers, throttled answers, the largest attempt and whether a page was kept, in one pass."""
    per_url = responses.groupBy("url").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("status") == THROTTLED).alias("throttled"),
        F.max("attempt").alias("max_attempt"),
        _kept(attempts).alias("kept"),
    )
    return per_url.select("url", "answers", "throttled", "max_attempt", F.coalesce("kept", F.lit(False)).alias("kept"))


def status_daily(responses: DataFrame) -> DataFrame:
    """Answers and distinct URLs per UTC day and status."""
    return responses.groupBy(utc_day("fetched_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("url").alias("urls"))


def latest_by_url(rows: DataFrame, columns: list[str], time_col: str = "fetched_at", tie_col: str = "line_no") -> DataFrame:
    """One row per non-NULL url: ``columns`` of the greatest (time, tie) row, plus ``downloads``.

    ``max_by`` is a partial aggregate, so a URL downloaded very often costs one
    candidate per task before the shuffle.
    """
    picked = [c for c in columns if c != "url"]
    return (rows.filter(F.col("url").isNotNull())
            .groupBy("url").agg(
                F.max_by(F.struct(*picked), F.struct(time_col, tie_col)).alias("_l"),
                F.count(F.lit(1)).alias("downloads"))
            .select("url", *[F.col(f"_l.{c}").alias(c) for c in picked], "downloads"))


def merge_latest(stored: DataFrame, fresh: DataFrame, time_col: str = "fetched_at", tie_col: str = "line_no") -> DataFrame:
    """Upsert rows of ``latest_by_url`` into a stored table of the same shape.

    A fresh row replaces the stored one only when its (time, tie) is greater,
    so a late download never overwrites a newer one; downloads add up.
    """
    picked = [c for c in stored.columns if c not in ("url", "downloads")]
    return (stored.unionByName(fresh)
            .groupBy("url").agg(
                F.max_by(F.struct(*picked), F.struct(time_col, tie_col)).alias("_l"),
                F.sum("downloads").alias("downloads"))
            .select("url", *[F.col(f"_l.{c}").alias(c) for c in picked], "downloads"))


def repost_changes(pages: DataFrame) -> DataFrame:
    """URLs with at least two pages: downloads, distinct HTML versions, first and last fetch.

    Versions are counted on a SHA-256 digest of the page, so the shuffle
    carries 64 characters per distinct version instead of the page.
    """
    return (pages.filter(F.col("url").isNotNull())
            .groupBy("url").agg(
                F.count(F.lit(1)).alias("downloads"),
                F.countDistinct(F.sha2(F.col("html"), 256)).alias("versions"),
                F.min("fetched_at").alias("first_fetched"),
                F.max("fetched_at").alias("last_fetched"))
            .filter(F.col("downloads") >= 2))


def week_of(ts: Column | str) -> Column:
    """The Monday (UTC) of the week holding a timestamp."""
    return F.trunc(utc_day(ts), "week")


def page_versions(pages: DataFrame) -> DataFrame:
    """Each distinct (url, html) once, NULL equal to NULL: the line of its latest download, first and last fetch, downloads."""
    return (pages.groupBy("url", "html").agg(
        F.max(F.struct("fetched_at", "line_no"))["line_no"].alias("line_no"), F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"), F.count(F.lit(1)).alias("downloads"))
        .select("line_no", "url", "html", "first_fetched", "last_fetched", "downloads"))


def volume_by_week(pages: DataFrame) -> DataFrame:
    """Downloads per week and URLs whose first download falls in that week."""
    rows = pages.filter(F.col("url").isNotNull())
    downloads = rows.groupBy(week_of("fetched_at").alias("week")).agg(F.count(F.lit(1)).alias("downloads"))
    first_seen = rows.groupBy("url").agg(F.min("fetched_at").alias("first"))
    new = first_seen.groupBy(week_of("first").alias("week")).agg(F.count(F.lit(1)).alias("new_urls"))
    return (downloads.join(new, "week", "full")
            .select("week", F.coalesce("downloads", F.lit(0)).alias("downloads"),
                    F.coalesce("new_urls", F.lit(0)).alias("new_urls")))


def posting_key(href: Column | str, root: str = SITE_ROOT) -> Column:
    """A listing link without query and fragment; a site-relative link gets the site root."""
    bare = strip_url_suffix(href)
    return F.when(bare.startswith("/"), F.concat(F.lit(root), bare)).otherwise(bare)


def listing_positions(links: DataFrame, root: str = SITE_ROOT) -> DataFrame:
    """Per posting key: appearances, first and last sighting, best page and the largest day gap.

    The gap uses only the distinct days of a posting (at most one row per day),
    so the window never holds more than the crawl's length per key.
    """
    keyed = links.withColumn("posting", posting_key("href", root))
    stats = keyed.groupBy("posting").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("page_no").alias("best_page"))
    days = keyed.select("posting", utc_day("fetched_at").alias("day")).distinct()
    gaps = (days.withColumn("_prev", F.lag("day").over(Window.partitionBy("posting").orderBy("day")))
            .groupBy("posting").agg(F.max(F.datediff("day", "_prev")).alias("max_gap_days")))
    return stats.join(gaps, "posting").select(
        "posting", "appearances", "first_seen", "last_seen", "best_page",
        F.coalesce(F.col("max_gap_days"), F.lit(0)).cast("int").alias("max_gap_days"))


def change_log(postings: DataFrame, fields: list[str]) -> DataFrame:
    """What changed in a posting since its download before: one row per download and field with another value.

    Downloads of a URL are ordered by fetch time, then line number.  Rows without
    a URL or a title (error pages) are no versions.  Values are compared exactly,
    NULL equal to NULL; a first download gives no row.
    """
    before = Window.partitionBy("url").orderBy("fetched_at", "line_no")
    versions = postings.filter("url is not null and job_title is not null").select(
        "line_no", "url", "fetched_at", F.struct(*fields).alias("new"), F.lag(F.struct(*fields)).over(before).alias("old"))
    compared = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"), F.col(f"new.{f}").alias("new_value"))
                         for f in fields])
    changed = F.filter(compared, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return (versions.filter(F.col("old").isNotNull()).select("line_no", "url", "fetched_at", F.explode(changed).alias("c"))
            .select("line_no", "c.field", "url", "fetched_at", "c.old_value", "c.new_value"))


def activity_span(postings: DataFrame) -> DataFrame:
    """Per company name: pages, distinct URLs, first and last fetch."""
    return (postings.filter(F.col("company_name").isNotNull())
            .groupBy("company_name").agg(
                F.count(F.lit(1)).alias("pages"),
                F.countDistinct("url").alias("urls"),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen")))


def pending_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Links with no usable archived page, compared without query and fragment.

    One row per distinct link text: the first line holding it and its copies.
    Only distinct page keys meet the links, so repeated downloads add nothing
    to the join.
    """
    done = (pages.filter(F.col("html").isNotNull() & (F.col("html") != "") & F.col("url").isNotNull())
            .select(strip_url_suffix("url").alias("_key")).distinct())
    keyed = links.withColumn("_key", strip_url_suffix("url"))
    return (keyed.join(done, "_key", "left_anti")
            .groupBy("url").agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")))


def distinct_urls(df: DataFrame, stage: str, col: str = "url") -> DataFrame:
    """One row: the stage name and its count of distinct URLs without query and fragment."""
    return df.select(F.countDistinct(strip_url_suffix(col)).alias("urls")).select(
        F.lit(stage).alias("stage"), "urls")
