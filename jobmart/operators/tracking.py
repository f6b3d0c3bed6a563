"""Postings followed by their number, through listing pages, downloads and the archive.

A posting's URL changes with its title, its number stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.crawl import posting_key, usable_urls, utc_day
from jobmart.operators.extract import extract_marked
from jobmart.sources import archive as A

#: The last ``-jDIGITS.html`` of a URL.
NUMBER = r"(?s)^.*-j([0-9]+)\.html"
#: A posting not listed for more than so many days has ended.
GONE_AFTER_DAYS = 30
STAGES = ["listed", "linked", "fetched", "usable", "archived", "extracted"]


def posting_number(url: Column | str) -> Column:
    """The digits that identify a posting, as text; NULL if its URL has none."""
    return F.nullif(F.regexp_extract(url, NUMBER, 1), F.lit(""))


def page_outcomes(lines: DataFrame) -> DataFrame:
    """``url`` of each archive line, whether it holds a page (``archived``) and whether a titled posting came of it (``extracted``)."""
    pages = A.mark_pages(A.parse_lines(lines.select("line"))).withColumn("archived", F.coalesce(F.col("html") != "", F.lit(False)))
    titled = F.col("error").isNull() & F.coalesce(F.col("job_title") != "", F.lit(False))
    return extract_marked(pages).select("url", "archived", titled.alias("extracted"))


def listing_survival(links: DataFrame, last_listing: Column) -> DataFrame:
    """Share of postings still listed after each number of days (Kaplan-Meier), open ones counted until their last sighting.

    ``last_listing`` is the day of the latest listing page.  There is one row for
    each duration of an ended posting; repeated links change nothing.
    """
    postings = (links.select(posting_number("href").alias("posting"), utc_day("fetched_at").alias("day")).filter("posting is not null")
                .groupBy("posting").agg(F.min("day").alias("first"), F.max("day").alias("last")))
    spans = (postings.groupBy(F.datediff("last", "first").alias("days"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.datediff(last_listing, "last") > GONE_AFTER_DAYS).alias("ended")))
    # From here on there is one row per duration, at most as many as the crawl has days.
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spans.withColumn("at_risk", F.sum("n").over(longer)).filter("ended > 0")
            .select("days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("share_listed")))


def trace_postings(listed: DataFrame, linked: DataFrame, fetches: DataFrame, archive: DataFrame) -> DataFrame:
    """Each posting number with the crawl stages it reached, the stage it was lost at, its last answer's status and one known URL.

    ``listed`` has ``href``, ``linked`` has ``url``, ``fetches`` is the log of
    answers and ``archive`` holds archive lines.  Only URLs and flags are shuffled,
    and each task first combines its own rows of a posting.
    """
    outcomes = page_outcomes(archive)
    reached = {"listed": listed.select(F.col("href").alias("url")), "linked": linked.select("url"), "usable": usable_urls(fetches)}
    seen = [rows.select("url", F.array(F.lit(stage)).alias("stages")) for stage, rows in reached.items()]
    seen.append(outcomes.select("url", F.array_compact(F.array(*(F.when(F.col(s), F.lit(s)) for s in ("archived", "extracted")))).alias("stages"))
                .filter(F.size("stages") > 0))
    answer = F.struct("fetched_at", "fetch_id", "status").alias("answer")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [fetches.select("url", F.array(F.lit("fetched")).alias("stages"), answer), *seen])
    per_posting = (rows.withColumn("posting", posting_number("url")).filter("posting is not null").groupBy("posting")
                   .agg(*(F.max(F.array_contains("stages", s)).alias(s) for s in STAGES),
                        F.max("answer")["status"].alias("last_status"), F.min(posting_key("url")).alias("url")))
    following = dict(zip(STAGES, STAGES[1:]))
    lost_at = F.when(~F.col("extracted"), F.coalesce(*(F.when(F.col(s), F.lit(following[s])) for s in reversed(STAGES[:-1]))))
    return per_posting.withColumn("lost_at", lost_at).select("posting", *STAGES, "lost_at", "last_status", "url")
