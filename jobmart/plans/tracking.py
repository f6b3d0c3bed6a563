"""Jobs that follow postings by their number through the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators import tracking
from jobmart.operators.crawl import utc_day
from jobmart.plans.crawl import listing_links, read_link_file
from jobmart.plans.inputs import table
from jobmart.session import fresh_dir
from jobmart.sources.csvfiles import write_lines
from jobmart.sources.layers import read_layer, write_layer


def listing_survival(spark: SparkSession, base: str) -> DataFrame:
    """Share of postings still on the job site after each number of days."""
    last = table(spark, base, "listing_pages").agg(F.max(utc_day("fetched_at"))).first()[0]
    return tracking.listing_survival(listing_links(spark, base), F.lit(last).cast("date"))


def store_trace(traced: DataFrame, root: str) -> DataFrame:
    """Store traced postings below ``root``, and a link file with a URL of each one that was lost; return the stored postings."""
    stored = read_layer(traced.sparkSession, write_layer(traced, f"{root}/postings"))
    write_lines(stored.filter("not extracted"), "url", f"{root}/links_to_fetch")
    return stored.drop("url")


def trace_postings(spark: SparkSession, base: str) -> DataFrame:
    """How far each posting came in the crawl and where it was lost."""
    traced = tracking.trace_postings(listing_links(spark, base), read_link_file(spark, base), table(spark, base, "fetch_log"),
                                     table(spark, base, "page_archive"))
    return store_trace(traced, fresh_dir(spark, "trace"))
