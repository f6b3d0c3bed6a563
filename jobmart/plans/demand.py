"""What employers ask for and offer, line by line of their postings' descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.text import folded, nfc, norm_key
from jobmart.operators.cleaning import web_sections
from jobmart.operators.stats import exact_median
from jobmart.plans.inputs import table
from jobmart.plans.models import with_midpoint
from jobmart.session import fresh_dir
from jobmart.sources.layers import read_layer, write_layer


def line_demand(sections: DataFrame) -> DataFrame:
    """Postings, companies and median salary midpoint of each line of text in each section.

    ``sections`` has ``job_id``, ``title``, ``content``, ``company_name`` and ``salary``.
    Case, padding and Unicode form of titles and lines don't matter.  A posting
    counts once for a line however often it repeats it.
    """
    lines = F.array_distinct(F.transform(F.split(nfc("content"), "\n"), folded))
    held = (with_midpoint(sections).select("job_id", "midpoint", norm_key("company_name").alias("company"), norm_key("title").alias("section"),
                                           F.explode(lines).alias("line"))
            .filter("line != ''").distinct())
    counts = held.groupBy("section", "line").agg(F.count(F.lit(1)).alias("postings"), F.countDistinct("company").alias("companies"))
    medians = exact_median(held, ["section", "line"], "midpoint", "median_midpoint")
    # Both have one row per section and line, so a second grouping joins them, NULL titles included.
    return (counts.unionByName(medians, allowMissingColumns=True).groupBy("section", "line")
            .agg(*(F.max(c).alias(c) for c in ("postings", "companies", "median_midpoint"))))


def section_line_demand(spark: SparkSession, base: str) -> DataFrame:
    """Requirements, benefits and other terms that crawled postings name, and what those postings pay."""
    sections = web_sections(table(spark, base, "web_postings"), "company_name", "salary")
    return line_demand(read_layer(spark, write_layer(sections, fresh_dir(spark, "posting_sections"))))
