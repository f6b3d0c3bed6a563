"""Warehouse jobs: foundation and trusted layers, the star, its lookups, audit and summary.

Each function takes a session and the folder of input tables and returns a
DataFrame.  Jobs that store a layer write it atomically below the session's
work folder and return the stored rows.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.functions.keys import surrogate_key
from jobmart.operators import star
from jobmart.operators.audit import audit_star as audit_tables
from jobmart.plans.inputs import feed_foundation, table, trusted, web_foundation
from jobmart.schemas import DIMENSIONS, FACT_TABLE
from jobmart.session import fresh_dir
from jobmart.sources.layers import read_layer, write_layer


def _stored(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    return read_layer(spark, write_layer(df, fresh_dir(spark, name)))


def clean_feed(spark: SparkSession, base: str) -> DataFrame:
    """Feed foundation layer, written and read back."""
    return _stored(feed_foundation(spark, base), "foundation_feed")


def clean_web(spark: SparkSession, base: str) -> DataFrame:
    """Web foundation layer, written and read back."""
    return _stored(web_foundation(spark, base), "foundation_web")


def build_trusted(spark: SparkSession, base: str) -> DataFrame:
    """Trusted layer of both sources, written and read back."""
    return _stored(trusted(spark, base), "trusted")


def write_star(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Store the dimensions first, then the fact; return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    order = [name for name in DIMENSIONS] + [FACT_TABLE]
    return {name: read_layer(spark, write_layer(tables[name], f"{root}/{name}")) for name in order}


def star_tables(spark: SparkSession, base: str, with_ids: bool = True) -> dict[str, DataFrame]:
    """The star built from the trusted rows (lazy, not stored)."""
    return star.build_star(trusted(spark, base, with_ids))


def stored_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The star's tables, stored; the sources are cleaned once, into a stored trusted layer."""
    return write_star(star.build_star(_stored(trusted(spark, base), "trusted")), fresh_dir(spark, "star"))


def build_star(spark: SparkSession, base: str) -> DataFrame:
    """Write the five dimensions and the fact; return the fact."""
    return stored_star(spark, base)[FACT_TABLE]


def _dimension(spark: SparkSession, base: str, name: str) -> DataFrame:
    return star.build_dimension(trusted(spark, base, with_ids=False), DIMENSIONS[name])


def dim_company(spark: SparkSession, base: str) -> DataFrame:
    return _dimension(spark, base, "dim_company")


def dim_industry(spark: SparkSession, base: str) -> DataFrame:
    return _dimension(spark, base, "dim_industry")


def dim_job_type(spark: SparkSession, base: str) -> DataFrame:
    return _dimension(spark, base, "dim_job_type")


def dim_working_location(spark: SparkSession, base: str) -> DataFrame:
    return _dimension(spark, base, "dim_working_location")


def dim_working_time(spark: SparkSession, base: str) -> DataFrame:
    return _dimension(spark, base, "dim_working_time")


def summarize_industries(fact: DataFrame, industries: DataFrame, companies: DataFrame) -> DataFrame:
    """Postings, hiring companies and openings per industry member of the fact.

    Both dimensions grow with the data, so the planner chooses the join
    strategy; a NULL industry is its own group.
    """
    joined = (fact.select("industry_id", "company_id", "number_candidate")
              .join(industries.select("industry_id", "industry"), "industry_id", "left")
              .join(companies.select("company_id", "company_name"), "company_id", "left"))
    return joined.groupBy("industry").agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct("company_name").alias("companies"),
        F.sum("number_candidate").cast("bigint").alias("openings"),
    )


def industry_summary(spark: SparkSession, base: str) -> DataFrame:
    """Postings, companies and openings per industry, from the star."""
    tables = star_tables(spark, base, with_ids=False)
    return summarize_industries(tables[FACT_TABLE], tables["dim_industry"], tables["dim_company"])


def subtotals(tables: dict[str, DataFrame]) -> DataFrame:
    """Postings, hiring companies and openings of the star by city, industry and job type, with every subtotal.

    ``level`` names the columns that a row is grouped by; the others are NULL.
    A NULL industry is a value of its own, told from a subtotal by ``level``.
    """
    by = ["job_city", "industry", "job_type"]
    rows = tables[FACT_TABLE]
    for name, column in zip(["dim_working_location", "dim_industry", "dim_job_type", "dim_company"], [*by, "company_name"]):
        key = DIMENSIONS[name].key
        rows = rows.join(tables[name].select(key, column), key, "left")
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    return rows.select(*by, "company_name", "number_candidate").cube(*by).agg(
        level.alias("level"), F.count(F.lit(1)).alias("postings"), F.countDistinct("company_name").alias("companies"),
        F.sum("number_candidate").cast("bigint").alias("openings")).select("level", *by, "postings", "companies", "openings")


def star_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard figures of the star with every subtotal."""
    return subtotals(star_tables(spark, base, with_ids=False))


def lookup_company_keys(spark: SparkSession, base: str) -> DataFrame:
    """Attach the published company key to each trusted posting, joining on the name alone."""
    rows = trusted(spark, base).select("job_id", "url_job", "company_name")
    published = table(spark, base, "published_companies")
    joined = star.lookup_key(rows, published, "company_id", ["company_name"], null_safe=False,
                             keep=["company_scale"])
    return joined.select("job_id", "url_job", "company_name", "company_id",
                         F.col("company_scale_member").alias("company_scale"))


def lookup_location_keys(spark: SparkSession, base: str) -> DataFrame:
    """Attach working-location keys by the location text alone, as the warehouse load does."""
    rows = trusted(spark, base)
    members = star.dimension_members(trusted(spark, base, with_ids=False), DIMENSIONS["dim_working_location"])
    joined = star.lookup_key(rows.select("job_id", "url_job", "working_location"), members,
                             "working_location_id", ["working_location"], null_safe=False, keep=["job_city"])
    return joined.select("job_id", "url_job", "working_location", "working_location_id",
                         F.col("job_city_member").alias("job_city"))


def lookup_attribute_keys(spark: SparkSession, base: str) -> DataFrame:
    """Industry, working-time and job-type keys through single-column left joins; NULL never matches."""
    rows = trusted(spark, base).select("job_id", "url_job", "industry", "working_time", "job_type")
    plain = trusted(spark, base, with_ids=False)
    for name in ["dim_industry", "dim_working_time", "dim_job_type"]:
        dim = DIMENSIONS[name]
        members = star.dimension_members(plain, dim)
        rows = star.lookup_key(rows, members, dim.key, dim.attributes, null_safe=False)
    return rows.select("job_id", "url_job", "industry_id", "working_time_id", "job_type_id")


def merge_companies(spark: SparkSession, path: str, postings: DataFrame) -> DataFrame:
    """Add the companies of ``postings`` to the dimension stored at ``path`` and return it.

    The table is replaced in one step; stored members and their keys never
    change, and companies that it holds already add nothing.
    """
    dim = DIMENSIONS["dim_company"]
    candidates = postings.filter(F.col("company_name").isNotNull())
    merged = star.upsert_members(read_layer(spark, path), candidates, dim.attributes, dim.key, F.current_timestamp(), uuid.uuid4().hex)
    return read_layer(spark, write_layer(merged, path))


def upsert_company_dim(spark: SparkSession, base: str) -> DataFrame:
    """Merge this load's companies into a copy of the published dimension."""
    copy = write_layer(table(spark, base, "published_companies"), fresh_dir(spark, "dim_company"))
    return merge_companies(spark, copy, trusted(spark, base, with_ids=False))


def company_history(loads: DataFrame, published: DataFrame) -> DataFrame:
    """From when to when each company profile was listed, given full lists by ``loaded_at``.

    One row per profile and unbroken run of loads that hold it: ``valid_from`` is
    the run's first load and ``valid_to`` the next load after it, or NULL while
    the profile is still listed.  A profile keeps its published key; others get
    a hash of their attributes, so every run gives the same key.
    """
    attributes = DIMENSIONS["dim_company"].attributes
    known = published.groupBy(*attributes).agg(F.min("company_id").alias("_id"))
    equal = reduce(and_, [F.col(f"l.{c}").eqNullSafe(F.col(f"k.{c}")) for c in attributes])
    listed = (loads.select("loaded_at", *attributes).distinct().alias("l").join(known.alias("k"), equal, "left")
              .select(F.coalesce("_id", surrogate_key(*[f"l.{c}" for c in attributes])).alias("company_id"), "l.*"))
    # One row per load, so that a single task can number them.
    by_time = Window.orderBy("loaded_at")
    calendar = loads.select("loaded_at").distinct().select(
        "loaded_at", F.row_number().over(by_time).alias("_load"), F.lead("loaded_at").over(by_time).alias("_next"))
    place = F.row_number().over(Window.partitionBy("company_id").orderBy("_load"))
    runs = (listed.select("company_id", "loaded_at").join(calendar, "loaded_at").withColumn("_run", F.col("_load") - place)
            .groupBy("company_id", "_run").agg(F.min("loaded_at").alias("valid_from"), F.max_by("_next", "_load").alias("valid_to")))
    return listed.drop("loaded_at").distinct().join(runs, "company_id").select("company_id", *attributes, "valid_from", "valid_to")


def company_dim_history(spark: SparkSession, base: str) -> DataFrame:
    """History of the company dimension over the daily loads, written and read back."""
    return _stored(company_history(table(spark, base, "company_loads"), table(spark, base, "published_companies")), "dim_company_history")


def audit_star(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse rules over the stored star."""
    return audit_tables(stored_star(spark, base))


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, NULLs last); prints the schema."""
    df.printSchema()
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in (order_by or df.columns)])
    return ordered.limit(n)


def preview_layer(spark: SparkSession, base: str) -> DataFrame:
    """First five trusted rows by url_job, then job_title."""
    layer = trusted(spark, base, with_ids=False)
    return preview_rows(layer, 5, ["url_job", "job_title"]).select("url_job", "job_title")
