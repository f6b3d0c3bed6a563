"""The trusted layer, the star built from it and the rules it must satisfy."""

from __future__ import annotations

from pyspark.sql import functions as F
from jobmart.operators.star import build_star
from jobmart.plans import warehouse
from jobmart.plans.inputs import feed_foundation, trusted, web_foundation
from jobmart.schemas import  TRUSTED_COLUMNS


def test_trusted_is_the_union_of_both_layers(spark, small):
    feed = feed_foundation(spark, small)
    web = web_foundation(spark, small)
    rows = trusted(spark, small)
    assert rows.columns == TRUSTED_COLUMNS
    assert rows.count() == feed.count() + web.count()
    assert rows.filter(F.col("job_title").isNull()).count() == 0
    assert rows.select("job_id").distinct().count() == rows.count()


def test_ids_are_stable_across_runs_and_partitioning(spark, small):
    first = {(r.job_id, r.url_job) for r in trusted(spark, small).select("job_id", "url_job").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {(r.job_id, r.url_job) for r in trusted(spark, small).select("job_id", "url_job").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_industry_summary_counts_every_fact_row(spark, small):
    summary = warehouse.industry_summary(spark, small)
    total = summary.agg(F.sum("postings")).first()[0]
    assert total == trusted(spark, small).count()
