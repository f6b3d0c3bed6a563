"""Input tables of a warehouse folder and the layers every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.cleaning import build_trusted, clean_feed, clean_web


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def feed_foundation(spark: SparkSession, base: str, with_ids: bool = True) -> DataFrame:
    return clean_feed(table(spark, base, "feed_postings"), with_ids=with_ids)


def web_foundation(spark: SparkSession, base: str, with_ids: bool = True) -> DataFrame:
    return clean_web(table(spark, base, "web_postings"), with_ids=with_ids)


def trusted(spark: SparkSession, base: str, with_ids: bool = True) -> DataFrame:
    """Trusted rows of both sources; reports that never read ``job_id`` pass ``with_ids=False``."""
    return build_trusted(feed_foundation(spark, base, with_ids), web_foundation(spark, base, with_ids))
