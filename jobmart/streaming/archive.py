"""Streams over the page archive: extraction, the latest download per URL, first-seen URLs per day.

The archive table is read with the file source, so lines appended as new
files are picked up by the next run, and each run resumes from its
checkpoint.  Extraction is the same Arrow-batched HTML parse as the batch
jobs; everything around it stays declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.operators.crawl import latest_by_url, merge_latest, utc_day
from jobmart.operators.extract import extract_marked
from jobmart.sources import archive as A
from jobmart.sources.streams import table_stream
from jobmart.streaming.batches import Versions, run_available

POSTING, REJECT = "posting", "reject"
LATEST_COLUMNS = ["url", "line_no", "fetched_at", "job_title", "company_name", "salary", "due_date"]
FIRST_SEEN = T.StructType([T.StructField("url", T.StringType()), T.StructField("first_fetched", T.TimestampType())])
DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("new_urls", T.LongType())])


def extracted_lines(lines: DataFrame) -> DataFrame:
    """Archive lines with the extracted posting fields and ``error`` (NULL for a posting)."""
    return extract_marked(A.mark_pages(A.parse_lines(lines)))


def extract_archive(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = 1) -> None:
    """Extract every archive line not yet processed into ``out``, then stop.

    Postings and rejects go to one Parquet file sink, split by the
    ``outcome`` folder; the sink's commit log makes each line appear exactly
    once even when a run stops between writing files and committing.
    """
    rows = extracted_lines(table_stream(spark, source, files_per_trigger))
    outcome = F.when(F.col("error").isNull(), F.lit(POSTING)).otherwise(F.lit(REJECT))
    query = (rows.withColumn("outcome", outcome)
             .writeStream.format("parquet")
             .partitionBy("outcome")
             .option("path", out)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def extracted(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(postings, quarantine) committed to the sink at ``out``; rejects keep their line and reason."""
    rows = spark.read.parquet(out)
    postings = rows.filter(F.col("outcome") == POSTING).drop("outcome", "error")
    rejects = rows.filter(F.col("outcome") == REJECT).select("line_no", "fetched_at", "url", "error")
    return postings, rejects


def latest_posting(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_trigger: int | None = 1) -> Versions:
    """Upsert each batch's postings into a table keyed by url; returns the table's versions.

    Each batch is first reduced to one candidate per url, then merged with
    the version the previous batch left, so a replayed batch after a restart
    starts from the same version and counts no download twice.
    """
    postings = extracted_lines(table_stream(spark, source, files_per_trigger)).filter(F.col("error").isNull())
    table = Versions(spark, root, latest_by_url(postings, LATEST_COLUMNS).schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_by_url(batch, LATEST_COLUMNS)
        table.write(merge_latest(table.read(before=batch_id), fresh), batch_id)

    run_available(postings, checkpoint, merge)
    return table


def new_postings_daily(spark: SparkSession, source: str, root: str, checkpoint: str,
                       files_per_trigger: int | None = 1) -> Versions:
    """Keep each url's earliest fetch and the count of urls first seen per UTC day.

    A line that arrives late with an earlier fetch time moves its url to the
    earlier day.  Returns the versions of the daily table.
    """
    pages, _ = A.split_pages(A.parse_lines(table_stream(spark, source, files_per_trigger)))
    seen = pages.filter(F.col("url").isNotNull()).select("url", "fetched_at")
    first = Versions(spark, f"{root}/first_seen", FIRST_SEEN)
    daily = Versions(spark, f"{root}/daily", DAILY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("url").agg(F.min("fetched_at").alias("first_fetched"))
        merged = first.read(before=batch_id).unionByName(fresh).groupBy("url").agg(
            F.min("first_fetched").alias("first_fetched"))
        first.write(merged, batch_id)
        counts = first.read().groupBy(utc_day("first_fetched").alias("day")).agg(
            F.count(F.lit(1)).alias("new_urls"))
        daily.write(counts, batch_id)

    run_available(seen, checkpoint, merge)
    return daily
