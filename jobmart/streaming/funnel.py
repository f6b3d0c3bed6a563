"""The crawl funnel kept up to date while the fetch log and the page archive grow.

Each batch stores what its own rows say about their URLs.  An answer that arrives
late may decide its URL anew, so the number of usable URLs can also fall.  Both
inputs advance independently; each updates its own stages of the stored funnel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.functions.text import strip_url_suffix
from jobmart.operators.crawl import distinct_urls, merged_verdicts, verdicts
from jobmart.operators.tracking import page_outcomes
from jobmart.sources.streams import table_stream
from jobmart.streaming.batches import MergedLog, Versions, run_available

STAGES = ["linked", "fetched", "usable", "archived", "extracted"]
COUNTS = T.StructType([T.StructField("stage", T.StringType()), T.StructField("urls", T.LongType())])


def _outcomes_per_url(rows: DataFrame) -> DataFrame:
    return (rows.filter("url is not null").groupBy(strip_url_suffix("url").alias("url"))
            .agg(F.max("archived").alias("archived"), F.max("extracted").alias("extracted")))


def _stage_rows(urls: DataFrame, **stages) -> DataFrame:
    """One row per stage with the number of ``urls`` for which its condition holds."""
    return urls.agg(F.array(*(F.struct(F.lit(s).alias("stage"), F.count_if(held).alias("urls")) for s, held in stages.items())).alias("s")).select(F.inline("s"))


class CrawlFunnel:
    """The stored funnel below one folder, with the state that it is counted from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.counts = {part: Versions(spark, f"{root}/{part}", COUNTS) for part in ("links", "answers", "pages")}

    def set_links(self, lines: DataFrame) -> None:
        """Count the URLs of the complete link file."""
        self.counts["links"].write(distinct_urls(lines, "linked"), 0)

    def follow_answers(self, source: str, checkpoint: str, files_per_trigger: int | None = 1) -> None:
        """Take in the rows that the fetch log has gained."""
        log = table_stream(self.spark, source, files_per_trigger).select("fetch_id", "url", "attempt", "status", "fetched_at", "body")
        state = MergedLog(self.spark, f"{self.root}/verdicts", verdicts(log).schema, merged_verdicts)

        def handle(batch: DataFrame, batch_id: int) -> None:
            known = state.add(verdicts(batch), batch_id).filter("url is not null")
            urls = known.groupBy(strip_url_suffix("url").alias("url")).agg(F.max("kept").alias("kept"))
            self.counts["answers"].write(_stage_rows(urls, fetched=F.lit(True), usable=F.col("kept")), batch_id)

        run_available(log, checkpoint, handle)

    def follow_archive(self, source: str, checkpoint: str, files_per_trigger: int | None = 1) -> None:
        """Take in the lines that the page archive has gained; each page is parsed once."""
        pages = page_outcomes(table_stream(self.spark, source, files_per_trigger))
        state = MergedLog(self.spark, f"{self.root}/outcomes", pages.schema, _outcomes_per_url)

        def handle(batch: DataFrame, batch_id: int) -> None:
            urls = state.add(_outcomes_per_url(batch), batch_id)
            self.counts["pages"].write(_stage_rows(urls, archived=F.col("archived"), extracted=F.col("extracted")), batch_id)

        run_available(pages, checkpoint, handle)

    def read(self) -> DataFrame:
        """``stage`` and ``urls`` after the latest batches; a stage without URLs has 0."""
        none = self.spark.createDataFrame([(stage, 0) for stage in STAGES], COUNTS)
        return (reduce(DataFrame.unionByName, [none, *(c.read() for c in self.counts.values())])
                .groupBy("stage").agg(F.sum("urls").alias("urls")))
