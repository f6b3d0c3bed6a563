"""New posting links, emitted once each as the link file grows.

The links emitted so far are the stream's memory: a batch emits the links
whose stripped text no earlier batch emitted, with the smallest line that
holds them.  The emitted links are stored per batch, so they survive
restarts and a replayed batch compares against the same earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.operators.crawl import read_links
from jobmart.sources.streams import table_stream
from jobmart.streaming.batches import BatchLog, run_available

EMITTED = T.StructType([T.StructField("url", T.StringType()), T.StructField("line_no", T.LongType())])


def link_dedupe(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_trigger: int | None = 1) -> BatchLog:
    """Emit each link the first time it appears; returns the log of emitted links."""
    links = read_links(table_stream(spark, source, files_per_trigger)).select("url", "line_no")
    emitted = BatchLog(spark, root, EMITTED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("url").agg(F.min("line_no").alias("line_no"))
        earlier = emitted.read(before=batch_id).select("url").hint("merge")  # grows with the link file: not to be broadcast
        emitted.write(firsts.join(earlier, "url", "left_anti"), batch_id)

    run_available(links, checkpoint, handle)
    return emitted
