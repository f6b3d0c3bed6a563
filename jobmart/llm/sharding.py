"""Shuffle a corpus that exceeds memory and deal it into shards of equal row counts.

Pass one scatters the records uniformly over buckets that fit a task's memory.
Pass two shuffles each bucket by Fisher-Yates and writes it.  The buckets, one
after the other, are a uniform random order of the corpus; shards are equal
stretches of that order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from jobmart.llm.tables import read_table, stored

#: Text bytes of a bucket; a task holds one bucket and its shuffled copy.
BUCKET_BYTES = 32 << 20
SHARDS = 16
#: Rows of a written batch.
BATCH_ROWS = 1000


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17, text_col: str = "text",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` in random order, with ``shard`` and ``slot`` (its place there, from 0).

    Shards differ by one row at most.  A record's bucket follows from a seeded
    hash of its row number, not of its content, so repeated rows, equal keys
    and nulls spread like any others.  ``docs`` should read a stored table: its
    rows then keep their numbers when a lost task runs again.  Columns named
    ``shard`` or ``slot`` in the input are replaced.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.octet_length(text_col) + F.lit(64))).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    kept = docs.columns

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        bucket = TaskContext.get().partitionId()
        table = pa.Table.from_batches(rows)
        order = np.arange(table.num_rows)
        np.random.default_rng([seed, bucket]).shuffle(order)
        for at in range(0, len(order), BATCH_ROWS):
            part = table.take(pa.array(order[at : at + BATCH_ROWS]))
            n = part.num_rows
            yield from (part.append_column("_bucket", pa.array(np.full(n, bucket, np.int32)))
                        .append_column("_place", pa.array(np.arange(at, at + n))).combine_chunks().to_batches())

    scattered = (docs.withColumn("_number", F.monotonically_increasing_id())
                 .withColumn("_scatter", F.xxhash64(F.lit(seed), "_number")).drop("_number")
                 .repartition(buckets, "_scatter").select(*kept))
    schema = StructType([*docs.schema.fields, StructField("_bucket", IntegerType()), StructField("_place", LongType())])
    written = stored(scattered.mapInArrow(shuffled, schema), "shuffled")

    sizes = written.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    starts = stored(sizes.select("_bucket", (F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")).alias("_start"),
                                 F.sum("_rows").over(Window.partitionBy()).alias("_total")), "bucket-starts")
    place = F.col("_start") + F.col("_place")
    shard = F.expr(f"(_at * {shards}) div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (written.join(starts, "_bucket").withColumn("_at", place).withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_at") - first).select(*kept, "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 shards of equal row counts, with its size and checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
