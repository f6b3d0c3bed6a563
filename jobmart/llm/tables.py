"""Helpers that the corpus operators share: stored steps, checked broadcasts, text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.session import fresh_dir, ship_package
from jobmart.sources.layers import remove_layer

#: Rows of two numbers that each executor may hold as a broadcast table (about 100 MB).
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Texts that go to a Python worker at a time; a few thousand long ones would fill its memory.
BATCH_ROWS = 1000


def stored(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS, folder: str | None = None) -> DataFrame:
    """Write a step's result to the shared work folder, or below ``folder``, and read it back.

    Later steps then read files instead of repeating the work, a lost executor
    costs only its own tasks, and the planner knows the table's size.  While it is
    written, Arrow batches hold at most ``batch_rows`` rows; afterwards its shuffle
    files go, since the stored table replaces them, and the session's own settings
    are put back.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = f"{folder}/{name}" if folder else fresh_dir(spark, name)
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
                "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession, name: str) -> Iterator[Callable[..., DataFrame]]:
    """A :func:`stored` whose tables are removed when the block ends.

    What the block returns must have been stored outside it.
    """
    folder = fresh_dir(spark, name)
    try:
        yield partial(stored, folder=folder)
    finally:
        remove_layer(spark, folder)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``rows`` rows; else leave the join to shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
