"""Grouped statistics that stay bounded when one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median",
                 count_out: str | None = None, mean_out: str | None = None) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values.

    Values are first counted per (group, value) with map-side combine, so a
    task only ever sees distinct values of a group, never all of its rows.
    A running sum over those counts finds the one or two middle positions.
    ``count_out`` and ``mean_out`` add the group's row count and mean from the
    same counts, so a report needs no second pass over its input.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    ranked = counts.select(
        *groups, value, "_n",
        F.sum("_n").over(ordered).alias("_upto"),
        F.sum("_n").over(whole).alias("_total"),
    )
    low = F.floor((F.col("_total") + 1) / 2)
    high = F.floor(F.col("_total") / 2) + 1
    aggs = [((F.min(F.when(F.col("_upto") >= low, F.col(value))) +
              F.min(F.when(F.col("_upto") >= high, F.col(value)))) / 2).alias(out)]
    if count_out:
        aggs.append(F.sum("_n").alias(count_out))
    if mean_out:
        aggs.append((F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).alias(mean_out))
    return ranked.groupBy(*groups).agg(*aggs)


def top_k_per_group(counts: DataFrame, groups: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order`` itself).

    The rank filter lets Spark limit each group to ``k`` rows inside every
    task before the shuffle, so a large group never travels whole.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def share_of_total(df: DataFrame, count_col: str, out: str = "share") -> DataFrame:
    """``count_col`` divided by its sum over all rows of a small aggregated frame."""
    return df.withColumn(out, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


# Rows per bucket of the ordered scan below; the bucket table has one row per bucket.
SCAN_BUCKET_ROWS = 1_000_000


def max_before(df: DataFrame, order_col: str, value_col: str, out: str, carry: object = None) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows with a smaller integer ``order_col``.

    ``carry`` is a value that precedes every row (the running maximum of
    earlier input).  The scan is distributed: rows are cut into contiguous
    ranges of the order column, each range's maximum is taken in parallel,
    the maxima of all earlier ranges come from a small table of one row per
    range, and only the
    running maximum inside one range needs ordered rows, so no task holds more
    than one range.  One aggregate over the input sizes the ranges.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] == 0:
        return df.withColumn(out, F.lit(carry).cast(df.schema[value_col].dataType))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, -(-bounds["n"] // SCAN_BUCKET_ROWS))
    width = max(1, -(-(bounds["hi"] - bounds["lo"] + 1) // buckets))
    tagged = df.withColumn("_bucket", F.floor((F.col(order_col) - F.lit(bounds["lo"])) / F.lit(width)))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (tagged.groupBy("_bucket").agg(F.max(value_col).alias("_m"))
               .select("_bucket", F.max("_m").over(earlier).alias("_before")))
    inside = Window.partitionBy("_bucket").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    scanned = tagged.join(carried, "_bucket", "left")
    parts = [F.col("_before"), F.max(value_col).over(inside)]
    if carry is not None:
        parts.append(F.lit(carry).cast(df.schema[value_col].dataType))
    return scanned.withColumn(out, F.greatest(*parts)).drop("_bucket", "_before")
