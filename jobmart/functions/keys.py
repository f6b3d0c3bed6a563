"""Stable keys: attribute hashes for dimension members and row ids for layer rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one identical group numbered by a single task; larger groups are split.
ROW_ID_CHUNK = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """32 hex characters from a tuple of values.

    Each value is hashed on its own and NULL becomes '-', so NULL and '' give
    different keys and the key is the same on every run, in any engine with md5.
    """
    parts = [F.coalesce(F.md5(_col(c).cast("string")), F.lit("-")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def with_row_id(df: DataFrame, source: str, key: str | None = None, id_col: str = "job_id") -> DataFrame:
    """Prefix ``id_col``: an id that is distinct for every row and the same on every run.

    With a unique ``key`` column the id is a hash of the source and the key.
    Without one, identical rows are counted (one shuffle with map-side
    combine) and numbered 0..n-1, and the id hashes the row with its number.
    Identical rows cannot be told apart, so the result is the same on every run
    whatever the partitioning.  Numbering is split into chunks of
    ``ROW_ID_CHUNK`` rows so that a group holding a large share of all rows
    does not land in one task.
    """
    prefix = F.lit(f"{source}-")
    data = df.drop(id_col) if id_col in df.columns else df
    cols = data.columns
    if key is not None:
        return data.select(F.concat(prefix, F.md5(F.concat_ws("|", F.lit(source), F.col(key).cast("string")))).alias(id_col), *cols)

    groups = data.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_row_hash", surrogate_key(*cols))

    def ids(ordinal: Column) -> Column:
        return F.concat(prefix, F.md5(F.concat_ws("|", F.col("_row_hash"), ordinal.cast("string")))).alias(id_col)

    small = (groups.filter(F.col("_copies") <= ROW_ID_CHUNK)
             .withColumn("_ordinal", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)))
             .select(ids(F.col("_ordinal")), *cols))
    chunk = F.lit(ROW_ID_CHUNK).cast("bigint")
    large = (groups.filter(F.col("_copies") > ROW_ID_CHUNK)
             .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_copies") / chunk) - 1)))
             .repartition("_row_hash", "_chunk")
             .withColumn("_ordinal", F.explode(F.sequence(
                 F.col("_chunk") * chunk, F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk) - 1)))
             .select(ids(F.col("_ordinal")), *cols))
    return small.unionByName(large)
