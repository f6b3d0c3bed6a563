"""Checks on daily deliveries: does one look like those before it?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.text import is_blank

#: A delivery is compared with so many before it.
PREDECESSORS = 7
#: A column jumps if its share of blank values is at least this and more than ``JUMP`` times the usual one.
LEAST_SHARE, JUMP = 0.1, 2
#: A delivery of fewer rows than this part of the smallest predecessor is broken.
LEAST_ROWS = 0.5


def delivery_report(rows: DataFrame, delivery: str) -> DataFrame:
    """Size and blank values of each delivery and column, compared with the deliveries before.

    Deliveries are ordered by their name in ``delivery``.  NULL, empty and white
    space count as blank.  Broken deliveries stay among the predecessors of later
    ones, so no verdict depends on another, and the first is never broken.  One
    pass over ``rows`` counts everything; the comparison sees only the counts.
    """
    columns = [c for c in rows.columns if c != delivery]
    counts = rows.groupBy(delivery).agg(F.count(F.lit(1)).alias("rows"), F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull() | is_blank(F.col(c).cast("string"))).alias("blanks"))
        for c in columns)).alias("cells"))
    before = Window.partitionBy("column_name").orderBy(delivery).rowsBetween(-PREDECESSORS, -1)
    compared = (counts.select(delivery, "rows", F.inline("cells")).withColumn("share", F.col("blanks") / F.col("rows"))
                .withColumns({"usual_share": F.max("share").over(before), "_least": F.min("rows").over(before)}))
    jumped = F.coalesce((F.col("share") >= LEAST_SHARE) & (F.col("share") > JUMP * F.col("usual_share")), F.lit(False))
    small = F.coalesce(F.col("rows") < LEAST_ROWS * F.col("_least"), F.lit(False))
    return (compared.withColumn("jumped", jumped)
            .withColumn("broken", F.max(F.col("jumped") | small).over(Window.partitionBy(delivery)))
            .select(delivery, "column_name", "rows", "blanks", "share", "usual_share", "jumped", "broken"))


def profiles_asof(postings: DataFrame, loads: DataFrame, day: str = "day") -> DataFrame:
    """``postings`` with the company profile of the last full load before the end of their ``day`` (UTC).

    Adds ``loaded_at`` of that load, the number of distinct ``profiles`` that it
    holds for the company, and ``known_scale`` and ``known_field`` if that is one.
    Days meet loads on a time line that has one row for each, never row by row.
    """
    ends = postings.filter(F.col(day).isNotNull()).select(F.unix_micros(F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + 86400)).alias("at"), day).distinct()
    times = loads.filter("loaded_at is not null").select(F.unix_micros("loaded_at").alias("at"), "loaded_at").distinct()
    line = ends.withColumn("loaded_at", F.lit(None).cast("timestamp")).unionByName(times.withColumn(day, F.lit(None).cast("date")))
    # A load at the very end of a day belongs to the next: days sort first.
    earlier = Window.orderBy("at", F.col(day).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loaded = line.withColumn("loaded_at", F.last("loaded_at", ignorenulls=True).over(earlier)).filter(F.col(day).isNotNull()).select(day, "loaded_at")
    profile = F.struct("company_overview", "company_scale", "company_field")
    known = (loads.filter("company_name is not null").select("loaded_at", "company_name", profile.alias("p")).distinct()
             .groupBy("loaded_at", "company_name").agg(F.count(F.lit(1)).alias("profiles"), F.first("p").alias("p")))
    single = F.col("profiles") == 1
    return (postings.join(loaded, day, "left").join(known, ["loaded_at", "company_name"], "left")
            .withColumns({"known_scale": F.when(single, F.col("p.company_scale")), "known_field": F.when(single, F.col("p.company_field")),
                          "profiles": F.coalesce("profiles", F.lit(0))}).drop("p"))
