"""Jobs over the daily deliveries of feed postings and company profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.deliveries import delivery_report, profiles_asof
from jobmart.plans.inputs import feed_foundation, table
from jobmart.session import fresh_dir
from jobmart.sources.layers import read_layer, write_layer

#: Names of deliveries that carry their day.
DATED_DELIVERY = r"^batch-([0-9]{4}-[0-9]{2}-[0-9]{2})\z"


def gate_deliveries(rows: DataFrame, delivery: str, root: str) -> DataFrame:
    """Store ``rows`` of sound deliveries as ``passed`` and those of broken ones as ``held`` below ``root``; return the stored report."""
    report = read_layer(rows.sparkSession, write_layer(delivery_report(rows, delivery), f"{root}/report"))
    broken = report.filter("broken").select(delivery).distinct()
    write_layer(rows.join(broken, delivery, "left_anti").select(rows.columns), f"{root}/passed")
    write_layer(rows.join(broken, delivery, "left_semi").select(rows.columns), f"{root}/held")
    return report


def gate_feed_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Size and blank values of every feed delivery against those before it; broken deliveries are held back."""
    return gate_deliveries(table(spark, base, "feed_postings"), "source_batch", fresh_dir(spark, "feed_gate"))


def postings_company_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each feed posting with the company profile known on the day of its delivery."""
    day = F.try_to_date(F.regexp_extract("source_batch", DATED_DELIVERY, 1), "yyyy-MM-dd")
    postings = feed_foundation(spark, base).select("job_id", "url_job", "company_name", day.alias("day"))
    return profiles_asof(postings, table(spark, base, "company_loads")).select(
        "job_id", "url_job", "company_name", "loaded_at", "profiles", "known_scale", "known_field")


# Reference SQL (DuckDB dialect, input tables as views under their names).

# Rows and blank values per feed delivery and column, against the seven deliveries before.
DELIVERY_REPORT_SQL = r"""
WITH cells AS (
  SELECT source_batch, column_name, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE v IS NULL OR regexp_full_match(v, '[\s\x{0B}\x{85}\p{Z}]*')) AS blanks
  FROM (SELECT source_batch, COLUMNS(* EXCLUDE source_batch)::VARCHAR FROM feed_postings)
       UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE source_batch)))
  GROUP BY ALL
),
compared AS (
  SELECT *, blanks / rows AS share, MAX(blanks / rows) OVER before AS usual_share, MIN(rows) OVER before AS least
  FROM cells
  WINDOW before AS (PARTITION BY column_name ORDER BY source_batch ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
judged AS (SELECT *, coalesce(share >= 0.1 AND share > 2 * usual_share, false) AS jumped FROM compared)
SELECT source_batch, column_name, rows, blanks, share, usual_share, jumped,
       bool_or(jumped OR coalesce(2 * rows < least, false)) OVER (PARTITION BY source_batch) AS broken
FROM judged
"""
