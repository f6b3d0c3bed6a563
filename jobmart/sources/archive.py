"""The page archive: JSON Lines records ``{"url": ..., "html": ...}``, one per download.

Lines are parsed with Spark's JSON reader in PERMISSIVE mode.  A line that is
not a JSON object is kept as a reject with its reason instead of being
skipped, so nothing is lost silently; a missing key is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.schemas import ARCHIVE_RECORD

MALFORMED = "malformed"
NO_HTML = "html_missing"
_CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])


def parse_lines(lines: DataFrame, line_col: str = "line", schema: T.StructType = ARCHIVE_RECORD) -> DataFrame:
    """Each archive line with the record's fields and ``error`` ('malformed' or NULL).

    Other columns of ``lines`` (line number, fetch time) pass through; the raw
    line is dropped.
    """
    keep = [c for c in lines.columns if c != line_col]
    record = F.from_json(F.col(line_col), _with_corrupt(schema), _PARSE_OPTIONS)
    parsed = lines.select(*keep, record.alias("_r"))
    bad = F.col("_r").isNull() | F.col("_r")[_CORRUPT].isNotNull()
    return parsed.select(
        *keep,
        *[F.when(~bad, F.col("_r")[f.name]).alias(f.name) for f in schema.fields],
        F.when(bad, F.lit(MALFORMED)).alias("error"),
    )


def split_pages(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages, rejects): rows with ``error`` NULL, and the others."""
    return parsed.filter(F.col("error").isNull()), parsed.filter(F.col("error").isNotNull())


def read_archive_files(spark: SparkSession, path: str, schema: T.StructType = ARCHIVE_RECORD) -> DataFrame:
    """JSON Lines files of the archive, parsed; malformed lines come back with ``error``."""
    raw = spark.read.schema(_with_corrupt(schema)).options(**_PARSE_OPTIONS).json(path)
    bad = F.col(_CORRUPT).isNotNull()
    return raw.select(*[F.when(~bad, F.col(f.name)).alias(f.name) for f in schema.fields],
                      F.when(bad, F.lit(MALFORMED)).alias("error"))


def mark_pages(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``error`` also set to 'html_missing' where a record has NULL html."""
    reason = F.coalesce(F.col("error"), F.when(F.col("html").isNull(), F.lit(NO_HTML)))
    return parsed.withColumn("error", reason)


def page_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages with HTML, rejects): a parsed line with NULL html is rejected as 'html_missing'."""
    marked = mark_pages(parsed)
    return marked.filter(F.col("error").isNull()), marked.filter(F.col("error").isNotNull())


def archive_record(url: Column | str, html: Column | str) -> Column:
    """The JSON text of one archive record (Unicode written unescaped)."""
    u = F.col(url) if isinstance(url, str) else url
    h = F.col(html) if isinstance(html, str) else html
    return F.to_json(F.struct(u.alias("url"), h.alias("html")), {"ignoreNullFields": "false"})
