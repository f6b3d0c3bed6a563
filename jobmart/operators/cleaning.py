"""Foundation and trusted layers: the cleaning steps of both sources and their merge.

Every step is a narrow projection or filter except the row ids, which need one
shuffle to number identical rows.  Sections are routed with array functions,
so the web layer has no explode-and-regroup shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.functions.keys import with_row_id
from jobmart.functions.sections import parse_sections, section_content
from jobmart.functions.text import collapse_ascii_ws
from jobmart.functions.values import deadline_label, first_dmy_date
from jobmart.schemas import (
    EXPIRED_LABEL, FEED_RENAMES, SECTION_LABELS, TRUSTED_COLUMNS, WEB_FOUNDATION_COLUMNS,
)

FEED_SOURCE = "feed"
WEB_SOURCE = "web"


def require_title(df: DataFrame, col: str = "job_title") -> DataFrame:
    """Drop rows whose title is NULL; a blank title is kept as it is."""
    return df.filter(F.col(col).isNotNull())


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns that exist; a missing column is ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def normalize_whitespace(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Collapse ASCII white-space runs and trim in every string column (or in ``cols``)."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[collapse_ascii_ws(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def apply_if_present(df: DataFrame, col: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``step`` only when ``col`` exists."""
    return df.transform(step) if col in df.columns else df


def pivot_sections(df: DataFrame, col: str = "job_description", labels: dict[str, str] = SECTION_LABELS,
                   keep_empty: bool = True) -> DataFrame:
    """One column per section label, holding the first matching section's content.

    The text is parsed once; a posting with no readable sections keeps NULL
    section columns, or is dropped when ``keep_empty`` is false.
    """
    parsed = df.withColumn("_sections", parse_sections(col))
    if not keep_empty:
        parsed = parsed.filter(F.size(F.coalesce(F.col("_sections"), F.array())) > 0)
    return (parsed.withColumns({name: section_content(F.col("_sections"), label) for label, name in labels.items()})
            .drop("_sections", col))


def normalize_deadline(df: DataFrame, col: str = "due_date", missing: str = EXPIRED_LABEL) -> DataFrame:
    """Replace the deadline text by the first real d/M/yyyy date as yyyy-MM-dd, else ``missing``."""
    return df.withColumn(col, deadline_label(first_dmy_date(col), missing))


def add_ids(df: DataFrame, source: str, with_ids: bool) -> DataFrame:
    """Stable row ids, or a NULL ``job_id`` for reports that never use it.

    Numbering identical rows needs a shuffle over whole rows; a report that
    does not read ``job_id`` skips it and keeps column pruning.
    """
    if with_ids:
        return with_row_id(df, source)
    return df.select(F.lit(None).cast("string").alias("job_id"), *[c for c in df.columns if c != "job_id"])


def clean_feed(raw: DataFrame, with_ids: bool = True) -> DataFrame:
    """Feed foundation layer: drop untitled rows, add a stable ``job_id``, rename to canonical names."""
    titled = require_title(raw)
    return rename_columns(add_ids(titled, FEED_SOURCE, with_ids), FEED_RENAMES)


def clean_web(raw: DataFrame, keep_empty: bool = True, with_ids: bool = True) -> DataFrame:
    """Web foundation layer: untitled rows dropped, ids, white space, six section columns, deadline."""
    titled = require_title(raw)
    with_ids = add_ids(titled, WEB_SOURCE, with_ids)
    cleaned = normalize_whitespace(with_ids, [c for c in with_ids.columns if c != "job_id"])
    cleaned = apply_if_present(cleaned, "job_description", lambda d: pivot_sections(d, keep_empty=keep_empty))
    cleaned = apply_if_present(cleaned, "due_date", normalize_deadline)
    ordered = [c for c in WEB_FOUNDATION_COLUMNS if c in cleaned.columns]
    return cleaned.select(*ordered, *[c for c in cleaned.columns if c not in ordered])


def web_sections(raw: DataFrame, *keep: str) -> DataFrame:
    """Every description section of the rows of :func:`clean_web`: ``job_id``, ``position``, ``title``, ``content`` and the columns ``keep``."""
    rows = normalize_whitespace(add_ids(require_title(raw), WEB_SOURCE, True), ["job_description", *keep])
    return (rows.select("job_id", *keep, F.posexplode(parse_sections("job_description")).alias("position", "s"))
            .select("job_id", "position", "s.title", "s.content", *keep))


def align_schema(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` in order, with a typed NULL for each one that is missing."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def build_trusted(feed: DataFrame, web: DataFrame) -> DataFrame:
    """Union by name of both foundation layers; the web ``url`` becomes ``url_job``."""
    web_aligned = align_schema(rename_columns(web, {"url": "url_job"}), TRUSTED_COLUMNS)
    feed_aligned = align_schema(feed, TRUSTED_COLUMNS)
    return feed_aligned.unionByName(web_aligned)
