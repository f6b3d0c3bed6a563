"""Extraction from a table of pages: posting records and listing links.

Parsing HTML is the one step Spark's built-ins cannot express (``xpath``
needs well-formed XML), so it runs in Python over Arrow batches with
``mapInArrow``: each task parses the pages of its own partition, and the
output keeps the input's partitioning.  Every other step around it stays in
the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.functions import html as H
from jobmart.schemas import (
    BOX_LABELS, EXTRACTED_TEXT_COLUMNS, LISTING_LINK_CLASS, PAGE_BOX_CLASS, PAGE_BOX_LABEL_CLASS,
    PAGE_BOX_VALUE_CLASS, PAGE_COMPANY_FIELDS, PAGE_DEADLINE_CLASS, PAGE_SECTION_CLASS, PAGE_SECTION_CONTENT_CLASS,
    PAGE_SECTION_TITLE_TAG, PAGE_TITLE_CLASS, SECTION_TYPE,
)
from jobmart.session import ship_package

EXTRACT_FAILED = "extract_failed"
# Pages that a Python worker holds as text and parsed fields at a time.
PAGES_AT_A_TIME = 200
_SECTION_ARROW = pa.list_(pa.struct([("title", pa.string()), ("content", pa.string())]))


def posting_record(page: str) -> dict:
    """Title, info boxes, deadline, description sections and company fields of one page.

    An absent element gives NULL; a page without description blocks gives an
    empty section list.  The last box whose label is routed wins, even
    without a value.
    """
    root = H.parse(page)
    record: dict = {c: None for c in EXTRACTED_TEXT_COLUMNS}
    record["job_title"] = H.text_ends(H.first(root, H.is_class(PAGE_TITLE_CLASS)))
    record["due_date"] = H.text_ends(H.first(root, H.is_class(PAGE_DEADLINE_CLASS)))
    for box in H.all_matching(root, H.is_class(PAGE_BOX_CLASS, "div")):
        label_el = H.first(box, H.is_class(PAGE_BOX_LABEL_CLASS, "div"))
        if label_el is None:
            continue
        target = BOX_LABELS.get(H.text_ends(label_el))
        if target is not None:
            record[target] = H.text_ends(H.first(box, H.is_class(PAGE_BOX_VALUE_CLASS, "div")))
    sections = []
    for block in H.all_matching(root, H.is_class(PAGE_SECTION_CLASS, "div")):
        title = H.text_nodes(H.first(block, H.is_tag(PAGE_SECTION_TITLE_TAG)))
        content = H.text_nodes(H.first(block, H.is_class(PAGE_SECTION_CONTENT_CLASS, "div")))
        if title and content:
            sections.append({"title": title, "content": content})
    record["sections"] = sections
    for column, (outer, inner) in PAGE_COMPANY_FIELDS.items():
        record[column] = H.text_nodes(H.first_within(root, H.is_class(outer), H.is_class(inner)))
    return record


def _rejected(reason: str) -> dict:
    record: dict = {c: None for c in EXTRACTED_TEXT_COLUMNS + ["sections"]}
    record["error"] = reason
    return record


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces, so that a worker's memory doesn't grow with the rows of a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_A_TIME):
            yield batch.slice(start, PAGES_AT_A_TIME)


def _posting_batches(batches: Iterator[pa.RecordBatch], html_col: str,
                     error_col: str | None = None) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        keep = [name for name in batch.schema.names if name not in (html_col, error_col)]
        columns: dict[str, list] = {c: [] for c in EXTRACTED_TEXT_COLUMNS + ["sections", "error"]}
        prior = batch.column(error_col).to_pylist() if error_col else [None] * batch.num_rows
        for page, known in zip(batch.column(html_col).to_pylist(), prior):
            if known is not None:
                record = _rejected(known)
            else:
                try:
                    record = posting_record(page)
                    record["error"] = None
                except Exception as exc:  # a page the parser cannot read becomes a reject
                    record = _rejected(f"{EXTRACT_FAILED}: {type(exc).__name__}")
            for c in columns:
                columns[c].append(record[c])
        arrays = [batch.column(c) for c in keep]
        arrays += [pa.array(columns[c], pa.string()) for c in EXTRACTED_TEXT_COLUMNS]
        arrays.append(pa.array(columns["sections"], _SECTION_ARROW))
        arrays.append(pa.array(columns["error"], pa.string()))
        yield pa.RecordBatch.from_arrays(arrays, names=keep + EXTRACTED_TEXT_COLUMNS + ["sections", "error"])


def _extracted_schema(pages: DataFrame, html_col: str, error_col: str | None) -> T.StructType:
    keep = [f for f in pages.schema.fields if f.name not in (html_col, error_col)]
    return T.StructType(keep + [T.StructField(c, T.StringType()) for c in EXTRACTED_TEXT_COLUMNS]
                        + [T.StructField("sections", SECTION_TYPE), T.StructField("error", T.StringType())])


def extract_postings(pages: DataFrame, html_col: str = "html") -> tuple[DataFrame, DataFrame]:
    """(postings, rejects) from rows holding a page's HTML.

    The HTML column is replaced by the extracted fields; other columns pass
    through.  Pages whose parse raises become rejects with a reason.
    """
    ship_package(pages.sparkSession)
    if "error" in pages.columns:
        pages = pages.drop("error")
    out = _extracted_schema(pages, html_col, None)
    extracted = pages.mapInArrow(lambda it: _posting_batches(it, html_col), out)
    return (extracted.filter(F.col("error").isNull()).drop("error"),
            extracted.filter(F.col("error").isNotNull()))


def extract_marked(rows: DataFrame, html_col: str = "html", error_col: str = "error") -> DataFrame:
    """Every row with the extracted fields and one ``error`` column, in a single pass.

    A row that arrives with an error keeps it and is not parsed; a page whose
    parse raises gets the extraction error.  Postings are the rows whose
    ``error`` is NULL.  Streams use this form, so that one scan of a batch
    yields both postings and rejects.
    """
    ship_package(rows.sparkSession)
    out = _extracted_schema(rows, html_col, error_col)
    return rows.mapInArrow(lambda it: _posting_batches(it, html_col, error_col), out)


def _link_batches(batches: Iterator[pa.RecordBatch], html_col: str, outer_class: str) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        keep = [name for name in batch.schema.names if name != html_col]
        take: list[int] = []
        positions: list[int] = []
        hrefs: list[str] = []
        for row, page in enumerate(batch.column(html_col).to_pylist()):
            if page is None:
                continue
            for pos, href in enumerate(H.links_within(H.parse(page), outer_class)):
                take.append(row)
                positions.append(pos)
                hrefs.append(href)
        index = pa.array(take, pa.int64())
        arrays = [batch.column(c).take(index) for c in keep]
        arrays += [pa.array(positions, pa.int32()), pa.array(hrefs, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + ["pos", "href"])


def extract_links(pages: DataFrame, html_col: str = "html", outer_class: str = LISTING_LINK_CLASS) -> DataFrame:
    """One row per non-empty ``href`` of an anchor below an element of class ``outer_class``.

    ``pos`` numbers the links of a page from 0 in document order; links are
    neither resolved nor deduplicated.  Other columns pass through.
    """
    ship_package(pages.sparkSession)
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out = T.StructType(keep + [T.StructField("pos", T.IntegerType()), T.StructField("href", T.StringType())])
    return pages.mapInArrow(lambda it: _link_batches(it, html_col, outer_class), out)
