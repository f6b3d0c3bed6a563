"""The daily full reload: feed CSV and page archive to an audited, published star.

Steps, each writing one or more layers:

1. ``raw/feed``: the feed CSV landed as strings.
2. ``extracted``: archive lines parsed and extracted; rejects kept with reasons.
3. ``web_csv``: extracted postings exported as the crawler's CSV (skipped when empty).
4. ``raw/web``: the web CSV landed as strings.
5. ``foundation/feed`` and ``foundation/web``: the cleaned sources.
6. ``trusted``: both sources merged.
7. ``star``: five dimensions, then the fact.
8. ``audit``: the warehouse rules; a violation stops the run before publishing.
9. ``published``: one row that names the delivery whose star is current.

Each delivery, known by its inputs, keeps all its layers in a folder of its own,
``root/deliveries/<id>``.  Publishing a star only names its delivery, so dimensions
and fact change together, and an earlier delivery can be restored at any time.

Every layer write is all-or-nothing, ids and keys are hashes of the data,
and a finished layer carries ``_SUCCESS``.  A run stopped at any point is
restarted with the same ``root``: finished layers are reused, unfinished ones
are rewritten from scratch, and the result equals an uninterrupted run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.operators import star
from jobmart.operators.audit import assert_clean, audit_star
from jobmart.operators.cleaning import build_trusted, clean_feed, clean_web
from jobmart.operators.extract import extract_marked
from jobmart.plans.crawl import export_web_csv_to
from jobmart.schemas import FACT_TABLE, FEED_HEADERS, FEED_RAW_COLUMNS, STAR_TABLES, WEB_RAW_COLUMNS
from jobmart.sources import archive as A
from jobmart.sources.csvfiles import read_csv
from jobmart.sources.layers import is_complete, list_files, path_exists, read_layer, write_layer


def land_csv(spark: SparkSession, csv_path: str, columns: list[str], headers: dict[str, str] | None = None,
             required: bool = True) -> DataFrame:
    """A header CSV (quoted multi-line fields, doubled quotes) as ``columns`` of strings.

    A missing file or column raises, so that a failed delivery never replaces a
    good layer.  Only a file that isn't ``required`` may be missing and gives no rows.
    """
    if not path_exists(spark, csv_path):
        if required:
            raise FileNotFoundError(f"no CSV at {csv_path}")
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    raw = read_csv(spark, csv_path, multiline=True, headers=headers)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{csv_path} lacks the columns {', '.join(missing)}")
    return raw.select(*[F.col(c).cast("string") for c in columns])


def ingest_feed_raw(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Land the feed CSV as the raw feed layer: 19 string columns, values unchanged."""
    return read_layer(spark, write_layer(land_csv(spark, csv_path, FEED_RAW_COLUMNS, FEED_HEADERS), out))


def ingest_web_raw(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Land the crawler's web CSV as the raw web layer: 11 string columns, values unchanged."""
    return read_layer(spark, write_layer(land_csv(spark, csv_path, WEB_RAW_COLUMNS), out))


class DailyLoad:
    """The daily reload below ``root``, and the star that its latest delivery published there.

    A delivery is known by its inputs.  Loaded again with the same inputs, it goes on
    from the layers it has finished; other inputs make another delivery.

    ``on_step`` is called with each step's name once its layers are complete,
    for progress reporting.  ``publish`` receives the tables of each star that becomes
    current, to copy them to a database for example.
    """

    def __init__(self, spark: SparkSession, root: str, on_step: Callable[[str], None] | None = None,
                 publish: Callable[[dict[str, DataFrame]], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_step = on_step or (lambda name: None)
        self.publish = publish
        self.delivery: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/deliveries/{self.delivery}/{name}"

    def layer(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The layer ``name`` of this delivery, built and written only when it isn't finished yet."""
        if not is_complete(self.spark, self.path(name)):
            write_layer(build(), self.path(name))
        return read_layer(self.spark, self.path(name))

    def run(self, feed_csv: str, archive_lines: DataFrame) -> DataFrame:
        """Load a delivery, publish its star and return the fact."""
        spark = self.spark
        lines_seen = archive_lines.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*archive_lines.columns))).first()
        inputs = [feed_csv, sorted(list_files(spark, feed_csv).items()), tuple(lines_seen)]
        self.delivery = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
        raw_feed = self.layer("raw/feed", lambda: land_csv(spark, feed_csv, FEED_RAW_COLUMNS, FEED_HEADERS))
        self.on_step("raw_feed")

        lines = self.layer("extracted/lines", lambda: extract_marked(A.mark_pages(A.parse_lines(archive_lines))))
        postings = self.layer("extracted/postings", lambda: lines.filter(F.col("error").isNull()).drop("error"))
        self.layer("extracted/rejects", lambda: lines.filter(F.col("error").isNotNull())
                   .select("line_no", "url", "error"))
        self.on_step("extracted")

        if not is_complete(spark, self.path("web_csv")):
            export_web_csv_to(postings, self.path("web_csv"))
        self.on_step("web_csv")

        raw_web = self.layer("raw/web", lambda: land_csv(spark, self.path("web_csv"), WEB_RAW_COLUMNS, required=False))
        self.on_step("raw_web")

        feed = self.layer("foundation/feed", lambda: clean_feed(raw_feed))
        web = self.layer("foundation/web", lambda: clean_web(raw_web))
        self.on_step("foundation")

        trusted = self.layer("trusted", lambda: build_trusted(feed, web))
        self.on_step("trusted")

        built = star.build_star(trusted)
        for name in STAR_TABLES:
            self.layer(f"star/{name}", lambda name=name: built[name])
        self.on_step("star")
        return self.restore(self.delivery)[FACT_TABLE]

    def star_of(self, delivery: str) -> dict[str, DataFrame]:
        """The star tables that a finished delivery keeps."""
        folder = f"{self.root}/deliveries/{delivery}/star"
        if not all(is_complete(self.spark, f"{folder}/{name}") for name in STAR_TABLES):
            raise LookupError(f"no finished delivery {delivery} below {self.root}")
        return {name: read_layer(self.spark, f"{folder}/{name}") for name in STAR_TABLES}

    def restore(self, delivery: str) -> dict[str, DataFrame]:
        """Audit the star of a kept delivery and make it the current one.

        An unknown delivery, or one that breaks a warehouse rule, raises and leaves the current star in place.
        """
        tables = self.star_of(delivery)
        report = f"{self.root}/deliveries/{delivery}/audit"
        assert_clean(read_layer(self.spark, write_layer(audit_star(tables), report)))
        self.on_step("audit")
        if self.publish is not None:
            self.publish(tables)
        write_layer(self.spark.createDataFrame([(delivery,)], "delivery string"), f"{self.root}/published")
        self.on_step("published")
        return tables

    def published(self) -> dict[str, DataFrame]:
        """The current star."""
        return self.star_of(read_layer(self.spark, f"{self.root}/published").first()["delivery"])
