"""Web archives in WARC format with an index of byte ranges.

Every task writes one archive of its own, each record a gzip member, and
returns an index row per record: file, offset, length, URL and digest.  Readers
start from the index: they sort the selected records by file and offset, join
neighbouring byte ranges and fetch each joined range with one read.

A payload that occurs again is stored once; the other records revisit it.
Archives are opened through Arrow's file systems (local or shared folders,
HDFS, S3, GCS).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import read_table, stored
from jobmart.session import fresh_dir, ship_package

#: Payloads below this size are always stored whole.
REVISIT_BYTES = 100
#: Byte ranges closer than this are fetched together, up to ``READ_BYTES`` at a time.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Records of one stretch of an archive are read by one task.
STRETCH_BYTES = 16 << 20

INDEX = "record_id long, url string, payload_digest string, file string, offset long, length long"
RECORD = ("record_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload string")


def first_copies(pages: DataFrame) -> DataFrame:
    """Each page with its payload's digest and, for a repeated payload, the page that holds it.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty).  Of pages with
    equal payloads of at least ``REVISIT_BYTES``, the smallest id is the holder;
    ``refers_to`` names it on the others.  Repeated page ids stay as rows,
    each with its own payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).alias("size"))
    holders = (hashed.filter(F.col("size") >= REVISIT_BYTES).groupBy("payload_digest")
               .agg(F.min("page_id").alias("holder"), F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    revisits = (hashed.join(holders, "payload_digest").filter(F.col("page_id") != F.col("holder"))
                .select("page_id", "payload_digest", F.col("holder").alias("refers_to")).distinct())
    return (pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
            .join(stored(revisits, "revisits"), ["page_id", "payload_digest"], "left"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: header lines, an empty line, the HTTP answer, two line ends."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http += b"Content-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    address = " ".join((url or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {address}",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages as WARC records below ``folder`` and return the stored index of byte ranges.

    ``pages`` has the columns of :func:`first_copies`.  A task that runs again
    writes a new file; the index names only files of tasks that finished.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, at, file = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if stream is None:
                    system, path = _open(file)
                    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    stream = system.open_output_stream(path, compression=None)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                record = _record(row["page_id"], row["url"], row["payload"].encode(), row["payload_digest"], row["refers_to"])
                packed = packer.compress(record) + packer.flush()
                stream.write(packed)
                index.append((row["page_id"], row["url"], row["payload_digest"], file, at, len(packed)))
                at += len(packed)
            if index:
                names = ["record_id", "url", "payload_digest", "file", "offset", "length"]
                kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index), kinds)], names)
        if stream is not None:
            stream.close()

    rows = pages.select(F.col("page_id").cast("long"), "url", "payload", "payload_digest", F.col("refers_to").cast("long"))
    return stored(rows.mapInArrow(write, INDEX), "archive-index")


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    size = int(http.rpartition(b"Content-Length: ")[2])
    whole = fields["WARC-Type"] == "response"
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"), size,
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload.decode() if whole else None)


def _joined(ranges: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (file, offset, length) ranges into (file, start, end, members) for one read each."""
    run: list[tuple[int, int]] = []
    name, start, end = "", 0, 0
    for file, offset, length in ranges:
        if run and (file != name or offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield name, start, end, run
            run = []
        if not run:
            name, start = file, offset
        run.append((offset, length))
        end = offset + length
    if run:
        yield name, start, end, run


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point to; select rows of the index first to read only these.

    ``payload`` is null for a revisit; its size and digest are those of the payload it revisits.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for file, start, end, members in _joined(list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))):
                system, path = _open(file)
                with system.open_input_file(path) as source:
                    data = source.read_at(end - start, start)
                records = [_parse(zlib.decompress(data[o - start : o - start + n], 31)) for o, n in members]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names)

    ranges = (index.select("file", "offset", "length").withColumn("stretch", F.expr(f"offset div {STRETCH_BYTES}"))
              .repartition("file", "stretch").sortWithinPartitions("file", "offset"))
    return ranges.drop("stretch").mapInArrow(read, RECORD)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list each page's record."""
    index = write_archives(first_copies(read_table(spark, folder, "pages")), fresh_dir(spark, "archives"))
    records = read_records(index)
    whole = F.col("record_type") == "response"
    return records.select(
        F.col("record_id").alias("page_id"),
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
