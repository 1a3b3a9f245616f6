"""Web archives (WARC): pages written as records by Spark, and a data source that reads them.

Pages with equal payloads are stored once; the others are revisit records that refer to it.  Spark's
text writer makes the archives, with the blank lines that end a record as its line separator.  The
source ``warc`` plans partitions of whole files, applies pushed filters to a record's headers, and skips
the payload of records that a filter drops or a schema without ``payload`` doesn't want.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith)
from pyspark.sql.types import StructType

from ledgerloom.session import fresh_location

from .batches import table

LEAST_BYTES = 0
PARTITION_BYTES = 64_000_000
BATCH_BYTES = 8_000_000
ID = "urn:x-page:"
HEADERS = ("record_type string, record_id string, target_uri string, date string, payload_digest string, "
           "refers_to string, payload_bytes long")
RECORDS = f"{HEADERS}, payload binary"
NAMES = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
         "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: ten hexadecimal digits make eight characters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzipped archives in ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest id is the response
    and the others revisit it; repeated rows of that page are responses too.  NULL html is an empty
    payload, a NULL id ranks lowest and a NULL url is empty.
    """
    spark = pages.sparkSession
    own = (pages.select(F.col("page_id").cast("long").alias("page_id"),
                        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
           .withColumn("digest", base32_sha1(F.col("html").cast("binary")))
           .withColumn("bytes", F.octet_length("html")))
    # written, so that Spark knows its size and the pages needn't be shuffled where it is small
    repeated = fresh_location(spark, "repeated-payloads")
    (own.where(F.col("bytes") >= least_bytes).groupBy("digest")
     .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
     .write.parquet(repeated))
    found = own.join(spark.read.parquet(repeated), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")) \
        & (F.col("bytes") >= least_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def uri(page: str) -> Column:
        return F.concat(F.lit(f"<{ID}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), uri("page_id"), F.lit(f"\r\nWARC-Date: {now}\r\nWARC-Target-URI: "),
        F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: "), uri("original"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit("\r\n\r\n"), block)
    found.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").text(path)


def storage_of(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location; Spark's names for S3 (s3a, s3n) are unknown to Arrow, which has s3."""
    scheme, colon, rest = uri.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else uri)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to a blank one, by lower-case name."""
    out = {}
    for line in iter(stream.readline, b""):
        name, colon, value = line.decode("utf-8", "replace").strip("\r\n").partition(":")
        if not colon:
            break
        out[name.lower()] = value.strip()
    return out


def passes(test: Filter, record: dict[str, str | None]) -> bool:
    value = record[test.attribute[0]]
    if isinstance(test, EqualTo):
        return value is not None and value == test.value
    if isinstance(test, In):
        return value is not None and value in test.value
    if isinstance(test, StringStartsWith):
        return value is not None and value.startswith(test.value)
    return value is not None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.filters = path, schema.names, []
        self.kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over comparisons of header fields with constants."""
        for test in filters:
            if isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith)) and test.attribute[0] in NAMES:
                self.filters.append(test)
            else:
                yield test

    def partitions(self) -> Sequence[Files]:
        """Whole files, small ones together."""
        store, path = storage_of(self.path)
        info = store.get_file_info(path)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        out, size = [], PARTITION_BYTES
        for file in sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if size + file.size > PARTITION_BYTES:
                out.append(Files([]))
                size = 0
            out[-1].paths.append(file.path)
            size += file.size
        return out or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = storage_of(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for record in self.records(gzip.open(file) if path.endswith(".gz") else io.BufferedReader(file)):
                    rows.append(record)
                    size += 200 + len(record.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield self.batch(rows)
                        rows, size = [], 0
        if rows:
            yield self.batch(rows)

    def batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(c) for r in rows], self.kinds.get(c, pa.string())) for c in self.columns],
            names=self.columns)

    def records(self, stream: io.BufferedReader) -> Iterator[dict]:
        for line in iter(stream.readline, b""):
            if not line.startswith(b"WARC/"):
                continue  # the blank lines between records
            own = headers(stream)
            left = int(own["content-length"])
            record = {c: own.get(name) for c, name in NAMES.items()}
            wanted = all(passes(f, record) for f in self.filters)
            if wanted and {"payload", "payload_bytes"} & {*self.columns}:
                if own.get("content-type", "").startswith("application/http"):
                    start = stream.tell()
                    stream.readline()
                    http = headers(stream)
                    left -= stream.tell() - start
                    record["payload_bytes"] = int(http.get("content-length", left))
                else:
                    record["payload_bytes"] = left
                if "payload" in self.columns and record["record_type"] != "revisit":
                    record["payload"] = stream.read(left)
                    left = 0
            while left > 0:
                left -= len(stream.read(min(left, 1 << 20))) or left
            if wanted:
                yield record


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema of fewer columns reads only those."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


def read_archives(spark: SparkSession, path: str, schema: str = RECORDS) -> DataFrame:
    """The records of the archives in ``path``; turns on filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages after a round trip through archives: payload size and digest, and what revisits what."""
    path = fresh_location(spark, "archives")
    write_archives(table(spark, root, "pages"), path)
    page = F.regexp_extract("record_id", rf"{ID}(-?\d+)", 1)
    original = F.regexp_extract("refers_to", rf"{ID}(-?\d+)", 1)
    stored = F.col("payload").isNotNull()
    return read_archives(spark, path).select(
        F.when(page != "", page.cast("long")).alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(
            F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", F.when(original != "", original.cast("long")).alias("refers_to"))
