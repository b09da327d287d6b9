"""WARC archives in which repeated payloads are stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: A record ends with two line breaks after its block.
RECORD_END = CRLF + CRLF
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Up to this many repeated payloads, their digests and first keys (some 100
#: bytes each) go to every task; beyond it payloads are shuffled to them.
MOST_BROADCAST_DIGESTS = 500_000
RECORDS = "type string, record_id string, refers_to_id string, url string, source_key string, digest string, payload_bytes long, payload string"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits are four base32 digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * n + 1, 5), 16, 32), 4, "0") for n in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(digest: Column, key: Column) -> Column:
    """A record's URN, which follows from its payload and key."""
    digits = F.md5(F.concat_ws(":", digest, key.cast("string")))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


def originals(headers: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """The original of every payload that several records hold.

    ``headers`` has ``digest``, ``key`` and ``payload_bytes``; the result has
    ``digest`` and ``first_key``, the smallest key, for payloads of at least
    ``min_payload_bytes``. Null keys come last.
    """
    return (
        headers.where(F.col("payload_bytes") >= min_payload_bytes)
        .groupBy("digest").agg(F.min("key").alias("first_key"), F.count("*").alias("records"))
        .where("records > 1").drop("records")
    )


def header_value(value: Column) -> Column:
    """Text made safe for a header line: no control characters or spaces."""
    return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\x00-\x20\x7F]", "%20")


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(CRLF))


def warc_record(date: str) -> Column:
    """The record of a row, without its end; a revisit carries no payload."""
    revisit = F.col("revisit")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}"), _line("Content-Type", "text/html; charset=utf-8"),
        _line("Content-Length", F.col("payload_bytes").cast("string")), F.lit(CRLF),
    )
    body = F.when(revisit, "").otherwise(F.col("payload"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    urn = lambda key: F.concat(F.lit("<"), record_id(F.col("digest"), F.col(key)), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn("key")),
        _line("WARC-Date", date),
        _line("WARC-Target-URI", header_value(F.col("url"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(_line("WARC-Refers-To", urn("first_key")), _line("WARC-Profile", PROFILE))).otherwise(""),
        F.when(F.col("key").isNotNull(), _line("WARC-Source-Key", header_value(F.col("key")))).otherwise(""),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", length.cast("string")),
        F.lit(CRLF), http, body,
    )


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
    date: str = "1970-01-01T00:00:00Z", min_payload_bytes: int = 0, records_per_archive: int = 10_000,
) -> None:
    """Write one record per page to gzip archives under ``path``.

    A payload that several pages hold is written once, as the response of the
    smallest key; the others become revisit records with fresh headers that
    refer to it. Payloads below ``min_payload_bytes`` are always written.
    Null payloads are empty. Rows without a key come last and have no source
    key; rows that repeat the original's key and payload are responses too.

    Only headers are shuffled, by payload digest. The pages are then read
    again and meet the digests that repeat.
    """
    captured = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).withColumn("digest", sha1_base32(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    repeated = originals(captured.select("digest", "key", "payload_bytes"), min_payload_bytes)
    if repeated.count() <= MOST_BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    found = captured.join(repeated.withColumn("repeated", F.lit(True)), "digest", "left")
    revisit = F.col("repeated").isNotNull() & ~F.col("key").eqNullSafe(F.col("first_key"))
    (
        found.withColumn("revisit", revisit).select(warc_record(date).alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_archive).text(path)
    )


def read_records(archive: bytes, with_payload: bool) -> Iterator[dict]:
    """The records of one gzip archive, with digests taken from their payloads."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(archive))
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        http, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(len(RECORD_END))
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(http.rpartition(b"Content-Length: ")[2])
        if fields["WARC-Type"] == "response":
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        yield {
            "type": fields["WARC-Type"], "record_id": fields["WARC-Record-ID"], "refers_to_id": fields.get("WARC-Refers-To"),
            "url": fields["WARC-Target-URI"], "source_key": fields.get("WARC-Source-Key"), "digest": digest,
            "payload_bytes": size, "payload": payload.decode() if with_payload else None,
        }


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    A revisit has no payload of its own; ``refers_to_id`` names the response
    that holds it. Each archive is read by one task.
    """
    schema = spark.createDataFrame([], RECORDS).schema
    names = [f.name for f in schema]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
        for batch in batches:
            for archive in batch.column(0):
                rows: list[dict] = []
                for record in read_records(archive.as_py(), with_payload):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return archives.mapInArrow(parse, schema)


def with_originals(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the source key of the response that a revisit names."""
    responses = records.where("type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("source_key").alias("refers_to")).distinct()
    return records.join(responses, "refers_to_id", "left")
