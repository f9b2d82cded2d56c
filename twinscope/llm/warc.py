"""Deduplicated WARC archives: repeated payloads become revisit records.

Only headers (key, digest, size) are shuffled to find repeated payloads. Each
later capture of a payload is written as a revisit that refers to the first
one, so the archives hold every payload once; reading joins the revisits to
their originals again.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this many bytes are written again: a revisit record would save nothing.
SMALLEST_SHARED = 100

RECORDS_PER_ARCHIVE = 10_000

#: What the revisit profile of the WARC 1.1 standard is called.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ID = re.compile(rb"<urn:page:(-?\d*)>")

RECORDS = "key long, record_type string, refers_to long, url string, date string, digest string, payload string"


def _lines(*lines: Column | str) -> Column:
    """Header lines, each ended by CRLF; null ones are left out."""
    parts = [F.lit(line) if isinstance(line, str) else line for line in lines]
    return F.concat(*(F.coalesce(F.concat(part, F.lit("\r\n")), F.lit("")) for part in parts))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def find_revisits(headers: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """The captures whose payload an earlier one has, with that original's key and URL.

    ``headers`` has ``key``, ``url``, ``digest`` and ``size``. Of equal payloads
    of at least ``smallest`` bytes the least key is the original; repeated rows
    of the original are originals too.
    """
    shared = headers.where((F.col("size") >= smallest) & F.col("key").isNotNull())
    originals = (
        shared.groupBy("digest")
        .agg(F.min(F.struct("key", "url")).alias("original"), F.max("key").alias("last"))
        .where("last > original.key")
        .select("digest", "original")
    )
    return (
        shared.select("key", "digest")
        .join(originals, "digest")
        .where("key > original.key")
        .select("key", "digest", "original")
        .distinct()
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record for each row into gzipped WARC files in the new ``folder``.

    ``date`` (``2024-01-31T00:00:00Z``) goes into the fresh headers. A null
    payload is empty; a null URL has no ``WARC-Target-URI``, and line breaks in
    a URL are percent-encoded; rows with a null key are responses. Other columns
    are not read, and an empty table gives archives without records.
    """
    safe_url = F.regexp_replace(F.regexp_replace(F.col(url), "\r", "%0D"), "\n", "%0A")
    captures = pages.select(F.col(key).cast("long").alias("key"), safe_url.alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    captures = captures.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    revisits = find_revisits(captures.drop("payload"))
    http = F.concat(
        _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", _field("Content-Length", F.col("size").cast("string"))),
        F.lit("\r\n"),
    )
    known = F.col("original").isNotNull()
    block = F.concat(http, F.when(known, "").otherwise(F.col("payload")))
    original = F.col("original")
    head = _lines(
        "WARC/1.1",
        _field("WARC-Type", F.when(known, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("key"))),
        f"WARC-Date: {date}",
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(known, f"WARC-Profile: {PROFILE}"),
        F.when(known, _field("WARC-Refers-To", _record_id(original.key))),
        F.when(known, _field("WARC-Refers-To-Target-URI", original.url)),
        F.when(known, f"WARC-Refers-To-Date: {date}"),
        "Content-Type: application/http;msgtype=response",
        _field("Content-Length", F.octet_length("block").cast("string")),
    )
    # two CRLFs end a record; the writer adds the second one
    record = F.concat(head, F.lit("\r\n"), "block", F.lit("\r\n"))
    (
        captures.join(revisits, ["key", "digest"], "left")
        .withColumn("block", block)
        .select(record.alias("value"))
        .write.options(lineSep="\r\n", compression="gzip", maxRecordsPerFile=records_per_archive)
        .text(folder)
    )


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one gzipped archive, one at a time."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as archive:
        while version := archive.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"a record should begin here, not {version[:40]!r}")
            fields = {}
            while (line := archive.readline()) not in (b"\r\n", b""):
                name, _, value = line.partition(b":")
                fields[name.lower()] = value.strip()
            block = archive.read(int(fields[b"content-length"]))
            if archive.read(4) != b"\r\n\r\n":
                raise ValueError("a record is longer than its header says")
            own, original = (_ID.fullmatch(fields.get(name, b"")) for name in (b"warc-record-id", b"warc-refers-to"))
            kind = fields[b"warc-type"].decode()
            yield {
                "key": int(own[1]) if own and own[1] else None,
                "record_type": kind,
                "refers_to": int(original[1]) if original and original[1] else None,
                "url": fields[b"warc-target-uri"].decode() if b"warc-target-uri" in fields else None,
                "date": fields[b"warc-date"].decode(),
                "digest": fields[b"warc-payload-digest"].decode().removeprefix("sha256:"),
                "payload": None if kind == "revisit" else block.partition(b"\r\n\r\n")[2].decode(),
            }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records in the archives of a folder; revisits have a null payload."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("key", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [(name, pa.string()) for name in ("url", "date", "digest", "payload")]
        )
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    held += len(row["payload"] or "")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Measure each record's payload, a revisit's by its original response.

    Adds ``payload_bytes`` and ``payload_digest`` and drops the payload, so only
    headers move. A revisit whose original is missing has neither.
    """
    measured = records.withColumns({"_bytes": F.octet_length("payload").cast("long"), "_digest": F.sha2("payload", 256)}).drop("payload")
    originals = measured.where("record_type = 'response' and key is not null").select(
        F.col("key").alias("refers_to"), F.struct("_bytes", "_digest").alias("_original")
    )
    wanted = measured.where("refers_to is not null").select("refers_to").distinct()
    originals = originals.join(wanted, "refers_to", "left_semi").dropDuplicates(["refers_to"])
    # responses refer to nothing, so only revisits are joined
    joined = measured.where("refers_to is not null").join(originals, "refers_to", "left")
    joined = joined.unionByName(measured.where("refers_to is null"), allowMissingColumns=True)
    return joined.select(
        "key",
        "record_type",
        "refers_to",
        "url",
        "date",
        F.coalesce("_bytes", "_original._bytes").alias("payload_bytes"),
        F.coalesce("_digest", "_original._digest").alias("payload_digest"),
    )
