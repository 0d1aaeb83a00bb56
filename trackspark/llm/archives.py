"""Legacy ARC archives converted to WARC, with repeated payloads stored once.

ARC files hold a version block and then records of one header line each, whose fields depend on
the version, followed by as many bytes as the line declares. The converter reads them in tasks,
gives each record a WARC identifier, timestamp, type and digests, and writes WARC files with
Spark's own text writer, so any file system that Spark knows will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.session import job_dir
from trackspark.sources.workers import ship_package

#: Fields of an ARC record's header line, by version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: How the URL of a version block starts.
VERSION_URL = "filedesc://"
#: Records written to one file.
FILE_RECORDS = 5_000
#: An ARC file is written in so many chunks, each full at so many bytes or at its share of the records.
FILE_CHUNKS, CHUNK_BYTES = 50, 1 << 20
#: Payload bytes handed on at a time.
BATCH_BYTES = 8 << 20

RECORD = ("url string, ip string, date string, mime string, http binary, payload binary, "
          "payload_bytes bigint, digest string, key string")
WARC_RECORD = ("id string, type string, url string, date string, digest string, refers_to string, "
               "payload_bytes bigint, key string")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def unpacked(content: bytes) -> bytes:
    """The file's bytes; gzip members, one or many, are inflated."""
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out) if out else content


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP headers (with the empty line) and entity; a body without HTTP status has no headers."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    end = body.find(b"\r\n\r\n")
    return (body, b"") if end < 0 else (body[:end + 4], body[end + 4:])


def header_value(http: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(.*?)\r?$", http)
    return found[1].decode("utf-8", "replace") if found else None


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file, or of several joined together, without their version blocks.

    Every version block sets the fields of the records after it. Blank lines between records are skipped; a header line that does not fit the version, or a
    length beyond the end, raises ValueError.
    """
    at, fields = 0, None
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        if end < 0 or not line[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}")
        size, at = int(line[-1]), end + 1
        body = content[at:at + size]
        if len(body) < size:
            raise ValueError(f"ARC record at byte {at} declares {size} bytes, {len(body)} are left")
        at += size
        if fields is None or line[0].startswith(VERSION_URL):
            fields = ARC_FIELDS[body.split(b" ", 1)[0].decode()]
            continue
        if len(line) != len(fields):
            raise ValueError(f"ARC header line has {len(line)} fields, not {len(fields)}")
        yield dict(zip(fields, line)) | {"body": body}


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one WARC file."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {k.strip().lower(): v.strip() for k, v in (x.split(":", 1) for x in lines[1:])}
        size = int(head["content-length"])
        yield head, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for r in rows:
        held.append(r)
        size += 500 + len(r.get("payload") or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arc_row(r: dict, key_header: str, whole: bool) -> dict:
    http, payload = split_http(r["body"])
    return {"url": r["url"], "ip": r["ip"], "date": r["date"], "mime": r["type"], "http": http if whole else None,
            "payload": payload if whole else None, "payload_bytes": len(payload), "digest": sha1_base32(payload),
            "key": header_value(http, key_header)}


def read_arc(spark: SparkSession, path: str, key_header: str = "X-Archive-Key", whole: bool = True) -> DataFrame:
    """One row per record of the ARC files in ``path``; ``key`` is the value of an HTTP header.

    Without ``whole``, HTTP headers and payload stay null and only their digests are read.
    """
    ship_package(spark)
    schema = pa.schema([(n, {"binary": pa.binary(), "bigint": pa.int64()}.get(t, pa.string()))
                        for n, t in (c.split() for c in RECORD.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column(0):
                yield from _batches((_arc_row(r, key_header, whole) for r in arc_records(unpacked(content.as_py()))), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def read_warc(spark: SparkSession, path: str, key_header: str = "X-Archive-Key") -> DataFrame:
    """One row per record of the WARC files in ``path``, digests worked out from the stored bytes.

    A revisit holds no payload: its digest is the one it declares, its length that of its HTTP
    headers.
    """
    ship_package(spark)
    schema = pa.schema([(n, pa.int64() if t == "bigint" else pa.string()) for n, t in (c.split() for c in WARC_RECORD.split(", "))])

    def row(head: dict[str, str], block: bytes) -> dict:
        http, payload = split_http(block)
        revisit = head["warc-type"] == "revisit"
        return {"id": head["warc-record-id"], "type": head["warc-type"], "url": head.get("warc-target-uri"), "date": head["warc-date"],
                "digest": head["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
                "refers_to": head.get("warc-refers-to"), "key": header_value(http, key_header),
                "payload_bytes": int(header_value(http, "Content-Length") or 0) if revisit else len(payload)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column(0):
                yield from _batches((row(*r) for r in warc_records(unpacked(content.as_py()))), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, WARC_RECORD)


def _record_id(key: Column) -> Column:
    """A name-based identifier of a key and its payload: the same record gets the same one in every run."""
    h = F.sha1(F.concat_ws(" ", F.coalesce(key, F.lit("")), "digest").cast("binary"))
    part = lambda a, n: F.substring(h, a, n)
    return F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-5"), part(14, 3), F.lit("-a"), part(18, 3),
                    F.lit("-"), part(21, 12), F.lit(">"))


def _warc_date(date: Column) -> Column:
    """``yyyyMMddHHmmss`` as the WARC timestamp; a shorter date means the start of its year, month or day."""
    digits = F.substring(F.regexp_replace(date, r"\D", ""), 1, 14)
    full = F.concat(digits, F.substring(F.lit("00000101000000"), F.length(digits) + 1, F.lit(14)))
    return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def convert_arc(spark: SparkSession, arc: str, warc: str, min_payload: int = 0, key_type: str = "bigint") -> None:
    """Writes the records of the ARC files in ``arc`` as WARC files into the new folder ``warc``.

    Of records with equal payloads of at least ``min_payload`` bytes the one with the smallest key
    (read as ``key_type``) is the response; the others become revisits that name it and keep only
    their HTTP headers. Smaller payloads are always responses. Records that repeat the smallest key
    are responses too; those without a key revisit any that has one. Only digests and keys are
    grouped; payloads of large groups are spread by Spark's skew join.
    """
    key = F.col("key").try_cast(key_type)
    first = (read_arc(spark, arc, whole=False).where(F.col("payload_bytes") >= min_payload)
             .groupBy("digest").agg(F.min(key).alias("first")))
    rows = read_arc(spark, arc).join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(key) & (F.col("payload_bytes") >= min_payload)
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.col("key"))), line("WARC-Date", _warc_date(F.col("date"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", _record_id(F.col("first").cast("string"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        line("Content-Type", F.when(F.length("http") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # The text writer copies the bytes as they are; its line separator ends each record.
    (rows.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS)
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(warc))


def write_arc(records: DataFrame, path: str, version: str = "1") -> None:
    """Writes ``url, date, mime, body`` rows as ARC files of version 1 or 2 into the new folder ``path``.

    Blanks and control characters of a URL are percent-encoded, as is the first letter of one that
    would pass for a version block; a null one is written as ``-``. A file takes at most
    ``FILE_RECORDS`` records, and ``FILE_CHUNKS`` times ``CHUNK_BYTES`` and a record.
    """
    ship_package(records.sparkSession)
    fields = " ".join({"url": "URL", "ip": "IP-address", "date": "Archive-date", "type": "Content-type", "status": "Result-code",
                       "checksum": "Checksum", "location": "Location", "offset": "Offset", "filename": "Filename",
                       "length": "Archive-length"}[f] for f in ARC_FIELDS[version])
    between = b" 200 - - 0 -" if version == "2" else b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = lambda: pa.RecordBatch.from_arrays([pa.array([b"\n".join(held)], pa.binary())], ["value"])
        held, size, n, chunks = [], 0, 0, 0
        for b in batches:
            for url, date, mime, body in zip(*(c.to_pylist() for c in b.columns)):
                if not held and chunks % FILE_CHUNKS == 0:
                    block = f"{version} 0 trackspark\n{fields}\n".encode()
                    held.append(b"%s 0.0.0.0 %s text/plain%s %d\n%s" % (f"{VERSION_URL}records.arc".encode(), date.encode(), between, len(block), block))
                url = re.sub(rf"[\x00-\x20\x7f]|^f(?={VERSION_URL[1:]})", lambda m: f"%{ord(m[0]):02X}", url or "-").encode()
                held.append(b"%s 0.0.0.0 %s %s%s %d\n%s" % (url, date.encode(), mime.encode(), between, len(body), body))
                size, n = size + len(held[-1]), n + 1
                if size >= CHUNK_BYTES or n >= FILE_RECORDS // FILE_CHUNKS:
                    yield chunk()
                    held, size, n, chunks = [], 0, 0, chunks + 1
        if held:
            yield chunk()

    # A new file starts after as many rows as the version blocks are apart.
    (records.select("url", "date", "mime", F.col("body").cast("binary")).mapInArrow(run, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", FILE_CHUNKS)
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path))


def payload_digests(spark: SparkSession, arc: str, min_payload: int = 0) -> DataFrame:
    """Converts the ARC files in ``arc`` and reads the WARC files back.

    Returns ``page_id`` (the records' keys), ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``, the key of a revisit's response.
    """
    warc = job_dir(spark, "warc")
    convert_arc(spark, arc, warc, min_payload)
    found = read_warc(spark, warc).checkpoint()
    target = found.where("type = 'response'").select(F.col("id").alias("refers_to"), F.col("key").alias("to")).distinct()
    return found.join(target, "refers_to", "left").select(
        F.col("key").try_cast("bigint").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(F.col("type") == "revisit", F.col("to").try_cast("bigint")).alias("refers_to"))
