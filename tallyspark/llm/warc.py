"""Web captures as WARC 1.1 archives: writing them, reading any, and joining the records of a capture.

A capture is three records: the request, the response and metadata about it.
The request and the metadata name the response they are concurrent to. A
payload that an earlier capture holds already is not stored again; a revisit
record refers to that response instead.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.stage import staged

RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target string, "
          "payload_digest string, fields map<string, string>, payload binary, payload_bytes long, payload_sha1 string")
_NOT_IN_HEADERS = r"[\x00-\x20\x7F]"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, path: str, captures_per_file: int = 2000) -> None:
    """Write each row of ``page_id, url, html`` as a capture into gzipped archives in the new folder ``path``.

    Of equal payloads the one with the smallest ``page_id`` is the response and
    the others revisit it, also among repeated rows. Null ids come last, a null
    html is an empty payload. The metadata record holds the ``page_id``. Other columns are ignored.
    """
    digest = F.pandas_udf(lambda texts: texts.map(lambda t: payload_digest(t.encode())), "string")
    html = F.coalesce("html", F.lit(""))
    rows = staged(pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("string").alias("page_id"),
                               F.struct(F.col("page_id").isNull(), "page_id").alias("order"),
                               F.regexp_replace(F.coalesce("url", F.lit("")), _NOT_IN_HEADERS, "").alias("url"),
                               html.alias("html"), digest(html).alias("digest")), "archive-pages", "zstd")
    first = rows.groupBy("digest").agg(F.min(F.struct("order", "row")).alias("first")).select("digest", F.col("first.row").alias("original"))
    run = uuid.uuid4().hex
    name = lambda row, kind: F.regexp_replace(F.md5(F.concat_ws("-", F.lit(run), row, F.lit(kind))),
                                              "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    held = rows.join(first, "digest").withColumn("id", name(F.col("row"), "capture"))
    same = F.col("row") == F.col("original")

    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    about = F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("url"))
    near = F.concat(F.lit("\r\nWARC-Concurrent-To: "), F.col("id"))
    checked = F.concat(about, F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"))
    revisit = F.concat(checked, F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                      "\r\nWARC-Refers-To: "), name(F.col("original"), "capture"))
    records = F.array(
        _record("request", name(F.col("row"), "request"), F.concat(about, near), F.lit("GET / HTTP/1.1\r\n\r\n")),
        F.when(same, _record("response", F.col("id"), checked, F.concat(head, "html"))).otherwise(
            _record("revisit", F.col("id"), revisit, head)),
        _record("metadata", name(F.col("row"), "metadata"), F.concat(about, near),
                F.concat(F.lit("page-id: "), F.coalesce("page_id", F.lit("")), F.lit("\r\n"))))
    held.select(F.explode(records)).write.option("maxRecordsPerFile", 3 * captures_per_file).text(
        path, compression="gzip", lineSep="\r\n\r\n")


def _record(kind: str, name: Column, fields: Column, block: Column) -> Column:
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: "), name, F.lit("\r\nWARC-Date: "), date,
                    fields, F.lit("\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, plain or gzipped, with the columns of ``RECORD``.

    The payload is the block without its HTTP head. ``fields`` holds the
    header fields of the HTTP head or of the metadata, in lower case.
    ``payload_digest`` is what the record claims, ``payload_bytes`` and
    ``payload_sha1`` are measured on the payload it holds. A file is
    unpacked piece by piece, so a task holds its packed bytes and one record.
    """
    def parse(batches):
        for batch in batches:
            for content in batch.content:
                rows = []
                for row in _records(content):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pd.DataFrame(rows)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def _unpacked(content: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """The bytes of a plain file or of all members of a gzipped one."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    while content:
        member = zlib.decompressobj(31)
        while not member.eof and content:
            yield member.decompress(content, step)
            content = member.unconsumed_tail or member.unused_data
            if not member.eof and not content:
                yield member.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {k.strip().decode("utf-8", "replace").lower(): v.strip().decode("utf-8", "replace") for k, colon, v in lines if colon}


def _records(content: bytes) -> Iterator[dict]:
    data = bytearray()
    pieces = _unpacked(content)

    def upto(ready) -> bool:
        while not ready():
            piece = next(pieces, None)
            if piece is None:
                return False
            data.extend(piece)
        return True

    while upto(lambda: len(data) > 4):
        while data[:1] in (b"\r", b"\n"):  # blank lines between records
            del data[:1]
        if not upto(lambda: b"\r\n\r\n" in data):
            break
        end = data.index(b"\r\n\r\n") + 4
        warc = _fields(bytes(data[:end]))
        size = int(warc["content-length"])
        upto(lambda: len(data) >= end + size)
        block = bytes(data[end:end + size])
        del data[:end + size]
        head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (block, b"", b"")
        yield {"record_id": warc.get("warc-record-id"), "type": warc.get("warc-type"),
               "concurrent_to": warc.get("warc-concurrent-to"), "refers_to": warc.get("warc-refers-to"),
               "target": warc.get("warc-target-uri"),
               "payload_digest": re.sub("^sha1:", "", warc["warc-payload-digest"]) if "warc-payload-digest" in warc else None,
               "fields": _fields(head), "payload": payload, "payload_bytes": len(payload), "payload_sha1": payload_digest(payload)}


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id, target, response, requests, metadata``.

    ``response`` is the response or revisit record with the remaining columns of
    ``records``; drop the payload from those to leave it behind. Requests and
    metadata meet it under the id they are concurrent to, as arrays in the order
    of their ids, which are empty if there are none. All records are read once.
    """
    main = F.col("type").isin("response", "revisit")
    rest = [c for c in records.columns if c not in ("record_id", "concurrent_to", "target")]
    one = lambda wanted, value: F.min_by(F.when(wanted, value), F.when(wanted, F.col("record_id")))
    # Maps can't be sorted, so their entries are.
    side = lambda kind: F.transform(F.sort_array(F.collect_list(F.when(F.col("type") == kind, F.struct(
        "record_id", F.map_entries("fields").alias("fields"))))), lambda r: F.struct(r["record_id"], F.map_from_entries(r["fields"]).alias("fields")))
    capture = F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture")
    return records.groupBy(capture).agg(
        one(main, F.col("target")).alias("target"), one(main, F.struct(*rest)).alias("response"), side("request").alias("requests"), side("metadata").alias("metadata")
    ).where("response IS NOT NULL").withColumnRenamed("capture", "record_id")


def capture_digests(captures: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each capture.

    The size and digest of a stored payload are those of its bytes, a revisit names both in its headers.
    """
    stored = F.col("response.type") == "response"
    named = F.get("metadata", F.lit(0))["fields"]["page-id"]
    page_id = F.when(named != "", named).cast("long")
    thin = captures.select(
        "record_id", page_id.alias("page_id"), F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("to"),
        F.when(stored, F.col("response.payload_bytes")).otherwise(F.col("response.fields")["content-length"]).cast("long").alias("payload_bytes"),
        F.when(stored, F.col("response.payload_sha1")).otherwise(F.col("response.payload_digest")).alias("payload_digest"))
    thin = staged(thin, "archive-captures")
    targets = thin.select(F.col("record_id").alias("to"), F.col("page_id").alias("refers_to"))
    return thin.join(targets, "to", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
