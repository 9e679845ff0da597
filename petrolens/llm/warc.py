"""Write pages as WARC archives and read such archives back.

A record longer than a segment is continued: its first part stays in the
response record, the others follow in continuation records that name the
origin and carry a segment number, the last one also the total length.  Reading
groups segments by origin, orders them by number, checks the total length and
the digest, and decodes the chunked transfer framing of the HTTP message.
Payloads that repeat are written once; the others are revisit records.
Records have ids of their own and name their page in a field, so pages without
an id and repeated pages are records like any other.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.llm.common import near, read, shared_path, stored

CRLF = "\r\n"
VERSION = "WARC/1.1"
#: Characters of a message in one segment, and records in one file: together they bound what a reader holds.
SEGMENT = 1 << 18
RECORDS = 256
#: Digests of repeated payloads that travel to every task; more are joined by shuffle.
BROADCAST_ROWS = 500_000
HTTP = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Transfer-Encoding: chunked{CRLF}{CRLF}"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32."""
    digits = F.sha1(payload)  # five hexadecimal digits hold as many bits as four of base 32
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the two line breaks that end it; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in [*fields, ("Content-Length", F.octet_length(block).cast("string"))]]
    return F.concat(F.concat_ws(CRLF, F.lit(VERSION), *lines), F.lit(CRLF * 2), block)


def page_records(pages: DataFrame, least_revisit: int = 0, segment: int = SEGMENT) -> DataFrame:
    """Text of the WARC records of ``pages``, in the column ``value``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null html is an empty
    payload, a null url leaves the target out, a null id the page.  Among pages
    with equal payloads of at least ``least_revisit`` bytes, one with the largest
    id is a response and the others revisit it.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), html.alias("html"), payload_digest(html.cast("binary")).alias("digest"))
    rows = rows.withColumn("address", F.xxhash64("url"))
    equal = rows.where(F.octet_length("html") >= least_revisit).groupBy("digest", "page_id", "address").agg(F.count("*").alias("copies"))
    newest = equal.groupBy("digest").agg(F.sum("copies").alias("pages"), F.max(F.struct("page_id", "address", "copies")).alias("newest"))
    repeated = stored(newest.where("pages > 1").select("digest", "newest"), "repeated-payloads")
    is_newest = F.col("page_id").eqNullSafe(F.col("newest.page_id")) & (F.col("address") == F.col("newest.address"))
    rows = rows.join(near(repeated, BROADCAST_ROWS), "digest", "left").withColumn("revisits", F.col("newest").isNotNull() & ~is_newest)
    if not repeated.where("newest.copies > 1").isEmpty():
        # Of equal rows that are all the newest, one keeps the payload.
        tied = F.col("newest").isNotNull() & is_newest & (F.col("newest.copies") > 1)
        copies = rows.where(tied).dropDuplicates(["digest"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("newest.copies"))))
        rows = rows.where(~tied).unionByName(copies.withColumn("revisits", F.col("copy") > 1).drop("copy"))

    # What others revisit is named by its digest, so that they can refer to it.
    response = F.concat(F.lit("urn:sha1:"), F.col("digest"))
    rows = rows.withColumn("name", F.concat(F.lit("urn:uuid:"), F.uuid())).withColumn("name", F.when(F.col("newest").isNotNull() & ~F.col("revisits"), response).otherwise(F.col("name")))
    bracketed = lambda *parts: F.concat(F.lit("<"), *parts, F.lit(">"))
    chunks = F.when(F.length("html") > 0, F.concat(F.lower(F.hex(F.octet_length("html"))), F.lit(CRLF), F.col("html"), F.lit(CRLF))).otherwise("")
    whole = F.concat(F.lit(HTTP), chunks, F.lit(f"0{CRLF}{CRLF}"))
    message = F.when(F.col("revisits"), HTTP).otherwise(whole)
    count = F.ceil(F.length("message") / segment).cast("int")
    parts = (
        rows.withColumn("message", message).withColumn("segments", count)
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("segments"))))
        .withColumn("block", F.substring(F.col("message"), (F.col("number") - 1) * segment + 1, F.lit(segment)))
    )
    first, last, alone = F.col("number") == 1, F.col("number") == F.col("segments"), F.col("segments") == 1
    fields = [
        ("WARC-Type", F.when(~first, F.lit("continuation")).when(F.col("revisits"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(first, bracketed(F.col("name"))).otherwise(bracketed(F.col("name"), F.lit(":"), F.col("number").cast("string")))),
        ("Page-ID", F.when(first, F.col("page_id").cast("string"))),
        ("WARC-Date", F.lit("2000-01-01T00:00:00Z")),
        ("WARC-Target-URI", F.col("url")),
        ("Content-Type", F.when(first, F.lit("application/http;msgtype=response"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Profile", F.when(first & F.col("revisits"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", F.when(first & F.col("revisits"), bracketed(response))),
        ("WARC-Segment-Number", F.when(~alone, F.col("number").cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(~first, bracketed(F.col("name")))),
        ("WARC-Segment-Total-Length", F.when(last & ~alone, F.octet_length("message").cast("string"))),
    ]
    return parts.select(_record(fields, F.col("block")).alias("value"))


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0, segment: int = SEGMENT) -> None:
    """Write ``pages`` as gzipped WARC files under ``path``; a failed task leaves no partial file."""
    records = page_records(pages, least_revisit, segment)
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS).text(path)


def records_in(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of every record of an archive."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            raise ValueError(f"the header of the record at byte {at} has no end")
        lines = content[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start, length = end + 4, int(fields["content-length"])
        if start + length > len(content):
            raise ValueError(f"the record at byte {at} is cut off")
        yield fields, content[start : start + length]
        at = start + length


def http_payload(message: bytes) -> bytes:
    """Body of an HTTP message, with chunked transfer framing decoded."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while at < len(body):
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        out.append(body[end + 2 : end + 2 + size])
        if len(out[-1]) < size:
            raise ValueError("a chunk is cut off")
        at = end + 2 + size + 2
    return b"".join(out)


SEGMENTS = "record string, page_id string, type string, url string, refers_to string, digest string, number int, total long, block binary"
PAYLOADS = "record string, page_id string, type string, url string, refers_to string, digest string, payload binary"


def _segments(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in SEGMENTS.split(", ")]
    for batch in files:
        for content in batch["content"]:
            rows = [
                (f.get("warc-segment-origin-id", f.get("warc-record-id")), f.get("page-id"), f["warc-type"], f.get("warc-target-uri"), f.get("warc-refers-to"), f.get("warc-payload-digest"), int(f.get("warc-segment-number", 1)), int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None, block)
                for f, block in records_in(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content)
            ]
            for i in range(0, len(rows), 64):
                part = pd.DataFrame(rows[i : i + 64], columns=columns)
                yield part.astype({"total": "Int64"})


def _payloads(records: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in records:
        payloads = []
        for row in batch.itertuples():
            numbers = [s["number"] for s in row.segments]
            message = b"".join(bytes(s["block"]) for s in row.segments)
            if numbers != list(range(1, len(numbers) + 1)) or (row.total == row.total and row.total is not None and row.total != len(message)):
                raise ValueError(f"record {row.record} lacks segments: it has numbers {numbers} and {len(message)} bytes of {row.total}")
            payload = None if row.type == "revisit" else http_payload(message)
            if payload is not None and row.digest and row.digest != "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode():
                raise ValueError(f"the payload of record {row.record} doesn't have its digest")
            payloads.append(payload)
        yield batch[["record", "page_id", "type", "url", "refers_to", "digest"]].assign(payload=payloads)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Response and revisit records of the WARC files under ``path``.

    Returns ``record``, ``page_id`` (as text), ``type``, ``url``, ``refers_to``, ``digest`` and
    ``payload`` (null for revisits, whose payload is in the record they refer
    to).  A missing segment, a wrong total length or a wrong digest is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInPandas(_segments, SEGMENTS)
    first = F.col("number") == 1
    only = lambda c: F.max(F.when(first, F.col(c))).alias(c)
    whole = segments.groupBy("record").agg(only("page_id"), only("type"), only("url"), only("refers_to"), only("digest"), F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "block"))).alias("segments"))
    return whole.where("type in ('response', 'revisit')").mapInPandas(_payloads, PAYLOADS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back and tell what each page's record holds."""
    path = shared_path(spark, "warc")
    write_archives(read(spark, folder, "pages").select("page_id", "url", "html"), path)
    records = stored(read_archives(spark, path).select(
        "record", F.col("page_id").cast("long").alias("page_id"), "refers_to", "type",
        F.octet_length("payload").cast("long").alias("bytes"), F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
    ), "records")
    # A revisit's length is that of the payload it refers to.
    origins = records.where("type = 'response'").select(F.col("record").alias("origin"), F.col("page_id").alias("origin_page"), F.col("bytes").alias("payload_bytes"))
    return records.join(origins, F.coalesce("refers_to", "record") == F.col("origin")).select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.when(F.col("type") == "revisit", F.col("origin_page")).alias("refers_to"),
    )
