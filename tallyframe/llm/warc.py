"""Write web pages to WARC archives that hold each payload once, and read them back.

Only headers are compared to find equal payloads.  The first page with a payload
is written as a response; every later one becomes a revisit record, which names
that response in place of the payload.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table

# What ends a block of headers and, in an archive, every record.
GAP = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:record:"
# Headers of one payload are spread over so many groups before they meet.
SALTS = 64
BATCH_BYTES = 1 << 24


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base32, as archives state it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four digits of base 32.
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(id, digest, origin)`` of each header whose payload another one has with a smaller id.

    ``headers`` has ``id``, ``url``, ``size`` and ``digest``; ``origin`` is the
    ``id`` and ``url`` of the first.  Payloads under ``min_bytes`` and headers
    without an id are left out.
    """
    payload, salted = ["digest", "size"], ["digest", "size", "salt"]
    headers = headers.where((F.col("size") >= min_bytes) & F.col("id").isNotNull()).withColumn(
        "salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    parts = headers.groupBy(*salted).agg(F.min(F.struct("id", "url")).alias("first"), F.count("*").alias("copies"))
    repeated = parts.groupBy(*payload).agg(F.min("first").alias("origin"), F.sum("copies").alias("copies")).where("copies > 1")
    origins = parts.select(*salted).join(repeated.select(*payload, "origin"), payload)
    found = headers.join(origins, salted).where("id <> origin.id")
    return found.groupBy("id", "digest").agg(F.min("origin").alias("origin"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks are escaped."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def _record_id(key: Column) -> Column:
    return F.concat(F.lit(f"<{ID_PREFIX}"), F.url_encode(key.cast("string")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` to gzip archives in ``folder``.

    Null payloads are empty.  Rows without an id are responses that nothing
    refers to.  Rows that repeat an id with the same payload are records alike.
    """
    body = F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit(""))
    pages = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
                         body.alias("payload"), F.octet_length(body).alias("size"), payload_digest(body).alias("digest"))
    found = pages.join(find_revisits(pages.drop("payload"), min_bytes), ["id", "digest"], "left")
    revisit = F.col("origin").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(GAP))
    content = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    now = F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(_record_id(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        "WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": _record_id(F.col("origin.id")),
        "WARC-Refers-To-Target-URI": F.col("origin.url"),
        "WARC-Profile": F.when(revisit, PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(content).cast("string"),
    }
    record = F.concat(F.lit("WARC/1.1"), *[_header(n, v) for n, v in headers.items()], F.lit(GAP), content)
    found.select(record).write.option("lineSep", GAP).option("compression", "gzip").text(folder)


def _fields(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _records(chunks: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and content of each record in the chunks of archives, in order.

    Chunks are what lies between the gaps of a file.  Contents may hold gaps
    too, so only the stated lengths tell where a record ends.
    """
    gap, last, held, headers = GAP.encode(), None, bytearray(), None
    for path, chunk in chunks:
        if path != last:
            last, held, headers = path, bytearray(), None
        held += chunk
        held += gap
        while True:
            if headers is None:
                end = held.find(gap)
                if end < 0:
                    break
                headers = _fields(bytes(held[:end]))
                del held[:end + len(gap)]
            size = int(headers.get("content-length", 0))
            if len(held) < size + len(gap):
                break
            yield headers, bytes(held[:size])
            del held[:size + len(gap)]
            headers = None


_COLUMNS = {"record_id": "warc-record-id", "type": "warc-type", "url": "warc-target-uri",
            "refers_to": "warc-refers-to", "digest": "warc-payload-digest"}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*[(c, pa.string()) for c in _COLUMNS], ("size", pa.int64()), ("payload", pa.binary())])
    chunks = (pair for b in batches for pair in zip(b.column("path").to_pylist(), b.column("chunk").to_pylist(), strict=True))
    rows, weight = [], 0
    for headers, content in _records(chunks):
        http, _, payload = content.partition(GAP.encode())
        size = int(_fields(http).get("content-length", len(payload)))
        rows.append({c: headers.get(name) for c, name in _COLUMNS.items()} | {
            "size": size, "payload": None if headers.get("warc-type") == "revisit" else payload})
        weight += len(payload) + 1000
        if weight > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, weight = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of gzip archives: ``id``, ``type``, ``url``, ``refers_to``, ``digest``, ``size``, ``payload``.

    ``size`` and ``digest`` are those of the full payload; a revisit has no
    ``payload`` of its own, but that of the record it refers to.  An archive is
    read by one task, record by record.  Records with an id of another kind
    have a null ``id``.
    """
    chunks = spark.read.option("lineSep", GAP).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("chunk"))
    parsed = chunks.mapInArrow(_parse, ", ".join([f"{c} string" for c in _COLUMNS] + ["size long", "payload binary"]))
    key = lambda c: F.url_decode(F.nullif(F.regexp_extract(c, f"^<{ID_PREFIX}(.*)>$", 1), F.lit("")))
    return parsed.select(key("record_id").alias("id"), "type", "url", key("refers_to").alias("refers_to"),
                         F.regexp_replace("digest", "^sha1:", "").alias("digest"), "size", "payload")


def run_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records found in the archives.

    Sizes and digests of responses are those of the payload read back.
    """
    target = fresh_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), target)
    found = read_archives(spark, target)
    return found.select(
        F.col("id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "size").alias("payload_bytes"),
        F.coalesce(payload_digest(F.col("payload")), "digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"), "url")
