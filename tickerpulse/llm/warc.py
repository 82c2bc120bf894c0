"""Web pages as WARC archives: write them, and read them back whole.

Large records are written in segments (a first record and continuations), bodies in
chunked transfer framing, and a payload seen before as a revisit of its first capture.
The reader groups segments by the identifier of their first record, orders them by
number, checks the stated total length and undoes the framing.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.store import stored

END = b"\r\n\r\n"
SEGMENT = "record_id string, kind string, origin_id string, number int, total long, refers_to string, digest string, block binary"


def chunked(body: bytes, size: int) -> bytes:
    """Chunked transfer framing: each chunk after its length in hexadecimal, then an empty chunk."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (body[i:i + size] for i in range(0, len(body), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """Undo ``chunked``; ValueError where a chunk is cut short."""
    out, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = line + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("a chunk ends early")
        out.append(framed[line + 2:at])
        at += 2


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100, segment_bytes: int = 1 << 16,
                   chunk_bytes: int = 1 << 13, records_per_file: int = 2_000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one capture for each row of ``pages`` (page_id, url, html) to gzip files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest page_id is a response and the others revisit it; all other pages are
    responses. A null html is an empty payload. ``date`` is the capture date in the records.
    """
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"),
        F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("-"),
                 F.hex(F.xxhash64("page_id", "url", "html"))).alias("name"))
    first = stored(rows.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull())
             .groupBy("digest").agg(F.min(F.struct("page_id", "name")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"), "repeated-payloads")
    rows = rows.join(first, "digest", "left").select(
        "name", "url", "digest",
        F.when(F.col("page_id") != F.col("first.page_id"), F.col("first.name")).alias("revisits"), "payload")
    rows = rows.withColumn("payload", F.when(F.col("revisits").isNull(), F.col("payload")))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, url, digest, revisits, payload in pdf.itertuples(index=False):
                head = [f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or f'urn:page:{name}', safe=':/?#[]@!$&()*+,;=%~')}",
                        f"WARC-Payload-Digest: sha256:{digest}"]
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
                if revisits is not None:
                    head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                             f"WARC-Refers-To: <urn:page:{revisits}>"]
                    out.append(_record("revisit", name, head, http))
                    continue
                block = http + chunked(payload, chunk_bytes)
                cuts = range(0, len(block), segment_bytes)
                for i, at in enumerate(cuts, 1):
                    own = list(head)
                    if len(cuts) > 1:
                        own.append(f"WARC-Segment-Number: {i}")
                    if i > 1:
                        own.append(f"WARC-Segment-Origin-ID: <urn:page:{name}>")
                    if i > 1 and i == len(cuts):
                        own.append(f"WARC-Segment-Total-Length: {len(block)}")
                    out.append(_record("response" if i == 1 else "continuation", name if i == 1 else f"{name}-{i}", own,
                                       block[at:at + segment_bytes]))
            yield pd.DataFrame({"record": out})

    (rows.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _record(kind: str, name: str, head: list[str], block: bytes) -> bytes:
    """One record without the two line ends that close it."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", *head,
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        body = data.index(END, at) + len(END)
        head = dict(line.split(": ", 1) for line in data[at:body - len(END)].decode().split("\r\n")[1:])
        head = {k.lower(): v for k, v in head.items()}
        end = body + int(head["content-length"])
        yield head, data[body:end]
        at = end + len(END)


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    name = lambda uri: uri[len("<urn:page:"):-1] if uri else None
    for pdf in batches:
        for content in pdf["content"]:
            yield pd.DataFrame([
                (name(h["warc-record-id"]), h["warc-type"], name(h.get("warc-segment-origin-id", h["warc-record-id"])),
                 int(h.get("warc-segment-number", 1)), int(h.get("warc-segment-total-length", -1)),
                 name(h.get("warc-refers-to")), h["warc-payload-digest"].removeprefix("sha256:"), block)
                for h, block in parse_records(gzip.decompress(content))], columns=[c.split()[0] for c in SEGMENT.split(", ")])


def _payload(segments: pd.Series) -> pd.DataFrame:
    """Payload of a record from its segments (number, total, block) in order, and whether all of it is there."""
    rows = []
    for parts in segments:
        block = b"".join(p["block"] for p in parts)
        total = max(p["total"] for p in parts)
        whole = [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and total in ((-1,) if len(parts) == 1 else (len(block),))
        try:
            payload = unchunked(block[block.index(END) + len(END):])
        except ValueError:
            payload, whole = b"", False
        rows.append((payload, hashlib.sha256(payload).hexdigest(), whole))
    return pd.DataFrame(rows, columns=["payload", "digest", "whole"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the archives under ``path``: name, record_type, refers_to, payload, payload_bytes, payload_digest, intact.

    A revisit has no payload, size or digest of its own; ``fill_revisits`` adds those. ``intact``
    says that all segments were there, in the stated length, and that the payload has the
    stated digest. A capture written more than once is returned as often.
    """
    segments = spark.read.format("binaryFile").load(path).select("content").mapInPandas(_segments, SEGMENT)
    # Equal captures share a name: their segments are equal too, and first ones tell their number.
    records = segments.groupBy("origin_id").agg(
        F.array_sort(F.collect_set(F.struct("number", "total", "block"))).alias("segments"),
        F.sum((F.col("number") == 1).cast("int")).alias("copies"),
        F.min(F.when(F.col("number") == 1, F.struct("kind", "refers_to", "digest"))).alias("head"))
    payload = F.pandas_udf(_payload, "payload binary, digest string, whole boolean")
    records = records.select("origin_id", "head.*", "copies", F.when(
        F.col("head.kind") == "response", payload("segments")).alias("body"))
    return records.select(
        F.col("origin_id").alias("name"), F.col("kind").alias("record_type"), "refers_to", "body.payload",
        F.octet_length("body.payload").cast("long").alias("payload_bytes"), F.col("body.digest").alias("payload_digest"),
        F.when(F.col("kind") == "response", F.col("body.whole") & (F.col("body.digest") == F.col("digest"))).alias("intact"),
        F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias("copy")).drop("copy")


def fill_revisits(captures: DataFrame) -> DataFrame:
    """``captures`` with size, digest and intactness of revisits taken from the responses they refer to.

    The table is read twice, so it should be a stored one. A revisit whose response is missing
    has neither size nor digest and is not intact.
    """
    own = ["payload_bytes", "payload_digest", "intact"]
    answers = captures.where("record_type = 'response'").groupBy(F.col("name").alias("refers_to")).agg(
        *(F.first(c).alias(f"first_{c}") for c in own))
    filled = captures.join(answers, "refers_to", "left").withColumns({c: F.coalesce(c, f"first_{c}") for c in own})
    return filled.select("name", "record_type", "refers_to", *own[:2], F.coalesce("intact", F.lit(False)).alias("intact"))
