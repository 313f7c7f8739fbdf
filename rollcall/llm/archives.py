"""Web pages as WARC archives: written with segments and chunked transfer, read back whole.

An archive is plain WARC/1.1 that any tool for it reads. Spark's text files hold it: between two
records stands the start of the second one's first line, so Spark can cut large archives anywhere.

A block longer than ``segment`` bytes is cut into continuation records. Reading groups them by the
record that they continue, orders them by segment number and checks the length of the whole.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.joins import join_parent
from rollcall.llm.words import slices
from rollcall.session import cut_lineage

_END = b"\r\n\r\n"
#: What stands between two records: the end of one and the start of the next.
_BETWEEN = "\r\n\r\nWARC/1."
#: The first line of a record inside a page. A chunk ends before it, so that no page can fake a record.
_FAKE = re.compile(rb"\r\n(?=WARC/1\.)")
_URL_SIGNS = "%/:?#[]@!$&'()*+,;=~"

FIELDS = "type string, key string, url string, refers_to string, payload_bytes long, payload_digest string, complete boolean, payload binary"
_SEGMENT = "origin string, number long, total long, head binary, block binary"


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in chunked transfer framing, in chunks of at most ``size`` bytes."""
    cuts = sorted({*range(0, len(payload), size), *(found.end() for found in _FAKE.finditer(payload)), len(payload)})
    parts = [b"%x\r\n%b\r\n" % (end - begin, payload[begin:end]) for begin, end in zip(cuts, cuts[1:])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> tuple[bytes, bool]:
    """The payload of chunked framing, as far as it goes, and whether it is all there."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9a-fA-F]+", body[at:end]) if end >= 0 else None
        if size is None or end + 2 + int(size[0], 16) > len(body):
            return b"".join(parts), False
        if not int(size[0], 16):
            return b"".join(parts), True
        at = end + 2 + int(size[0], 16)
        parts.append(body[end + 2:at])
        at += 2


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _record(block: bytes, **fields: object) -> bytes:
    names = {name.replace("_", "-"): value for name, value in fields.items() if value is not None}
    lines = "".join(f"{name}: {value}\r\n" for name, value in names.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(
    key: object, url: str | None, payload: bytes, refers_to: object, revisit: bool, date: str, segment: int, chunk: int
) -> Iterator[bytes]:
    """The WARC records of one page: one response, with continuations if it is long, or one revisit."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    origin = f"<{uuid.uuid4().urn}>"
    about = {
        "WARC_Record_ID": origin, "WARC_Date": date, "WARC_Payload_Digest": digest, "Page_Key": key,
        "WARC_Target_URI": quote(url, _URL_SIGNS) if url else "about:blank", "Content_Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        block = head + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record(block, WARC_Type="revisit", **about, Refers_To_Page=refers_to,
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk)
    if len(block) <= segment:
        yield _record(block, WARC_Type="response", **about)
        return
    yield _record(block[:segment], WARC_Type="response", **about, WARC_Segment_Number=1)
    for number, begin in enumerate(range(segment, len(block), segment), 2):
        last = begin + segment >= len(block)
        yield _record(
            block[begin:begin + segment], WARC_Type="continuation", WARC_Record_ID=f"<{uuid.uuid4().urn}>", WARC_Date=date,
            WARC_Segment_Origin_ID=origin, WARC_Segment_Number=number, WARC_Segment_Total_Length=len(block) if last else None)


def write(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
    least: int = 1000, segment: int = 1 << 14, chunk: int = 1 << 12,
) -> None:
    """Writes a record for every row of ``pages`` to WARC files in the new ``folder``.

    Of equal payloads of at least ``least`` bytes, only that of the largest key is stored; the others
    become revisits of it. A NULL payload is empty, a NULL key comes before all others and repeated
    rows have a record each: if they have the largest key, each is a response.
    """
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = rows.where(F.octet_length("payload") >= least).groupBy("digest")
    copies = cut_lineage(copies.agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.transform(join_parent, copies, "digest", "key", "left")
    revisit = F.col("original").isNotNull() & ~F.col("key").eqNullSafe(F.col("original"))
    rows = rows.select("key", "url", "payload", "original", revisit.alias("revisit"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "payload"):
            found = [record for row in zip(*(column.to_pylist() for column in batch.columns))
                     for record in page_records(*row, date, segment, chunk)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])

    text = rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    text.write.option("lineSep", _END.decode()).text(folder)


def _records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """(fields, block, whether it is complete) of each record; a block that holds the mark between
    records arrives in several pieces."""
    fields: dict[str, str] = {}
    held: list[bytes] = []
    missing = 0
    for piece in pieces:
        begins = piece.startswith(b"WARC/1.")
        if missing > 0 and not begins:
            held += [_BETWEEN.encode(), piece]
            missing -= len(_BETWEEN) + len(piece)
        else:
            if missing > 0:
                yield fields, b"".join(held), False
            head, _, block = piece.partition(_END)
            fields, held = _fields(head), [block]
            size = fields.get("content-length", "")
            missing = int(size) - len(block) if size.isdecimal() else 0
        if missing <= 0 and fields:
            yield fields, b"".join(held)[:int(fields.get("content-length") or 0)], True
            missing = 0
    if missing > 0:
        yield fields, b"".join(held), False


def _hexadecimal(digest: str) -> str:
    """The digest of a field such as sha1:ABC..., in base 32 or 16, as lower-case hexadecimal digits."""
    value = digest.rpartition(":")[2]
    return base64.b32decode(value).hex() if re.fullmatch("[A-Z2-7]{32}", value) else value.lower()


def _page(fields: dict[str, str], block: bytes, complete: bool, payloads: bool) -> dict:
    """What the record of one page says. The digest of a stored payload is computed and compared."""
    head, _, body = block.partition(_END)
    http = _fields(head)
    named = _hexadecimal(fields.get("warc-payload-digest", ""))
    found = {"type": fields.get("warc-type"), "key": fields.get("page-key"), "url": fields.get("warc-target-uri"),
             "refers_to": fields.get("refers-to-page")}
    if found["type"] == "revisit":
        size = http.get("content-length", "")
        return found | {"payload_bytes": int(size) if size.isdecimal() else None, "payload_digest": named, "complete": complete}
    if http.get("transfer-encoding", "").lower() == "chunked":
        body, whole = unchunked(body)
        complete &= whole
    digest = hashlib.sha1(body).hexdigest()
    return found | {"payload_bytes": len(body), "payload_digest": digest, "complete": complete and named in ("", digest),
                    "payload": body if payloads else None}


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}


def _schema(fields: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (field.split() for field in fields.split(", "))])


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every response and revisit in the WARC files of ``folder``, with the columns of ``FIELDS``.

    ``complete`` is false if a segment, a chunk or the end is missing or the payload has another
    digest than its record names; payload then holds what is there. Revisits have no payload but
    the size and digest of the one they refer to. Without ``payloads`` that column is NULL.
    Records of other types are passed over.
    """
    text = spark.read.option("lineSep", _BETWEEN).text(folder).select(F.col("value").cast("binary"))
    pages, segments = _schema(FIELDS), _schema(_SEGMENT)

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes, bool]]:
        return _records(value.as_py() for batch in slices(batches, "value") for value in batch.column(0))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for fields, block, complete in of(batches):
            if fields.get("warc-type") in ("response", "revisit") and "warc-segment-number" not in fields:
                held.append(_page(fields, block, complete, payloads))
                size += 200 + len(block) * payloads
                if size > 1 << 22:
                    yield _batch(held, pages)
                    held, size = [], 0
        yield _batch(held, pages)

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fields, block, complete in of(batches):
            number = fields.get("warc-segment-number", "")
            if number.isdecimal():
                origin = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
                head = None if "warc-segment-origin-id" in fields else "\r\n".join(["", *map(": ".join, fields.items())]).encode()
                total = fields.get("warc-segment-total-length")
                yield _batch([{"origin": origin, "number": int(number) if complete else None, "head": head,
                               "total": total and int(total), "block": block}], segments)

    def assemble(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: (row["number"] is None, row["number"]))
        block = b"".join(row["block"] for row in rows)
        complete = ([row["number"] for row in rows] == list(range(1, len(rows) + 1)) and rows[-1]["total"] == len(block))
        fields = _fields(next((row["head"] for row in rows if row["head"]), b""))
        return pa.Table.from_batches([_batch([_page(fields, block, complete, payloads)], pages)])

    joined = text.mapInArrow(parts, _SEGMENT).groupBy("origin").applyInArrow(assemble, FIELDS)
    return text.mapInArrow(whole, FIELDS).unionByName(joined)
