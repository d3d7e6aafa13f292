"""Web archives (WARC): writing records of pages and a splittable reader.

Every record is a gzip member of its own, so an archive can be read from any
member on.  The reader lets Spark's text source scan byte ranges of the files
for the first bytes of a gzip member.  The same bytes also occur inside
compressed data, so a task decodes the start of each candidate and accepts it
only if a record header comes out.  A task owns the members that start in its
range.  When such chance bytes cut a member in two at the end of a range, both
parts are set aside and put together in a second step.

Both directions go through Spark's own file access: archives can lie in any
store that Spark reaches.  Archives written here have an empty gzip member
after each record, which unpacking tools pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.settings import fresh_dir, ship_code
from skytrace.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
BREAK = b"\r\n"
RAW = "ISO-8859-1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: bytes of a candidate that are enough to see how its header starts
PROBE = 256


def member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


EMPTY = member(b"")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that has only the headers."""
    payload = (html or "").encode()
    kind = "response" if refers_to is None else "revisit"
    http = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload)]
    block = BREAK.join([*http, b"", payload if refers_to is None else b""])
    target = "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url or "")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = BREAK.join(f"{name}: {value}".encode() for name, value in fields.items())
    return BREAK.join([b"WARC/1.1", head, b"", block, b"", b""])


def write_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into new archives at ``path``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest id is stored and the others refer to it.  A null html is an empty
    payload; a null id refers to the stored page but is never referred to,
    and a page that repeats another's id and payload is stored too.
    """
    ship_code(pages.sparkSession)
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"))
    ids = marked.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).select("page_id", "digest")
    stored = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = (
        ids.join(stored.where("copies > 1 AND refers_to IS NOT NULL"), "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(F.col("page_id").alias("copy"), F.col("digest").alias("same"), "refers_to")
        .distinct()
    )
    both = marked.join(
        revisits, F.col("page_id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("same")), "left"
    ).select("page_id", "url", "html", "refers_to")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([member(record(*row, date)) for row in rows], pa.binary())], ["value"])

    (
        both.mapInArrow(packed, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("encoding", RAW)
        .option("lineSep", EMPTY.decode(RAW))
        .text(path)
    )


class Member:
    """A gzip member that is being read part by part."""

    def __init__(self) -> None:
        self.unpacker = zlib.decompressobj(31)
        self.raw: list[bytes] = []
        self.data: list[bytes] = []

    def add(self, part: bytes) -> bool:
        """Read on; true at the member's end.  Raises ``zlib.error`` on broken data."""
        self.raw.append(part)
        self.data.append(self.unpacker.decompress(part))
        return self.unpacker.eof


def starts_record(part: bytes) -> bool:
    """Whether a candidate unpacks to a record header, as far as it goes."""
    unpacker = zlib.decompressobj(31)
    try:
        found = unpacker.decompress(part[:PROBE], 5)
    except zlib.error:
        return False
    return b"WARC/".startswith(found) and not (unpacker.eof and len(found) < 5)


def members(parts: Iterator[bytes], first: bool) -> Iterator[tuple[str, bytes]]:
    """The records in a range, given its parts that each start like a gzip member.

    Gives ("record", data) for whole ones.  Unless the range is the ``first`` of
    its file, what comes before its first whole record may be the ("rest", raw) of an
    earlier range's member.  A member without an end is ("rest", raw) too.
    """
    current: Member | None = None
    before = not first
    for part in parts:
        for fresh in (False, True):
            if fresh:
                if not starts_record(part):
                    if before and part != EMPTY:
                        yield "rest", part
                    break
                current = Member()
            if current is None:
                continue
            try:
                if current.add(part):
                    yield "record", b"".join(current.data)
                    current, before = None, False
                break
            except zlib.error:
                # it was no member, or a broken one; this part may start the next
                current.raw.pop()
                if before and current.raw:
                    yield "rest", b"".join(current.raw)
                if before and fresh:
                    yield "rest", part
                current = None
    if current is not None:
        yield "rest", b"".join(current.raw)


SCHEMA = (
    "page_id bigint, record_type string, url string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, payload binary"
)


def page_number(name: str | None) -> int | None:
    """The page id in a record's name, if it is one of ``write_pages``."""
    found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", name or "")
    return int(found[1]) if found else None


def headers(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; the first of equal names counts, and bytes that are no UTF-8 are replaced."""
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), value.strip())
    return fields


def length_in(fields: dict[str, str]) -> int | None:
    """The stated length of what follows the header, if it is a number."""
    found = re.fullmatch("[0-9]+", fields.get("content-length", ""))
    return int(found[0]) if found else None


def fields_of(data: bytes) -> dict[str, object]:
    """The columns of ``SCHEMA`` from one record.

    The payload is what follows the headers of an HTTP message, and the whole
    block of any other record.
    """
    head, _, block = data.partition(BREAK * 2)
    named = headers(head.split(BREAK)[1:])
    block = block[: length_in(named)]
    http, payload = b"", block
    if named.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(BREAK * 2)
    whole = named.get("warc-type") != "revisit"
    stated = None if whole else length_in(headers(http.split(BREAK)[1:]))
    return {
        "page_id": page_number(named.get("warc-record-id")),
        "record_type": named.get("warc-type"),
        "url": named.get("warc-target-uri"),
        "payload_bytes": len(payload) if stated is None else stated,
        "payload_digest": digest_of(payload) if whole else named.get("warc-payload-digest", "").removeprefix("sha1:"),
        "refers_to": page_number(named.get("warc-refers-to")),
        "payload": payload if whole else None,
    }


TYPES = pa.schema(
    [
        ("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
REST = pa.schema([("file", pa.string()), ("start", pa.int64()), ("place", pa.int64()), ("raw", pa.binary())])


def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """The parts of each byte range that a task reads, one range after the other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    row = next(rows, None)
    while row is not None:
        file, start = row[:2]

        def parts() -> Iterator[bytes]:
            nonlocal row
            # a file's first part is what stands before its first member
            ahead = start == 0
            while row is not None and row[:2] == (file, start):
                if not ahead:
                    yield MAGIC + row[2]
                ahead = False
                row = next(rows, None)

        yield file, start, parts()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``, columns as in ``SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, for a
    revisit as its headers state them; its ``payload`` is null.  Members that
    are broken or hold no record are passed over.
    """
    ship_code(spark)
    parts = (
        spark.read.option("encoding", RAW)
        .option("lineSep", MAGIC.decode(RAW))
        .text(path)
        .select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    )

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=TYPES)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for _, start, found in ranges(batches):
            for kind, data in members(found, start == 0):
                if kind == "record":
                    rows.append(fields_of(data))
                    size += len(data)
                if size > 1 << 22:
                    yield batch_of(rows)
                    rows, size = [], 0
        yield batch_of(rows)

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, found in ranges(batches):
            for place, (kind, data) in enumerate(members(found, start == 0)):
                if kind == "rest":
                    yield pa.RecordBatch.from_pylist(
                        [{"file": file, "start": start, "place": place, "raw": data}], schema=REST
                    )

    def put_together(group: pa.Table) -> pa.Table:
        ordered = group.sort_by([("start", "ascending"), ("place", "ascending")])
        found = members((raw.as_py() for raw in ordered.column("raw")), True)
        return pa.Table.from_batches([batch_of([fields_of(data) for kind, data in found if kind == "record"])])

    cut = parts.mapInArrow(rests, "file string, start bigint, place bigint, raw binary")
    return parts.mapInArrow(whole, SCHEMA).unionAll(cut.groupBy("file").applyInArrow(put_together, SCHEMA))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into archives and read the records back."""
    path = fresh_dir(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), path)
    return read_records(spark, path).drop("payload", "url")
