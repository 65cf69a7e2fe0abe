"""Writing and reading web archives (WARC 1.1), one gzip member for each record.

Archives are written by Spark's text writer, which reaches every store that
Spark does.  It puts a separator after each record; a zero byte is one that the
record can spare, as a gzip member under 16 MB ends in one.  A longer member is
followed by a zero byte, which gzip readers take for padding.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import table
from courtline.session import scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 16  # compressed bytes fed to the decompressor at once
BATCH = 1 << 24  # payload bytes handed over at once
ARCHIVE = 1 << 26  # compressed bytes after which a new archive begins
_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string, "
    "intact boolean, record_id string, refers_to_id string"
)


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response, or a revisit without its payload if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def members(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header, by lower-case names, and block of each record, read in order and decompressed piece by piece."""
    view, at = memoryview(archive), 0
    while True:
        while at < len(view) and view[at] == 0:
            at += 1
        if at == len(view):
            return
        stream, got, head, end = zlib.decompressobj(31), bytearray(), None, None
        while not stream.eof:
            if at == len(view):
                raise ValueError("the archive ends within a record")
            piece = view[at : at + PIECE]
            got += stream.decompress(piece)
            at += len(piece) - len(stream.unused_data)
            if head is None and (stop := got.find(b"\r\n\r\n")) >= 0:
                version, *lines = re.sub(r"\r\n[ \t]+", " ", got[:stop].decode(errors="replace")).split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError("not a WARC record")
                head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
                start, end = stop + 4, stop + 4 + int(head["content-length"])
        if head is None or got[end:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        yield head, bytes(got[start:end])


def _matches(told: str | None, data: bytes) -> bool | None:
    """Whether ``data`` has the digest of a header such as ``sha1:...``; null without one that can be checked."""
    name, _, value = (told or "").partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(name, data).digest()
    return value.lower().rstrip("=") in (digest.hex(), base64.b32encode(digest).decode().lower().rstrip("="))


def _row(head: dict[str, str], block: bytes) -> dict:
    kind, told = head.get("warc-type"), head.get("warc-payload-digest")
    http = re.search(rb"\r?\n\r?\n", block) if head.get("content-type", "").lower().startswith("application/http") else None
    payload = None if kind == "revisit" else block[http.end() :] if http else block
    length = re.search(rb"^content-length:\s*(\d+)", block[: http.end()], re.IGNORECASE | re.MULTILINE) if http else None
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", head.get(name, ""))) else None
    checks = [_matches(head.get("warc-block-digest"), block), None if payload is None else _matches(told, payload)]
    return {
        "page_id": number("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": kind, "refers_to": number("warc-refers-to"), "payload": payload,
        "payload_bytes": len(payload) if payload is not None else int(length[1]) if length else None,
        "payload_digest": told[5:] if told and told.lower().startswith("sha1:") else None if payload is None else _sha1(payload),
        "intact": None if checks == [None, None] else False not in checks,
        "record_id": head.get("warc-record-id"), "refers_to_id": head.get("warc-refers-to"),
    }


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", least: int = 0, size: int = ARCHIVE) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each row as a record to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least`` bytes, that with the
    smallest ``page_id`` is a response, and the others are revisits that refer to
    it.  A new archive begins after ``size`` compressed bytes, whatever
    the number of records, so that a reader never has to hold more than that and one record.  A null ``html`` is an empty
    payload.  A page without id is a revisit if another page has its payload,
    else a response.  Rows that repeat the smallest id are all responses.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # only the ids of repeated payloads travel, and they are reduced before they do
    firsts = rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, archive = 0, 0
        for batch in batches:
            out, archives = [], []
            for page_id, url, payload, first in zip(*(batch.column(i) for i in range(4)), strict=True):
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = member.compress(record(page_id.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)) + member.flush()
                out.append(data.removesuffix(b"\0"))
                archives.append(archive)
                written += len(data)
                if written >= size:
                    written, archive = 0, archive + 1
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(archives, pa.int32())], names=["member", "archive"])

    told = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", F.expr("if(first <=> page_id, null, first)"))
    members = told.mapInArrow(run, "member binary, archive int").select(F.col("member").cast("string"), "archive")
    members.write.partitionBy("archive").option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in the folder ``path`` and the folders in it, one row each.

    Archives of other tools are read as well, with all kinds of records; ``page_id``
    and ``refers_to`` are null where ``record_id`` and ``refers_to_id`` name no page.
    The payload is what follows the HTTP header, or else the whole block.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of a
    revisit, whose ``payload`` is null.  ``intact`` says whether the digests of
    the record match what it holds; it is null for a record without digests.  An archive that is cut off or not framed by
    its content lengths fails the read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
            ("record_id", pa.string()), ("refers_to_id", pa.string()),
        ])
        for batch in batches:
            for archive in batch.column(0):
                yield from _batches((_row(*m) for m in members(archive.as_buffer())), schema)

    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content").mapInArrow(run, _RECORDS)


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row["payload"] or b"")
        if size > BATCH:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and say how each page was stored."""
    path = scratch_path(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
