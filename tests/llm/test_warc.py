import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from courtline.llm.warc import archived_pages, members, read_archives, record, write_archives

SCHEMA = "page_id long, url string, html string, payload int"
ROWS = [
    (5, "http://a.example/x", "<p>é</p>", 1), (3, "http://a.example/\r\nb c", "<p>é</p>", 1), (9, None, "", 1), (8, "u", None, 1),
    (1, "u", "x" * 200_000 + "\r\n\r\n\0", 1), (None, "u", "<p>é</p>", 1), (None, "u", "alone", 1), (3, "again", "<p>é</p>", 1),
]


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "warc")
    write_archives(spark.createDataFrame(ROWS, SCHEMA), path, size=300)
    out = read_archives(spark, path).collect()
    assert len(out) == len(ROWS) and all(r.intact for r in out)
    assert sorted((str(r.page_id), r.record_type, str(r.refers_to)) for r in out) == sorted([
        ("5", "revisit", "3"), ("3", "response", "None"), ("3", "response", "None"), ("9", "revisit", "8"), ("8", "response", "None"),
        ("1", "response", "None"), ("None", "revisit", "3"), ("None", "response", "None"),
    ])
    want = {i: (h or "").encode() for i, _, h, _ in ROWS if i}
    for r in out:
        if r.page_id:
            assert r.payload_bytes == len(want[r.page_id])
            assert r.payload_digest == base64.b32encode(hashlib.sha1(want[r.page_id]).digest()).decode()
            assert r.record_type == "revisit" or bytes(r.payload) == want[r.page_id]
    files = [p.read_bytes() for p in Path(path).rglob("part-*")]
    assert len(files) > 2
    assert sum(gzip.decompress(f).count(b"WARC/1.1\r\n") for f in files if f) == len(ROWS)


def test_long_members_damage_and_cut_archives():
    one, two = (gzip.compress(record(i, "u", bytes(20_000_000 * i) + b"a", None, "d"), mtime=0) for i in (1, 0))
    assert [len(b) > 20_000_000 for _, b in members(one + b"\0" + two)] == [True, False]
    with pytest.raises(ValueError):
        list(members(two[:-20]))
    with pytest.raises(ValueError):
        list(members(gzip.compress(record(1, "u", b"abc", None, "d").replace(b"abc", b"abcd"))))


def test_smaller_payloads_are_responses(spark, tmp_path):
    write_archives(spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/w", least=5)
    kinds = {r.page_id: r.record_type for r in read_archives(spark, f"{tmp_path}/w").collect()}
    assert kinds[8] == kinds[9] == "response" and kinds[5] == "revisit"


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0


def test_archives_of_other_tools(spark, tmp_path):
    """A made-up crawl: other ids, kinds of records, digests and spellings of headers."""

    def member(block: bytes, *lines: str) -> bytes:
        head = "\r\n".join(["WARC/1.0", *lines, f"Content-length:{len(block)}"])
        return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\ncontent-length: 2\r\n\r\nhi"
    sha256 = hashlib.sha256(page).hexdigest()
    archive = [
        member(b"software: x\r\n\r\nmore", "WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:1>", "Content-Type: application/warc-fields"),
        member(page, "warc-type: response", "WARC-Record-ID: <urn:uuid:2>", "WARC-Target-URI: http://a/\r\n b", "Content-Type: application/http;msgtype=response", f"WARC-Block-Digest: sha256:{sha256}"),
        member(page[:-2], "WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:3>", "WARC-Refers-To: <urn:uuid:2>", "Content-Type: application/http", "WARC-Payload-Digest: sha1:ABC"),
        member(b"", "WARC-Type: metadata", "WARC-Block-Digest: sha1:WRONG"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(archive))
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [(r.record_type, r.record_id, r.refers_to_id, r.payload and bytes(r.payload), r.payload_bytes, r.intact) for r in rows] == [
        ("warcinfo", "<urn:uuid:1>", None, b"software: x\r\n\r\nmore", 19, None), ("response", "<urn:uuid:2>", None, b"hi", 2, True),
        ("revisit", "<urn:uuid:3>", "<urn:uuid:2>", None, 2, None), ("metadata", None, None, b"", 0, False),
    ]
    assert rows[1].url == "http://a/ b" and rows[2].payload_digest == "ABC" and {r.page_id for r in rows} == {None}
