"""Web archives: round trips, and archives put together by hand."""

import base64
import gzip
import hashlib

import pytest

from basketwise.llm import warc

PAGE = "page_id bigint, url string, html string, record_type string"


def record(**fields):
    block = fields.pop("block")
    lines = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def write(path, *records):
    path.mkdir(exist_ok=True)
    # Every record is a gzip member of its own, as crawlers write them.
    (path / f"{len(list(path.iterdir()))}.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))


def read(spark, path):
    return {r.record_id: r for r in warc.read_archive(spark, str(path)).collect()}


def test_round_trip(spark, tmp_path):
    long = "".join(f"line {i} é\r\n" for i in range(3000))
    # Made-up pages; one quotes a whole web archive record.
    quoted = "before\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nafter WARC/1.1"
    html = [(1, "a"), (2, ""), (3, None), (4, "a"), (5, long), (6, quoted), (7, "ß" * 999), (8, long), (9, quoted), (0, long), (None, "a"), (None, "only"), (4, "a")]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", h, "clash") for i, h in html] + [(20, None, "no address", None)], PAGE).repartition(3)
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path, segment=1000, chunk=77)
    got = warc.archived_pages(spark, path).collect()
    first = {"a": 1, "": 2, long: 0, quoted: 6}
    expected = []
    for page_id, text in [*html, (20, "no address")]:
        text = text or ""
        refers = first.get(text) if first.get(text, page_id) != page_id else None
        data = text.encode()
        expected.append((page_id, None if refers is not None else data, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers))
    rows = [(r.page_id, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def test_small_payloads_are_stored_again(spark, tmp_path):
    pages = spark.createDataFrame([(1, "", "abc", ""), (2, "", "abc", ""), (3, "", "abcd", ""), (4, "", "abcd", "")], PAGE)
    warc.write_archive(pages, str(tmp_path / "archive"), least_revisit=4)
    assert {r.page_id: r.refers_to for r in warc.archived_pages(spark, str(tmp_path / "archive")).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], PAGE), str(tmp_path / "archive"))
    assert warc.archived_pages(spark, str(tmp_path / "archive")).count() == 0


def test_segments_in_several_files(spark, tmp_path):
    part = lambda n, block, **more: record(WARC_Type="continuation", WARC_Record_ID=f"<{n}>", WARC_Segment_Origin_ID="<1>", WARC_Segment_Number=n, block=block, **more)
    write(tmp_path / "a", part(3, b"gh", WARC_Segment_Total_Length=8), record(WARC_Type="resource", WARC_Record_ID="<other>", block=b""))
    write(tmp_path / "a", part(2, b"def"), record(WARC_Type="resource", WARC_Record_ID="<1>", WARC_Segment_Number=1, block=b"abc"))
    got = read(spark, tmp_path / "a")
    assert {k: bytes(r.block) for k, r in got.items()} == {"<1>": b"abcdefgh", "<other>": b""}
    assert got["<1>"].fields["warc-type"] == "resource"


def test_records_with_missing_segments_have_no_block(spark, tmp_path):
    start = record(WARC_Type="resource", WARC_Record_ID="<1>", WARC_Segment_Number=1, block=b"abc")
    end = record(WARC_Type="continuation", WARC_Record_ID="<3>", WARC_Segment_Origin_ID="<1>", WARC_Segment_Number=3, WARC_Segment_Total_Length=5, block=b"de")
    write(tmp_path / "a", start, end)
    write(tmp_path / "b", start)
    assert read(spark, tmp_path / "a")["<1>"].block is None
    assert read(spark, tmp_path / "b")["<1>"].block is None


def test_file_that_ends_within_a_record(spark, tmp_path):
    write(tmp_path / "a", record(WARC_Record_ID="<1>", block=b"abc")[:-6])
    with pytest.raises(Exception, match="ends within a record"):
        read(spark, tmp_path / "a")


def test_chunked_framing():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip, Chunked\r\n\r\n"
    assert warc.http_payload(head + b"3;note=x\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc0123456789"
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc\r\n0\r\n\r\n") == b"3\r\nabc\r\n0\r\n\r\n"
    with pytest.raises(ValueError):
        warc.http_payload(head + b"2\r\nabc\r\n0\r\n\r\n")
