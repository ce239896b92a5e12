"""Web archives: pages written as WARC files, and records read back whole.

The files are gzip-compressed WARC/1.1, written and read by Spark's text source,
so they can lie wherever Spark reads and writes. A page whose payload another
page has already is written as a revisit of the one with the smallest id. Bodies
are sent in chunks, and a record longer than a segment goes on in continuation
records. Reading joins the segments of a record again, in whatever files they
are, checks the total length and takes the chunks apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.config import checkpoint
from basketwise.llm.words import column

#: Payload bytes in a chunk, and bytes of a block in one record.
CHUNK_BYTES = 1 << 13
SEGMENT_BYTES = 1 << 15
#: Bounds the size of an archive file, which one task reads.
RECORDS_PER_FILE = 200_000

#: Every record begins with it. Payloads may hold it too.
_START = "WARC/1."
_END = "\r\n\r\n"
_RECORDS = "record_id string, fields map<string,string>, origin string, number int, total bigint, block binary"


def base32(digest: Column) -> Column:
    """A hexadecimal digest of a multiple of 5 bytes in upper-case base32."""
    # Five bytes are eight digits of base 32, which conv counts from 0 to V.
    part = lambda i: F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*map(part, range(4))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(data: Column, size: int) -> Column:
    """``data`` in pieces of ``size`` bytes, none if it's empty."""
    starts = F.when(F.length(data) > 0, F.sequence(F.lit(1), F.length(data), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(data, at, size))


def _bytes(*parts: Column | str) -> Column:
    """The parts after each other, as bytes; none may be null."""
    return F.concat(*[(F.lit(p) if isinstance(p, str) else p).cast("binary") for p in parts])


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    text = value.cast("string")
    for char, code in (("\r", "%0D"), ("\n", "%0A")):
        text = F.replace(text, F.lit(char), F.lit(code))
    return F.coalesce(F.concat(F.lit(f"{name}: "), text, F.lit("\r\n")), F.lit(""))


def _uuid(row: Column, salt: str) -> Column:
    digest = F.md5(F.concat_ws("/", F.lit(salt), row).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least_revisit: int = 0, segment: int = SEGMENT_BYTES, chunk: int = CHUNK_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that with
    the smallest page_id is stored and the others revisit it. A null html is an
    empty payload. Rows that repeat a stored page's id and payload are stored
    again, and so are pages of equal payloads that all lack an id. An empty
    table gives an archive without records.
    """
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "bytes": F.length("payload")})
    # Only payloads that occur again, so that the join can split those of very many pages.
    repeated = checkpoint(
        rows.filter(F.col("bytes") >= least_revisit)
        .groupBy("digest", "bytes")
        .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "row"))).alias("first"), F.count("*").alias("pages"))
        .filter("pages > 1 AND first IS NOT NULL")
        .drop("pages")
    )
    rows = rows.join(repeated, ["digest", "bytes"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    body = F.concat(_bytes(""), F.array_join(F.transform(_pieces(F.col("payload"), chunk), lambda c: _bytes(F.hex(F.length(c)), "\r\n", c, "\r\n").cast("string")), "").cast("binary"), _bytes("0\r\n\r\n"))
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    block = F.when(revisit, _bytes(status, _field("Content-Length", F.col("bytes")), "\r\n")).otherwise(_bytes(status, "Transfer-Encoding: chunked\r\n\r\n", body))
    rows = rows.select("row", "page_id", "url", "digest", "first", revisit.alias("revisit"), F.length(block).alias("total"), F.posexplode(_pieces(block, segment)).alias("place", "part"))
    cut, later = F.col("total") > segment, F.col("place") > 0
    first_only = lambda name, value: F.when(later, "").otherwise(_field(name, value))
    header = F.concat(
        F.lit(f"{_START}1\r\n"),
        _field("WARC-Type", F.when(later, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", _uuid(F.when(later, F.concat_ws(".", "row", "place")).otherwise(F.col("row").cast("string")), path)),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        first_only("Page-ID", F.col("page_id")),
        first_only("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        F.when(~F.col("revisit") | later, "").otherwise(
            F.concat(
                _field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                _field("WARC-Refers-To", _uuid(F.col("first.row").cast("string"), path)),
                _field("Refers-To-Page-ID", F.col("first.page_id")),
            )
        ),
        F.when(cut, _field("WARC-Segment-Number", F.col("place") + 1)).otherwise(""),
        F.when(later, _field("WARC-Segment-Origin-ID", _uuid(F.col("row").cast("string"), path))).otherwise(""),
        F.when(later & (F.col("place") * segment + F.length("part") == F.col("total")), _field("WARC-Segment-Total-Length", F.col("total"))).otherwise(""),
        first_only("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.length("part")),
        F.lit("\r\n"),
    )
    rows.select(_bytes(header, F.col("part")).cast("string").alias("value")).write.options(lineSep=_END, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def _parse(record: bytes) -> tuple[dict[str, str], int, int]:
    """The header fields of a record without its first bytes, where its block begins and how long it is."""
    end = record.find(b"\r\n\r\n")
    if end < 0:
        raise ValueError("a WARC record without the end of its header")
    fields = {}
    for line in record[:end].decode(errors="replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, end + 4, int(fields["content-length"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between the starts of records, which come in the order of the file."""
    kinds = [pa.string(), pa.map_(pa.string(), pa.string()), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    names = [part.split()[0] for part in _RECORDS.split(", ")]
    pieces: list[bytes] = []
    missing = 0  # bytes of the block that later pieces must bring
    for batch in batches:
        out = []
        for piece in column(batch, "value").to_pylist():
            if missing > 0:  # the payload holds what records begin with
                pieces.append(_START.encode() + piece)
                missing -= len(pieces[-1])
            elif piece:
                pieces = [piece]
                fields, at, length = _parse(piece)
                missing = at + length - len(piece)
            else:  # before the first record of a file
                continue
            if missing <= 0:
                number = fields.get("warc-segment-number")
                total = fields.get("warc-segment-total-length")
                name = fields.get("warc-record-id")
                out.append((name, list(fields.items()), fields.get("warc-segment-origin-id", name), number and int(number), total and int(total), b"".join(pieces)[at : at + length]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)
    if missing > 0:
        raise ValueError("a WARC file ends within a record")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, fields, block) of every record of the gzip-compressed archives in ``path``.

    Segments are one record again, with the fields of the first. Its block is
    null if a segment is missing or the total length is another. Field names are
    in lower case. A file that ends within a record fails the job.
    """
    lines = spark.read.text(path, lineSep=_START).select(F.col("value").cast("binary").alias("value"))
    records = checkpoint(lines.mapInArrow(_read, _RECORDS))
    segments = F.sort_array(F.collect_list(F.struct("number", "block")))
    first = F.max_by("fields", F.when(F.col("number") == 1, 1))
    joined = (
        records.filter("number IS NOT NULL")
        .groupBy(F.col("origin").alias("record_id"))
        .agg(first.alias("fields"), segments.alias("segments"), F.max("total").alias("total"), F.sum(F.length("block")).alias("bytes"), F.max("number").alias("last"))
        .withColumn("whole", (F.col("bytes") == F.col("total")) & (F.size("segments") == F.col("last")))
        .select("record_id", "fields", F.when(F.col("whole"), F.array_join(F.transform("segments", lambda s: s["block"].cast("string")), "").cast("binary")).alias("block"))
    )
    return records.filter("number IS NULL").select("record_id", "fields", "block").unionByName(joined)


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without the framing of its chunks."""
    head, _, body = block.partition(b"\r\n\r\n")
    coding = [line.split(b":", 1)[1] for line in head.lower().split(b"\r\n")[1:] if line.startswith(b"transfer-encoding:")]
    if not coding or coding[-1].split(b",")[-1].strip() != b"chunked":
        return body
    chunks, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        at = end + 2 + size + 2
        if body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk of another length than it says")
        chunks.append(body[end + 2 : at - 2])


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [None if block is None else http_payload(block) for block in column(batch, "block").to_pylist()]
        at = batch.schema.get_field_index("block")
        yield batch.set_column(at, pa.field("block", pa.binary()), pa.array(found, pa.binary()))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest) of an archive from ``write_archive``.

    ``payload`` is null for revisits; their length and digest are those of the
    payload that they refer to.
    """
    field = lambda name: F.element_at("fields", name)
    records = read_archive(spark, path).select(
        field("page-id").cast("bigint").alias("page_id"),
        field("warc-target-uri").alias("url"),
        field("warc-type").alias("record_type"),
        field("refers-to-page-id").cast("bigint").alias("refers_to"),
        field("warc-payload-digest").alias("stated"),
        "block",
    )
    revisit = F.col("record_type") == "revisit"
    length = F.regexp_extract(F.when(revisit, F.col("block").cast("string")), r"(?i)\r\ncontent-length: *([0-9]+)", 1)
    kind = "page_id bigint, url string, record_type string, refers_to bigint, stated string, length bigint, block binary"
    pages = records.select("page_id", "url", "record_type", "refers_to", "stated", F.when(revisit, length.cast("bigint")).alias("length"), F.when(~revisit, F.col("block")).alias("block")).mapInArrow(_payloads, kind)
    return pages.select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        F.col("block").alias("payload"),
        F.coalesce("length", F.length("block")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.substring("stated", 6, 32)).otherwise(base32(F.sha1("block"))).alias("payload_digest"),
    )
