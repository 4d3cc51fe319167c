"""Legacy ARC archives converted to WARC.

An ARC file begins with a version block that names the fields of its record
lines: version 1 has five, version 2 ten.  A record is such a line and as many
bytes as its last field declares.  ARC records have no identifiers, types or
digests, so the converter derives them: ids from archive name and offset,
dates from the 14-digit capture time, types from the content's HTTP status
line, SHA-256 digests from the payload.  A payload captured before becomes a revisit record.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field names of record lines by the version in the first block.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_CAPTURES = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("arc_version", pa.int32()),
        ("url", pa.string()),
        ("ip", pa.string()),
        ("date", pa.string()),
        ("content_type", pa.string()),
        ("http_header", pa.string()),
        ("payload", pa.binary()),
    ]
)
_CAPTURE_COLUMNS = (
    "archive string, offset long, arc_version int, url string, ip string, date string, content_type string, "
    "http_header string, payload binary"
)
_END = b"\r\n\r\n"
_STATUS_LINE = re.compile(rb"HTTP/\d[.\d]* +\d{3}")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _unzipped(content: bytes) -> bytes:
    """The bytes of a file that may consist of gzip members."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content) + member.flush())
        content = member.unused_data
    return b"".join(parts) if parts else content


def _record_line(line: str, version: int) -> dict[str, str] | None:
    """The fields of a record line, or None if it cannot be one."""
    names = ARC_FIELDS[2 if version >= 2 else 1]
    # A URL may hold spaces; the other fields cannot.
    fields = dict(zip(names, line.rsplit(" ", len(names) - 1)))
    readable = len(fields) == len(names) and fields["length"].isdecimal() and fields["date"].isdecimal()
    return fields if readable else None


def arc_records(content: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(version, offset, fields, body) of each capture in an ARC file.

    A record that declares more bytes than the file has left is damaged: what
    is there becomes its body.  Where a record line should be but none can be
    read, everything up to the next readable one is returned without fields.
    """
    content = _unzipped(content)
    version, at, lost = 1, 0, None
    while at < len(content):
        line_end = content.find(b"\n", at)
        line_end = len(content) if line_end < 0 else line_end
        line = content[at:line_end].decode("utf-8", "replace").rstrip("\r")
        described = line.startswith("filedesc:") and line.rsplit(" ", 1)[-1].isdecimal()
        fields = None if described else _record_line(line, version)
        if fields is None and not described:
            if line.strip() and lost is None:
                lost = at
            at = line_end + 1
            continue
        if lost is not None:
            yield version, lost, None, content[lost:at]
            lost = None
        end = line_end + 1 + int(line.rsplit(" ", 1)[-1])
        body = content[line_end + 1 : end]
        if described:
            version = 2 if body[:1] == b"2" else 1
        else:
            yield version, at, fields, body
        at = end
    if lost is not None:
        yield version, lost, None, content[lost:]


def _from_arc(archives: DataFrame, row_of, schema: pa.Schema, columns: str) -> DataFrame:
    """``row_of`` each record of ARC files given as ``path`` and ``content``; None adds no row."""

    def rows_of(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for record in arc_records(content.as_py() or b""):
                    row = row_of(path.as_py(), *record)
                    rows += [row] if row else []
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(rows_of, columns)


def _capture(archive: str, version: int, offset: int, fields: dict[str, str] | None, body: bytes) -> dict | None:
    if fields is None:
        return None
    header = None
    if _STATUS_LINE.match(body):
        head, _, body = body.partition(_END)
        header = head.decode("utf-8", "replace")
    row = {k: fields[k] for k in ("url", "ip", "date", "content_type")}
    return row | {"archive": archive, "offset": offset, "arc_version": version, "http_header": header, "payload": body}


def read_arc(archives: DataFrame) -> DataFrame:
    """The captures in ARC files given as ``path`` and ``content``.

    Spark's ``binaryFile`` source returns such rows.  Files may be gzipped.
    Returns one row a capture with its archive, offset, header fields, HTTP
    header (null if it does not begin with an HTTP status line, whatever the
    URL) and payload.  Damaged parts are passed over, see :func:`damaged_parts`.
    """
    return _from_arc(archives, _capture, _CAPTURES, _CAPTURE_COLUMNS)


def damaged_parts(archives: DataFrame) -> DataFrame:
    """Where ARC files cannot be read: ``archive``, ``offset`` and ``bytes`` lost."""
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("bytes", pa.int64())])

    def part(archive: str, version: int, offset: int, fields: dict[str, str] | None, body: bytes) -> dict | None:
        return None if fields else {"archive": archive, "offset": offset, "bytes": len(body)}

    return _from_arc(archives, part, schema, "archive string, offset long, bytes long")


def _record_id(archive: Column, offset: Column) -> Column:
    digest = F.md5(F.concat_ws(" ", archive, offset).cast("binary"))
    pieces = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *pieces), F.lit(">"))


def to_warc(captures: DataFrame, order: Column, min_revisit_bytes: int = 100) -> DataFrame:
    """WARC records for ``captures``: ``record_id``, ``type`` and ``record``.

    Of captures with equal payloads of at least ``min_revisit_bytes``, the
    first by ``order`` (then by archive and offset) keeps the payload and the
    others refer to it.  ``record`` holds the whole record without its final
    line feed.
    """
    rows = captures.select(
        "*",
        _record_id(F.col("archive"), F.col("offset")).alias("record_id"),
        F.sha2("payload", 256).alias("digest"),
        F.octet_length("payload").alias("payload_bytes"),
        F.struct(order.alias("by"), "archive", "offset").alias("place"),
    )
    # One short row for each payload that was captured more than once.
    first = (
        rows.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct("place", "record_id", "url")).alias("first"), F.count("*").alias("captures"))
        .where("captures > 1")
    )
    rows = rows.join(first.select("digest", "first"), "digest", "left")
    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & (F.col("first.record_id") != F.col("record_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.col("http_header").isNotNull()
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    head = F.when(http, F.concat(F.col("http_header"), F.lit("\r\n\r\n"))).otherwise("").cast("binary")
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", date),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        # An extension field: a revisit has no payload to measure.
        field("WARC-Payload-Length", F.col("payload_bytes")),
        F.when(revisit, field("WARC-Refers-To", F.col("first.record_id"))),
        F.when(revisit, field("WARC-Refers-To-Target-URI", F.col("first.url"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.when(http, F.lit("Content-Type: application/http; msgtype=response")).otherwise(
            field("Content-Type", F.col("content_type"))
        ),
        field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), block, F.lit("\r\n\r").cast("binary"))
    return rows.select("record_id", kind.alias("type"), record.alias("record"))


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write the records of ``to_warc`` as gzipped WARC files in folder ``path``."""
    (
        records.select(F.col("record").cast("string"))
        .write.option("lineSep", "\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)\r?$", re.MULTILINE)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of a WARC file."""
    content = _unzipped(content)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        head_end = content.index(_END, at)
        head = content[at:head_end]
        fields = {k.decode().lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(head)}
        start = head_end + len(_END)
        at = start + int(fields["content-length"])
        yield fields, content[start:at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records in a folder of WARC files: their header fields and blocks."""
    schema = pa.schema([("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

    def records(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    rows.append({"fields": list(fields.items()), "block": block})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(records, "fields map<string,string>, block binary")
