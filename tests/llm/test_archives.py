"""ARC files written by hand, converted to WARC and read back."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from staylens.llm import archives

V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
LONG = bytes(range(256)) * 2 + b"\r\n\r\nWARC/1.1\r\n"


def arc(block: bytes, captures: list[tuple[str, str, bytes]]) -> bytes:
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n%b\n" % (len(block), block)
    rest = "" if block is V1 else "200 - - 0 t.arc "
    for url, date, body in captures:
        out += f"{url} 10.0.0.1 {date} text/html {rest}{len(body)}\n".encode() + body + b"\n"
    return out


def http(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + payload


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    files = [
        ("one.arc", arc(V1, [("http://a/ b", "20010203040506", http(LONG)), ("http://a/s", "20010203040507", http(b"tiny"))])),
        ("two.arc.gz", gzip.compress(arc(V2, [("https://b/", "20020203040506", http(LONG)), ("dns:b", "20020203040506", LONG)]))),
        ("three.arc", arc(V2, [("http://a/s", "20030203040507", http(b"tiny")), ("http://e/", "20030203040508", b"")])),
        ("none.arc", b""),
    ]
    source = spark.createDataFrame([(n, bytearray(c)) for n, c in files], "path string, content binary")
    path = str(tmp_path_factory.mktemp("warc") / "out")
    archives.write_warc(archives.to_warc(archives.read_arc(source), F.col("date")), path, records_per_file=2)
    return archives.read_warc(spark, path).collect()


def test_round_trip(converted):
    kinds = sorted((r["fields"]["warc-target-uri"], r["fields"]["warc-type"]) for r in converted)
    assert kinds == [
        ("dns:b", "revisit"),
        ("http://a/ b", "response"),
        ("http://a/s", "response"),
        ("http://a/s", "response"),
        ("http://e/", "resource"),
        ("https://b/", "revisit"),
    ]
    (first,) = [r for r in converted if r["fields"]["warc-target-uri"] == "http://a/ b"]
    assert first["fields"]["warc-date"] == "2001-02-03T04:05:06Z"
    assert bytes(first["block"]) == http(LONG)
    for record in converted:
        fields, block = record["fields"], bytes(record["block"])
        assert fields["warc-block-digest"] == "sha256:" + hashlib.sha256(block).hexdigest()
        if fields["warc-type"] == "revisit":
            assert fields["warc-refers-to"] == first["fields"]["warc-record-id"]
            assert fields["warc-payload-digest"] == "sha256:" + hashlib.sha256(LONG).hexdigest()
            assert fields["warc-payload-length"] == str(len(LONG))
    assert len({r["fields"]["warc-record-id"] for r in converted}) == len(converted)


def test_damaged_length():
    content = arc(V1, [("http://a/", "20010203040506", b"whole")])[:-4]
    ((version, _, fields, body),) = archives.arc_records(content)
    assert (version, fields["url"], body) == (1, "http://a/", b"wh")


def test_http_captures_are_responses_whatever_the_url():
    urls = ["ftp://a/x", "//a/b", "www.a.org/p", "", "dns:a"]
    content = arc(V1, [(url, "20010203040506", http(b"page")) for url in urls])
    rows = [archives._capture("a", *record) for record in archives.arc_records(content)]
    assert [(r["url"], r["payload"], r["http_header"] is None) for r in rows] == [(url, b"page", False) for url in urls]


def test_damaged_parts_are_passed_over_and_reported(spark):
    good = arc(V1, [("http://a/", "20010203040506", b"first")])
    after = b"http://b/ 10.0.0.1 20010203040507 text/html 6\nsecond\n"
    broken = [b"garbage\n", b"http://x/ 10.0.0.1 20010203040507 text/html many\nits body\n", b"\xff\xfe\x00 1\n\nmore 2\n"]
    files = [(str(i), bytearray(good + b + after)) for i, b in enumerate(broken)] + [("tail", bytearray(good + b"cut off"))]
    source = spark.createDataFrame(files, "path string, content binary")
    found = sorted((r["archive"], bytes(r["payload"])) for r in archives.read_arc(source).collect())
    assert found == [(name, p) for name in ("0", "1", "2") for p in (b"first", b"second")] + [("tail", b"first")]
    lost = {r["archive"]: (r["offset"], r["bytes"]) for r in archives.damaged_parts(source).collect()}
    assert lost == {str(i): (len(good), len(b)) for i, b in enumerate(broken)} | {"tail": (len(good), 7)}


def test_no_archives(spark):
    none = spark.createDataFrame([], "path string, content binary")
    assert archives.to_warc(archives.read_arc(none), F.col("date")).count() == 0
