"""WARC files written, read back and read as other tools write them."""

from __future__ import annotations

import gzip

import pytest

from paddock.llm import warc

SCHEMA = "headers map<string,string>, block binary"


def record(kind: str, block: bytes, name: str = "Content-Length") -> bytes:
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{kind}>\r\n{name}: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_come_back_as_written(spark, tmp_path, compression):
    # Made-up blocks: empty, not UTF-8, with line ends at both ends, and one that holds a record itself.
    blocks = [b"", b"\xff\x00\r\n\r\n", b"\r\n\r\nx", b"a" + b"\r\n\r\n" + record("inner", b"b"), b"long " * 100_000, b"", b""]
    rows = [({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:x:{i}>", "X": "two\r\nlines", "Content-Length": str(len(b))}, b) for i, b in enumerate(blocks)]
    warc.write_warc(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(tmp_path / "out"), compression)
    found = warc.read_warc(spark, str(tmp_path / "out")).collect()
    assert [bytes(r.block) for r in found] == blocks
    assert [r.record_id for r in found] == [f"<urn:x:{i}>" for i in range(len(blocks))]
    assert found[0].headers["X"] == "two lines" and found[0].refers_to is None


def test_captures_of_several_files_give_derivatives(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>Text</p>"
    # Each record is compressed on its own, as crawlers do.
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in (record("warcinfo", b"x"), record("response", page, "content-length"))))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record("request", b"GET /\r\n\r\n")))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b""))
    records = warc.read_warc(spark, str(tmp_path))
    assert sorted(r.type for r in records.collect()) == ["request", "response", "warcinfo"]
    derived = warc.derive_records(records.where("type = 'response'").selectExpr("1L as page_id", "*"))
    warc.write_warc(derived, str(tmp_path / "derived"))
    again = {r.type: r for r in warc.read_warc(spark, str(tmp_path / "derived")).collect()}
    assert bytes(again["conversion"].block) == b"T\nText" and again["metadata"].refers_to == "<urn:x:response>"


@pytest.mark.parametrize("data", [record("response", b"long text")[:-9], b"no record\r\n\r\nat all"])
def test_broken_files_fail(spark, tmp_path, data):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(data))
    with pytest.raises(Exception, match="cut off|Content-Length"):
        warc.read_warc(spark, str(tmp_path)).collect()
