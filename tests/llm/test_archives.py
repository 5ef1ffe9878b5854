"""Packages written and read back record by record."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import warc

PAGE = "<p>" + "körper " * 40 + "</p>"


@pytest.fixture(scope="module")
def read_back(spark):
    rows = [(3, "http://a.example/x y", PAGE), (1, None, PAGE), (2, "http://b.example/", PAGE), (4, "u", "short"),
            (5, "u", "short"), (6, "u", None), (None, "u", PAGE), (7, "u", "x\r\n\r\n" * 50_000), (8, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = warc.archive_pages(pages, "page_id", "url", F.col("html"))
    found = warc.read_archives(packages, range_bytes=2000).collect()
    assert packages.agg(F.sum("records")).first()[0] == len(rows) == len(found)
    return {r["record_id"]: r for r in found}


def test_payloads_round_trip(read_back):
    assert read_back["1"]["payload"].decode() == PAGE and read_back["1"]["record_type"] == "response"
    assert read_back["7"]["payload"].decode() == "x\r\n\r\n" * 50_000
    assert read_back["6"]["payload"] == b"" == read_back["8"]["payload"]


def test_later_copies_revisit_the_first(read_back):
    for key in ("2", "3", None):
        copy = read_back[key]
        assert (copy["record_type"], copy["refers_to"], copy["payload"]) == ("revisit", "1", None)
        assert copy["payload_bytes"] == len(PAGE.encode())
        assert copy["payload_digest"] == read_back["1"]["payload_digest"]
    assert read_back["4"]["record_type"] == read_back["5"]["record_type"] == "response"


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.archive_pages(pages, "page_id", "url", F.col("html"))).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_located_in_both_directory_formats(monkeypatch, wide):
    if wide:  # makes the writer use ZIP64 fields for tiny members
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    parts = {"archive/data.warc.gz": b"a" * 50, "indexes/index.cdx": b"b" * 20, "archive/é": b""}
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for name, data in parts.items():
            package.writestr(name, data)
        package.comment = b"made for the test"
    assert (b"PK\6\6" in out.getvalue()) == wide
    file = pa.BufferReader(out.getvalue())
    members = warc.package_members(file)
    assert members.keys() == parts.keys()
    for name, (at, length) in members.items():
        assert out.getvalue()[at:at + length] == parts[name]


def test_compressed_members_are_refused():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/data.warc.gz", b"a" * 50)
    with pytest.raises(ValueError, match="compressed"):
        warc.package_members(pa.BufferReader(out.getvalue()))


def _foreign_record(kind, uri, body, http=True, digest=None):
    """A record as another program may write it (made up for the test)."""
    block = (b"HTTP/1.1 200 OK\r\ncontent-type: text/plain\r\n\r\n" if http else b"") + body
    lines = ["WARC/1.0", f"WARC-Record-ID: <urn:uuid:{uri}>", f"Warc-Type: {kind}", f"WARC-Target-URI: {uri}",
             "Content-Type: " + ("application/http; msgtype=response" if http else "application/warc-fields")]
    if digest:
        lines.append(f"WARC-Payload-Digest: {digest}")
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _package(path, records):
    """Two archives, one of them uncompressed, with an index each, one of them compressed."""
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as package:
        for name, squeeze in (("crawl-1.warc.gz", gzip.compress), ("crawl-2.warc", bytes)):
            data, lines = b"", ["!meta {\"format\": \"cdxj\"}"]
            for kind, uri, body in records:
                digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
                record = squeeze(_foreign_record(kind, f"{name}/{uri}", body, kind == "response", digest))
                if kind == "response":  # indexes leave out records about the crawl itself
                    lines.append(f"example,{uri})/ 2020 " + json.dumps({"filename": name, "offset": str(len(data)), "length": str(len(record))}))
                data += record
            package.writestr(f"archive/{name}", data)
            index = "\n".join(lines).encode()
            package.writestr(f"indexes/{name}.cdx" + ".gz" * (squeeze is bytes), gzip.compress(index) if squeeze is bytes else index)
        package.writestr("pages/pages.jsonl", b"{}" * 99, zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("range_bytes", [1, 700, 1 << 20])
def test_packages_of_other_programs_are_read_whole(spark, tmp_path, range_bytes):
    records = [("warcinfo", "about", b"software: none"), ("response", "a", b"x\r\n\r\ny" * 60), ("response", "b", b""),
               ("metadata", "more", b"k: v"), ("response", "c", "é".encode() * 300)]
    _package(tmp_path / "crawl.wacz", records)
    packages = spark.createDataFrame([(f"file://{tmp_path}/crawl.wacz", 1)], "path string, bytes long")
    found = {r["record_id"]: r for r in warc.read_archives(packages, range_bytes=range_bytes).collect()}
    want = {f"urn:uuid:{name}/{uri}": (kind, body) for name in ("crawl-1.warc.gz", "crawl-2.warc") for kind, uri, body in records}
    assert {k: (r["record_type"], bytes(r["payload"])) for k, r in found.items()} == want
    assert all(r["payload_digest"] == hashlib.sha256(want[k][1]).hexdigest() for k, r in found.items())


def test_damaged_payloads_are_an_error():
    with pytest.raises(ValueError, match="damaged record"):
        warc.parse_record(_foreign_record("response", "a", b"abc", digest="sha1:" + "A" * 32))
