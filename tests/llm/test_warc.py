"""Test ARC and WARC parsing and conversion on synthetic crawls, some deliberately corrupted."""

from __future__ import annotations

import gzip
import zlib
from datetime import datetime
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgeloom.llm import archive_formats as formats
from edgeloom.llm import warc
from tests.support import assert_same_rows, list_visible_names

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = (
    "<p>é</p>\r\n\r\nWARC/1.1\r\n\nhttp://a/ 1.1.1.1 20000101000000 text/html 3\n\0".encode()
    * 3
)


def build_arc_record(
    url: str,
    content: bytes,
    date: str = "19990102030405",
    kind: str = "text/html",
    version: int = 1,
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def build_version_block(version: int) -> bytes:
    content = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    return build_arc_record(
        "filedesc://crawl.arc", content, kind="text/plain", version=version
    )


@pytest.fixture
def crawl(tmp_path) -> str:
    """Create a directory with an uncompressed ARC v1 file and a gzipped ARC v2 file."""
    v1_records = [
        build_arc_record(
            "http://example.com/a page", HTTP_HEADER + PAGE, "200005060708"
        ),
        build_arc_record("http://example.com/small", HTTP_HEADER + b"tiny"),
        build_arc_record(
            "dns:example.com", b"example.com. 60 IN A 192.0.2.7", kind="text/dns"
        ),
        build_arc_record("ftp://example.com/file", PAGE, kind="no-type"),
    ]
    v2_records = [
        build_arc_record(
            "http://example.com/first",
            HTTP_HEADER + PAGE,
            kind="text/html; charset=utf-8",
            version=2,
        ),
        build_arc_record("http://example.com/tied", HTTP_HEADER + PAGE, version=2),
        build_arc_record("http://example.com/small2", HTTP_HEADER + b"tiny", version=2),
        build_arc_record("http://example.com/empty", HTTP_HEADER, version=2),
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "old.arc").write_bytes(b"".join([build_version_block(1), *v1_records]))
    (crawl_dir / "new.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [build_version_block(2), *v2_records]))
    )
    return str(crawl_dir)


def members(content: bytes) -> list[bytes]:
    decompressed = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        decompressed.append(decompressor.decompress(content))
        content = decompressor.unused_data
    return decompressed


def test_arc_to_warc_conversion_preserves_records(strained, crawl, tmp_path):
    output_dir = str(tmp_path / "warc")
    catalogue_df = warc.convert_arc(strained, crawl, output_dir)
    warc_df = warc.read_warc(strained, output_dir)
    common_columns = "record_id", "record_type", "captured_at", "refers_to", "problem"
    assert_same_rows(
        warc_df.select(*common_columns), catalogue_df.select(*common_columns)
    )
    resolved_df = warc.resolve_revisits(warc_df, "url").filter(
        "record_type != 'warcinfo'"
    )
    expected = [
        ("http://example.com/a%20page", "revisit", PAGE, "http://example.com/first"),
        ("http://example.com/small", "response", b"tiny", None),
        ("dns:example.com", "response", b"example.com. 60 IN A 192.0.2.7", None),
        ("ftp://example.com/file", "resource", PAGE, None),
        ("http://example.com/first", "response", PAGE, None),
        ("http://example.com/tied", "revisit", PAGE, "http://example.com/first"),
        ("http://example.com/small2", "response", b"tiny", None),
        ("http://example.com/empty", "response", b"", None),
    ]
    assert_same_rows(
        resolved_df.select("url", "record_type", "payload", "original_url"), expected
    )
    assert {row.captured_at for row in resolved_df.collect()} == {
        datetime(1999, 1, 2, 3, 4, 5),
        datetime(2000, 5, 6, 7, 8),
    }


def test_conversion_is_idempotent_and_writes_one_valid_gzip_member_per_record(
    spark, crawl, tmp_path
):
    runs = []
    for _ in range(2):
        warc.convert_arc(spark, crawl, str(tmp_path / "warc"))
        assert all(
            name.endswith(".warc.gz") for name in list_visible_names(tmp_path / "warc")
        )
        runs.append(
            sorted(
                member
                for path in (tmp_path / "warc").glob("w*")
                for member in members(path.read_bytes())
            )
        )
    assert runs[0] == runs[1] and len(runs[0]) == 10
    for record in runs[0]:
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body[:-4]
        assert (version, body[-4:], int(fields["Content-Length"])) == (
            "WARC/1.1",
            b"\r\n\r\n",
            len(block),
        )
        assert fields["WARC-Block-Digest"] == f"sha256:{sha256(block).hexdigest()}"
        assert fields["WARC-Record-ID"].startswith("<urn:uuid:") and fields[
            "WARC-Date"
        ].endswith("Z")
        if fields["WARC-Type"] == "revisit":
            assert (block, fields["WARC-Payload-Digest"]) == (
                HTTP_HEADER,
                f"sha256:{sha256(PAGE).hexdigest()}",
            )


@given(
    st.lists(st.binary() | st.sampled_from([PAGE, b"\n", HTTP_HEADER])),
    st.sampled_from([1, 2]),
)
def test_length_delimited_records_round_trip_arbitrary_bytes(payloads, version):
    arc_bytes = build_version_block(version) + b"".join(
        build_arc_record("http://a/", payload, version=version) for payload in payloads
    )
    assert [record.content for record in formats.read_arc_records(arc_bytes)][
        1:
    ] == payloads
    warc_bytes = b"".join(
        formats.truncated_gzip_member(formats.serialize_warc_record({}, payload))
        + b"\0"
        for payload in payloads
    )
    assert [
        record.block for record in formats.read_warc_records(warc_bytes)
    ] == payloads


def test_gzip_round_trip_of_16_mib_record():
    record = b"x" * (1 << 24)
    assert gzip.decompress(formats.truncated_gzip_member(record) + b"\0") == record


VALID_RECORD = build_arc_record("http://a/", b"sound")


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"not a header\nnor this\n" + VALID_RECORD, ["bad_header", b"sound"]),
        (
            build_arc_record("http://a/", b"abc", date="19991399000000") + VALID_RECORD,
            ["bad_date", b"sound"],
        ),
        (
            VALID_RECORD.replace(b" 5\n", b" 2\n") + VALID_RECORD,
            ["wrong_length", b"sound"],
        ),
        (
            VALID_RECORD + VALID_RECORD.replace(b" 5\n", b" 999999999999\n"),
            [b"sound", "truncated"],
        ),
        (
            gzip.compress(VALID_RECORD, mtime=0)
            + gzip.compress(VALID_RECORD, mtime=0)[:20],
            [b"sound", "bad_compression"],
        ),
        (b"", []),
    ],
    ids=["header", "date", "length", "truncated", "compression", "empty"],
)
def test_reader_reports_corrupt_records_and_continues(content, expected):
    assert [record[-1] for record in formats.read_arc_records(content)] == expected


def test_corrupt_records_are_reported_in_problem_column(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.arc").write_bytes(b"junk\n" + VALID_RECORD)
    record = formats.serialize_warc_record({"WARC-Type": "resource"}, b"sound")
    (tmp_path / "in" / "a.warc").write_bytes(
        record.replace(b"sound", b"wound") + b"junk\n" + record + record[:-6]
    )
    catalogue_df = warc.convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(
        catalogue_df.select("offset", "problem"), [(0, "bad_header"), (5, None)]
    )
    assert [
        row.payload for row in warc.read_warc(spark, str(tmp_path / "out")).collect()
    ] == [b"sound"]
    problems = [
        row.problem for row in warc.read_warc(spark, str(tmp_path / "in")).collect()
    ]
    assert problems == ["wrong_digest", "bad_header", None, "truncated"]


def test_empty_input_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        warc.convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        == []
    )
    assert (
        warc.resolve_revisits(warc.read_warc(spark, str(tmp_path / "out"))).collect()
        == []
    )
