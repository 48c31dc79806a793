"""Web archive record formats: ARC versions 1 and 2 (Burner and Kahle, 1996) and WARC 1.1 (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from hashlib import sha256
from typing import NamedTuple

COMPRESSION_LEVEL = 1

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 24
_DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
_HEADERS_END = re.compile(rb"\r?\n\r?\n")

# Header patterns by ARC version. Version 2 adds the result code, checksum, location, offset and file name.
# Legacy crawlers left spaces in URLs and content types, and some wrote dates with only day or minute precision.
_COMMON_FIELDS = rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>[0-9]{8}(?:[0-9]{2}){0,3}) (?P<content_type>.+?) "
_ARC_HEADERS = {
    1: re.compile(_COMMON_FIELDS + rb"(?P<length>[0-9]{1,15})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS
        + rb"(?:[0-9]+|-) \S+ \S+ (?:[0-9]+|-) \S+ (?P<length>[0-9]{1,15})\r?\n"
    ),
}


class ArcRecord(NamedTuple):
    offset: int
    version: int
    url: str
    ip: str
    captured_at: datetime
    content_type: str
    content: bytes


class WarcRecord(NamedTuple):
    """A parsed WARC record. The keys of ``fields`` are lowercased."""

    offset: int
    fields: dict[str, str]
    block: bytes


class CorruptRegion(NamedTuple):
    """The start of a byte range that contains no valid record."""

    offset: int
    problem: str


def _open_stream(content: bytes) -> io.BufferedIOBase:
    """Open content that is uncompressed, gzipped as a whole or gzipped per record. Offsets count uncompressed bytes."""
    stream = io.BufferedReader(io.BytesIO(content))
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def _read_up_to(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks to avoid preallocating memory for an untrusted length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _decode_text(field: bytes) -> str:
    return field.decode(errors="replace")


def _parse_arc_date(digits: bytes) -> datetime | None:
    try:
        return datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, len(digits), 2))
        )
    except ValueError:
        return None


def read_arc_records(content: bytes) -> Iterator[ArcRecord | CorruptRegion]:
    """Parse ARC records using their declared lengths. After corrupt data, resume at the next header line.

    A version block, whose URL starts with ``filedesc:``, determines the header layout of subsequent records.
    """
    stream = _open_stream(content)
    version = 1
    needs_resync = False
    offset = 0
    try:
        while line := stream.readline():
            if line.startswith(b"filedesc:"):
                version = 2 if _ARC_HEADERS[2].fullmatch(line) else 1
            if header := _ARC_HEADERS[version].fullmatch(line):
                body, date = _read_up_to(
                    stream, int(header["length"])
                ), _parse_arc_date(header["date"])
                # A version block's declared length may include the newline that separates records.
                needs_resync = (
                    not line.startswith(b"filedesc:")
                    and stream.readline().strip() != b""
                )
                if len(body) < int(header["length"]):
                    yield CorruptRegion(offset, "truncated")
                elif needs_resync or date is None:
                    yield CorruptRegion(
                        offset, "wrong_length" if needs_resync else "bad_date"
                    )
                else:
                    url, ip, content_type = (
                        _decode_text(header[name])
                        for name in ("url", "ip", "content_type")
                    )
                    yield ArcRecord(offset, version, url, ip, date, content_type, body)
            elif line.strip() and not needs_resync:
                needs_resync = True
                yield CorruptRegion(offset, "bad_header")
            offset = stream.tell()
    except _DECOMPRESSION_ERRORS:
        yield CorruptRegion(offset, "bad_compression")


def read_warc_records(content: bytes) -> Iterator[WarcRecord | CorruptRegion]:
    """Parse WARC records using their declared lengths. After corrupt data, resume at the next version line."""
    stream = _open_stream(content)
    needs_resync = False
    offset = 0
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields, needs_resync = _read_warc_fields(stream), True
                if not re.fullmatch(r"[0-9]{1,15}", fields.get("content-length", "")):
                    yield CorruptRegion(offset, "bad_header")
                elif (
                    len(
                        block := _read_up_to(
                            stream, length := int(fields["content-length"])
                        )
                    )
                    < length
                ):
                    yield CorruptRegion(offset, "truncated")
                else:
                    needs_resync = False
                    yield WarcRecord(offset, fields, block)
            elif line.strip() and not needs_resync:
                needs_resync = True
                yield CorruptRegion(offset, "bad_header")
            offset = stream.tell()
    except _DECOMPRESSION_ERRORS:
        yield CorruptRegion(offset, "bad_compression")


def _read_warc_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while (line := _decode_text(stream.readline())).strip():
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    separator = _HEADERS_END.search(content)
    return (
        (content[: separator.end()], content[separator.end() :])
        if separator
        else (content, b"")
    )


def escape_url(url: str) -> str:
    """Percent-encode the spaces and control characters in a URL."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def labelled_digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def serialize_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding its content length and block digest. Fields without a value are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields.items() if value
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def truncated_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the record's length. If it is nonzero, an empty member is appended first.
    """
    member = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
