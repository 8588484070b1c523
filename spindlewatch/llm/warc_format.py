"""Serialisation and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_NEWLINE = b"\r\n"
_GZIP_WINDOW = 31
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked", re.IGNORECASE | re.MULTILINE
)


class MalformedArchiveError(ValueError):
    """Raised when WARC or HTTP framing is invalid."""


def base32_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest in Base32, as used in WARC headers."""
    return base64.b32encode(sha1).decode()


def pack_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting fields whose value is None."""
    headers = {name: value for name, value in fields.items() if value is not None} | {
        "Content-Length": len(block)
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + 2 * _NEWLINE,
        1,
        _GZIP_WINDOW,
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercased names) and block, holding one record in memory at a time."""
    for version in archive:
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedArchiveError(f"Expected a record, found {version[:40]!r}")
        fields, name = {}, ""
        while line := archive.readline().rstrip(_NEWLINE).decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := archive.read(int(length))) < int(
            length
        ):
            raise MalformedArchiveError(
                f"Record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding it if chunked. Chunk extensions and trailers are skipped."""
    headers, separator, body = message.partition(2 * _NEWLINE)
    if not separator:
        raise MalformedArchiveError("HTTP header does not end")
    if not _CHUNKED.search(headers):
        return body
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size + len(_NEWLINE)
        if body[position - len(_NEWLINE) : position] != _NEWLINE:
            break
        chunks.append(body[chunk_header.end() : chunk_header.end() + size])
    raise MalformedArchiveError("broken chunk framing")
