"""Serialization and parsing of WARC 1.1 records and chunked HTTP messages. Runs on the executors."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Keep chunks small because the unconsumed part of a chunk is copied after every gzip member.
_CHUNK_BYTES = 2**14


class GzipStreamReader(io.RawIOBase):
    """A streaming reader for concatenated gzip members. Returns all recoverable data from a truncated file."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._member = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            chunk = self._member.unconsumed_tail
            if self._member.eof:
                chunk, self._member = self._member.unused_data, zlib.decompressobj(
                    GZIP_WBITS
                )
            chunk = chunk or self._stream.read(_CHUNK_BYTES)
            decompressed = self._member.decompress(chunk, len(buffer))
            if decompressed or not chunk:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as it appears after ``sha1:`` in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Yield (headers, block, is_truncated) for each record, with header names lowercased."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not b"WARC/".startswith(version[:5]):
            raise ValueError(f"a record begins with {version[:40]!r}")
        headers, headers_complete = _read_headers(stream)
        if not headers_complete:
            yield headers, b"", True
            return
        if not (length := headers.get("content-length", "")).isdecimal():
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length))
        yield headers, block, len(block) < int(length)


def _read_headers(stream: BinaryIO) -> tuple[dict[str, str], bool]:
    """Return the headers parsed from complete lines and whether the terminating blank line was reached."""
    headers, name = {}, ""
    while (raw_line := stream.readline()).endswith(b"\n"):
        if not (line := raw_line.rstrip(CRLF).decode(errors="replace")):
            return headers, True
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers, False


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_size]
        for offset in range(0, len(payload), chunk_size)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body without chunk framing, extensions or trailers. Raises ValueError if malformed."""
    head, blank_line, body = message.partition(2 * CRLF)
    if not blank_line:
        raise ValueError("the HTTP head does not end")
    if (
        b"chunked"
        not in head.lower().partition(b"\ntransfer-encoding:")[2].partition(CRLF)[0]
    ):
        return body
    chunks, offset = [], 0
    while chunk_size := int(
        body[offset : (start := body.index(CRLF, offset) + 2)].partition(b";")[0], 16
    ):
        offset = start + chunk_size + 2
        if chunk_size < 0 or body[offset - 2 : offset] != CRLF:
            raise ValueError("a chunk is not as long as it says")
        chunks.append(body[start : offset - 2])
    return b"".join(chunks)
