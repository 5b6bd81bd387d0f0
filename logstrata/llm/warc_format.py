"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**15


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        """Parse an uncompressed record, raising ``ValueError`` if it is malformed or truncated."""
        fields, body = split_message(content)
        length = int(fields.get("content-length", -1))
        if not content.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError(f"not one whole WARC record: {content[:80]!r}")
        return cls(fields, body[:length])


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP 200 response header for an HTML payload of the given size."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_header("HTTP/1.1 200 OK", fields)


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, omitting null fields and adding the block's digest and length."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    record = (
        _format_header("WARC/1.1", {**fields, **block_fields}) + block + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def split_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and body."""
    header, _, body = content.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise EOFError(f"the archive ends within the record at offset {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE
