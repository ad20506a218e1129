"""Encoding and header-first parsing of WARC records (ISO 28500).

Each record is written as a separate gzip member, with its compressed size in the standard's ``sl`` header field.
To skip a record, a reader only has to decompress its first bytes and can seek past the rest.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b"
MAX_HEADER_BYTES = 64 << 20

# A gzip header with one extra field, followed by the member's compressed and uncompressed sizes.
_GZIP_HEADER_PREFIX = (
    GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_SIZES = struct.Struct("<II")
_FIELD_NAME = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_CONTROL = re.compile(r"[\x00-\x08\x0a-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CHUNK_BYTES = 1024
_READ_CHUNK_BYTES = 1 << 20


class WarcError(ValueError):
    """Raised when WARC data is malformed or truncated."""


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding its Content-Length. Control characters in header values are percent-encoded."""
    if invalid_names := [name for name in fields if not _FIELD_NAME.fullmatch(name)]:
        raise ValueError(f"not a header field name: {invalid_names[0]!r}")
    lines = [
        f"{name}: {_CONTROL.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in fields.items()
    ]
    return b"%b\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        VERSION,
        "".join(lines).encode(),
        len(block),
        block,
    )


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a gzip member that records its size in the header."""
    deflated = zlib.compress(data, level, wbits=-zlib.MAX_WBITS)
    size = len(_GZIP_HEADER_PREFIX) + len(deflated) + 2 * _SIZES.size
    return (
        _GZIP_HEADER_PREFIX
        + _SIZES.pack(size, len(data))
        + deflated
        + _SIZES.pack(zlib.crc32(data), len(data))
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (status line and headers) and raw body."""
    separator = _BLANK_LINE.search(block)
    head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block.rstrip(), b"")
    )
    return head.decode(errors="replace"), body


class RecordReader:
    """Iterates over the records of a seekable file, yielding header fields keyed by lowercase name.

    Call ``block`` to get the current record's content; otherwise it is skipped, by seeking where possible.
    The file may be uncompressed, gzipped per record or gzipped as a whole.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._file_size = file.seek(0, io.SEEK_END)
        file.seek(0)
        self._is_gzip = file.read(2) == GZIP_MAGIC
        file.seek(0)
        self._buffer = bytearray()
        self._block_size = 0
        self._inflater = None
        # End offset and remaining uncompressed bytes of the current gzip member, if its header provides sizes.
        self._member_end = self._member_left = None
        self.bytes_decoded = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while header := self._next_header():
            fields = _parse_fields(header)
            if not fields.get("content-length", "").isdecimal():
                raise WarcError("a record has no valid Content-Length")
            self._block_size = int(fields["content-length"])
            yield fields
            self._skip(self._block_size)

    def block(self) -> bytes:
        """Return the current record's content block. It can only be read once."""
        size, self._block_size = self._block_size, 0
        # Read through the line breaks after the block so that the gzip member's checksum is verified.
        while len(self._buffer) < size:
            self._buffer += self._required(size + 8 - len(self._buffer))
        block = bytes(self._buffer[:size])
        del self._buffer[:size]
        return block

    def _next_header(self) -> bytes:
        while True:
            self._buffer = self._buffer.lstrip(b"\r\n")
            if (
                not b"WARC/".startswith(self._buffer[:5])
                or len(self._buffer) > MAX_HEADER_BYTES
            ):
                raise WarcError(
                    f"expected a record header, found {bytes(self._buffer[:20])!r}"
                )
            if separator := _BLANK_LINE.search(bytes(self._buffer)):
                del self._buffer[: separator.end()]
                return separator.string[: separator.start()]
            read = self._required if self._buffer else self._decode
            if not (chunk := read(max(_HEADER_CHUNK_BYTES, len(self._buffer)))):
                return b""
            self._buffer += chunk

    def _skip(self, size: int) -> None:
        remaining = size - len(self._buffer)
        del self._buffer[:size]
        if remaining <= 0:
            return
        if not self._is_gzip:
            self._seek(self._file.tell() + remaining)
        elif (
            self._member_end is not None
            and remaining <= self._member_left <= remaining + 4
        ):
            self._seek(self._member_end)
            self._inflater = None
        else:
            while remaining:
                remaining -= len(self._required(remaining))

    def _seek(self, position: int) -> None:
        if position > self._file_size:
            raise WarcError("the file ends inside a record")
        self._file.seek(position)

    def _required(self, size: int) -> bytes:
        if data := self._decode(size):
            return data
        raise WarcError("the file ends inside a record")

    def _decode(self, size: int) -> bytes:
        """Read up to ``size`` uncompressed bytes. The result is empty only at EOF."""
        size = min(size, _READ_CHUNK_BYTES)
        data = self._inflate(size) if self._is_gzip else self._file.read(size)
        self.bytes_decoded += len(data)
        return data

    def _inflate(self, size: int) -> bytes:
        while True:
            if self._inflater is None and not self._start_member():
                return b""
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(size, _HEADER_CHUNK_BYTES)
            )
            try:
                data = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise WarcError(f"damaged gzip data: {error}") from error
            if self._member_end is not None:
                self._member_left -= len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = self._member_end = None
            elif not compressed and not data:
                raise WarcError("the file ends inside a gzip member")
            if data:
                return data

    def _start_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(len(_GZIP_HEADER_PREFIX) + _SIZES.size)
        if not header:
            return False
        self._file.seek(start)
        self._inflater, self._member_end = zlib.decompressobj(zlib.MAX_WBITS | 16), None
        if (
            len(header) == len(_GZIP_HEADER_PREFIX) + _SIZES.size
            and header[3] & 4
            and header[12:16] == _GZIP_HEADER_PREFIX[12:]
        ):
            size, self._member_left = _SIZES.unpack(header[len(_GZIP_HEADER_PREFIX) :])
            self._member_end = start + size if size > len(header) else None
        return True


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    name = None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line[:1] in " \t" and name:
            fields[name] += " " + line.strip(" \t\r")
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcError(f"not a header field: {line[:40]!r}")
        name = name.strip().lower()
        value = value.strip(" \t\r")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
