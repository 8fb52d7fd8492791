"""Encode and parse WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
_MAX_HEAD_BYTES = 1 << 20
_PEEK_BYTES = 512
_CHUNK_BYTES = 1 << 16
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", whose eight bytes hold the member's compressed and uncompressed sizes.
# Crawlers write this field so that a record can be skipped without decompressing it.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_DEFLATE_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = struct.pack("<H2sH", 12, b"sl", 8)


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialise one record and set its Content-Length. Control characters in headers are percent-encoded."""
    fields = [
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    ]
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), field)
                for field in fields
            ),
        ]
    )
    record = b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])
    if not compress:
        return record
    deflated = zlib.compress(record, 1, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    compressed_size = _SIZED_HEADER_BYTES + len(deflated) + len(trailer)
    return (
        struct.pack(
            _SIZED_HEADER,
            _DEFLATE_WITH_EXTRA,
            _SKIP_FIELD,
            compressed_size,
            len(record),
        )
        + deflated
        + trailer
    )


def read_records(
    file: BinaryIO,
    size: int,
    header_filter: Callable[[dict[str, str]], bool],
    include_blocks: bool,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the headers, keyed by lower-case name, and block of each matching record in a file of ``size`` bytes.

    Headers are parsed first. Unneeded blocks are skipped with a seek where possible, and are otherwise
    decompressed and discarded in small chunks. A corrupt or truncated file raises ValueError.
    """
    stream = _ArchiveStream(file, size)
    while (raw_headers := stream.read_head()) is not None:
        version, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", raw_headers.decode(errors="replace")
        ).split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(
                f"expected a WARC record with a Content-Length, but found {raw_headers[:60]!r}"
            )
        length = int(headers["content-length"])
        is_match = header_filter(headers)
        if is_match and include_blocks:
            yield headers, stream.read(length)
            continue
        stream.skip(length)
        if is_match:
            yield headers, None


class _ArchiveStream:
    """A byte stream over an archive that decompresses only as much as is requested."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size
        self._is_gzip = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        self._buffer = b""
        self._inflater = None
        # The current gzip member's end offset and remaining uncompressed size, if its header provides them.
        self._member_end, self._member_left = None, 0

    def read_head(self) -> bytes | None:
        """Read up to the next blank line, or return None at the end of the archive."""
        while True:
            self._buffer = self._buffer.lstrip(b"\r\n")
            if BLANK_LINE in self._buffer:
                raw_headers, _, self._buffer = self._buffer.partition(BLANK_LINE)
                return raw_headers
            chunk = self._unpack(max(_PEEK_BYTES, len(self._buffer)))
            if not chunk and not self._buffer:
                return None
            if not chunk or len(self._buffer) > _MAX_HEAD_BYTES:
                raise ValueError("a record's headers do not end")
            self._buffer += chunk

    def read(self, length: int) -> bytes:
        """Read the next ``length`` bytes."""
        return b"".join(self._parts(length))

    def skip(self, length: int) -> None:
        """Skip a block of ``length`` bytes."""
        unbuffered_bytes = length - len(self._buffer)
        if unbuffered_bytes > 0 and not self._is_gzip:
            self._jump(self._file.tell() + unbuffered_bytes)
        elif (
            unbuffered_bytes > 0
            and self._member_end
            and self._member_left == unbuffered_bytes + len(BLANK_LINE)
        ):
            self._jump(self._member_end)
        else:
            for _ in self._parts(length):
                pass

    def _jump(self, position: int) -> None:
        if position > self._size:
            raise ValueError("the archive ends inside a record")
        self._file.seek(position)
        self._buffer, self._inflater = b"", None

    def _parts(self, length: int) -> Iterator[bytes]:
        chunk, self._buffer = self._buffer[:length], self._buffer[length:]
        yield chunk
        while length := length - len(chunk):
            if not (chunk := self._unpack(min(length, _CHUNK_BYTES))):
                raise ValueError("the archive ends inside a record")
            yield chunk

    def _unpack(self, max_bytes: int) -> bytes:
        if not self._is_gzip:
            return self._file.read(max_bytes)
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(max_bytes, _PEEK_BYTES)
            )
            try:
                data = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise ValueError(f"damaged gzip data ({error})") from error
            self._member_left -= len(data)
            if self._inflater.eof:
                self._file.seek(self._file.tell() - len(self._inflater.unused_data))
                self._inflater = None
            elif not compressed and not data:
                raise ValueError("the archive ends inside a gzip member")
            if data:
                return data
        return b""

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_SIZED_HEADER_BYTES)
        self._file.seek(start)
        prefix, extra_field, compressed_size, self._member_left = struct.unpack(
            _SIZED_HEADER, header.ljust(_SIZED_HEADER_BYTES)
        )
        has_size_field = (prefix, extra_field) == (
            _DEFLATE_WITH_EXTRA,
            _SKIP_FIELD,
        ) and compressed_size > _SIZED_HEADER_BYTES
        self._member_end = start + compressed_size if has_size_field else None
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)
