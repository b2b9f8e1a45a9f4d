"""Parse and serialize WARC records: headers, a blank line, a block of ``Content-Length`` bytes, and two CRLFs."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

# Guards against decompression bombs. A body that would exceed this size is returned still compressed.
MAX_INFLATED_BYTES = 64 << 20

_MAX_HEADER_LINE = 1 << 24
_READ_STEP = 1 << 24
_INFLATE_STEP = 1 << 12
_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HTTP_STATUS = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_LINE_BREAK = re.compile(r"[\r\n]")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


class RecordContent(NamedTuple):
    """The parsed content of a record block. Only HTTP messages have headers, and only responses have a status."""

    http_status: int | None
    http_headers: dict[str, str] | None
    payload: bytes | None


class WarcRecord:
    """A WARC record with parsed ``headers``, keyed by lowercase name, and a lazily read block."""

    def __init__(
        self,
        stream: BinaryIO,
        offset: int,
        headers: dict[str, str],
        archive_size: int | None,
    ) -> None:
        if not re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", "")):
            raise CorruptArchiveError(f"the record at byte {offset} states no length")
        self.offset, self.headers = offset, headers
        self._stream = stream
        self._end = stream.tell() + int(length)
        if archive_size is not None and self._end > archive_size:
            raise CorruptArchiveError(
                f"the record at byte {offset} is longer than the rest of the archive"
            )

    def skip(self) -> None:
        """Seek past the block without buffering or decoding it."""
        self._stream.seek(self._end)
        if self._stream.read(1) not in (b"\r", b"\n"):
            raise CorruptArchiveError(
                f"the record at byte {self.offset} does not end where its length says"
            )

    def content(self) -> RecordContent:
        """Read and parse the block. For an HTTP message, the payload is the dechunked and decompressed body.

        Crawlers often decode a body but keep its headers, so a body that does not match its declared encoding is
        left unchanged. The same applies if its decompressed size would exceed ``MAX_INFLATED_BYTES``.
        """
        # Read in bounded chunks: read() allocates the full requested size, and Content-Length may be wrong.
        block = b"".join(
            iter(
                lambda: self._stream.read(
                    min(self._end - self._stream.tell(), _READ_STEP)
                ),
                b"",
            )
        )
        self.skip()
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return RecordContent(None, None, block)
        head, *rest = _HTTP_HEAD_END.split(block, maxsplit=1)
        headers = _parse_headers(head.split(b"\n")[1:])
        status = _HTTP_STATUS.match(head)
        body = b"".join(rest)
        if "chunked" in headers.get("transfer-encoding", "").lower():
            body = _decode_chunked(body)
        if (encoding := headers.get("content-encoding", "").lower()) in (
            "gzip",
            "x-gzip",
            "deflate",
        ):
            body = _decompress_body(body, encoding)
        return RecordContent(int(status[1]) if status else None, headers, body)


def read_records(
    stream: BinaryIO, archive_size: int | None = None
) -> Iterator[WarcRecord]:
    """Yield the records in an archive. Call ``skip`` or ``content`` on each before advancing the iterator.

    Pass the stream's size in bytes if known, since some file systems reject seeks past the end of a file.
    """
    while line := stream.readline(_MAX_HEADER_LINE):
        if line.strip():
            offset = stream.tell() - len(line)
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(f"no record begins at byte {offset}")
            yield WarcRecord(
                stream,
                offset,
                _parse_headers(_read_header_lines(stream, offset)),
                archive_size,
            )


def serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize one WARC record. Line breaks in headers are percent-encoded to prevent header injection."""
    fields = (
        f"{name}: {value}"
        for name, value in (headers | {"Content-Length": len(block)}).items()
    )
    lines = (
        _LINE_BREAK.sub(lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _read_header_lines(stream: BinaryIO, offset: int) -> Iterator[bytes]:
    while (line := stream.readline(_MAX_HEADER_LINE)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError(
                f"the headers of the record at byte {offset} do not end"
            )
        yield line


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header lines, unfolding indented continuation lines and joining repeated headers with commas."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name is not None and text.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            value = value.strip(" \t\r\n")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8})(;.*)?\s*", stream.readline()
    ):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(chunk_size))
        stream.readline()
    return body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    """Decompress an HTTP body, returning it unchanged on failure.

    Some servers send raw ``deflate`` without the zlib wrapper. Raw streams have no checksum, so they are only accepted
    if they span the entire body.
    """
    with suppress(zlib.error):
        return _inflate(body, zlib.MAX_WBITS | 32)[0]
    if encoding == "deflate":
        with suppress(zlib.error):
            decompressed, bytes_read = _inflate(body, -zlib.MAX_WBITS)
            return decompressed if bytes_read == len(body) else body
    return body


def _inflate(body: bytes, wbits: int) -> tuple[bytes, int]:
    """Decompress a stream and any following gzip members. Return the output and the number of input bytes consumed."""
    output, bytes_read = io.BytesIO(), 0
    while not bytes_read or body.startswith(_GZIP_MAGIC, bytes_read):
        decompressor = zlib.decompressobj(wbits)
        while not decompressor.eof:
            chunk = body[bytes_read : bytes_read + _INFLATE_STEP]
            output.write(decompressor.decompress(chunk))
            if not chunk or output.tell() > MAX_INFLATED_BYTES:
                raise zlib.error("the stream is cut off or too large")
            bytes_read += len(chunk) - len(decompressor.unused_data)
    return output.getvalue(), bytes_read
