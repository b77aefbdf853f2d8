"""Read and write WARC records (ISO 28500) as streams of chunks, without loading whole records into memory."""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 2**20

_BLANK_LINE = b"\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16


class Chunk(NamedTuple):
    """One row of the chunk table. The byte count and SHA-256 digest cover the payload up to this chunk's end."""

    record_id: str
    chunk_number: int
    is_last: bool
    warc_header: str
    http_header: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str


class CorruptArchiveError(ValueError):
    """Raised when bytes or chunks do not form complete, valid WARC records."""


def field_pattern(name: str) -> str:
    """Return a regex, valid in both Python and Java, that captures the value of a header field."""
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def get_field(header: str, name: str) -> str:
    match = re.search(field_pattern(name), header)
    return match[1].rstrip() if match else ""


def chunk_payload(
    warc_header: str, http_header: bytes, payload: BinaryIO, chunk_bytes: int
) -> Iterator[Chunk]:
    """Yield the payload in chunks, up to the header's declared length. An empty payload yields one empty chunk."""
    size = _block_size(warc_header) - len(http_header)
    record_id = get_field(warc_header, "WARC-Record-ID")
    digest = hashlib.sha256()
    for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = payload.read(end - start)
        if len(data) != end - start:
            raise CorruptArchiveError(f"record {record_id} is cut short")
        digest.update(data)
        yield Chunk(
            record_id,
            chunk_number,
            end == size,
            warc_header,
            http_header,
            data,
            end,
            digest.hexdigest(),
        )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream, verifying any declared hex SHA-256 digest."""
    while header := _read_header(stream, MAX_HEADER_BYTES):
        if not (header.startswith(b"WARC/") and header.endswith(_RECORD_END)):
            raise CorruptArchiveError(f"expected a WARC header, found {header[:40]!r}")
        header = header.removesuffix(_BLANK_LINE).decode(errors="replace")
        is_http = (
            get_field(header, "Content-Type").lower().startswith("application/http")
        )
        http_header = (
            _read_header(stream, min(_block_size(header), MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        for chunk in chunk_payload(header, http_header, stream, chunk_bytes):
            if chunk.is_last:
                _check_digest(chunk)
                if stream.read(len(_RECORD_END)) != _RECORD_END:
                    raise CorruptArchiveError(
                        f"record {chunk.record_id} does not end where it says"
                    )
            yield chunk


def compress_chunks(
    chunks: Iterable[Chunk], level: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield (compressed bytes, end-of-record flag) for each chunk, using one gzip member per record."""
    expected = None
    for chunk in chunks:
        if (chunk.record_id, chunk.chunk_number) != (expected or (chunk.record_id, 0)):
            raise CorruptArchiveError(
                f"chunk {chunk.chunk_number} of record {chunk.record_id} is out of order"
            )
        parts = []
        if chunk.chunk_number == 0:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            parts.append(
                compressor.compress(
                    chunk.warc_header.encode() + _BLANK_LINE + chunk.http_header
                )
            )
        parts.append(compressor.compress(chunk.data))
        if chunk.is_last:
            parts += [compressor.compress(_RECORD_END), compressor.flush()]
        expected = None if chunk.is_last else (chunk.record_id, chunk.chunk_number + 1)
        yield b"".join(parts), chunk.is_last
    if expected:
        raise CorruptArchiveError(f"record {expected[0]} lacks its last chunk")


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, but no more than `limit` bytes."""
    lines = []
    while limit > 0 and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (_BLANK_LINE, b"\n"):
            break
    return b"".join(lines)


def _block_size(header: str) -> int:
    if not (size := get_field(header, "Content-Length")).isdecimal():
        raise CorruptArchiveError(
            f"record {get_field(header, 'WARC-Record-ID')} has no valid Content-Length"
        )
    return int(size)


def _check_digest(last_chunk: Chunk) -> None:
    declared = re.fullmatch(
        r"sha256:([0-9a-f]{64})",
        get_field(last_chunk.warc_header, "WARC-Payload-Digest").lower(),
    )
    if (
        declared
        and declared[1] != last_chunk.digest_so_far
        and get_field(last_chunk.warc_header, "WARC-Type") != "revisit"
    ):
        raise CorruptArchiveError(
            f"the payload of record {last_chunk.record_id} does not match its digest"
        )
