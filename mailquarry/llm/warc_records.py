"""Parse WARC records that are uncompressed, gzipped individually, or gzipped together."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
MAGIC, BLANK_LINE = b"WARC/", b"\r\n\r\n"

# Chunk size for reading and decompressing streams.
_READ_SIZE_BYTES = 64 << 10
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    """A WARC record and the byte range (``start``, ``length``) needed to read it from its stream.

    If it shares a gzip member with other records, ``ordinal`` is its zero-based index among them.
    """

    headers: dict[str, str]
    block: bytes
    start: int
    length: int
    ordinal: int | None


def parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse a record's headers, lowercasing names and stripping angle brackets from IDs and URLs."""
    fields = re.findall(
        r"\r\n([^:\s]+):[ \t]*([^\r]*)", header_bytes.decode(errors="replace")
    )
    return {
        name.lower(): value[1:-1] if value[:1] + value[-1:] == "<>" else value
        for name, value in fields
    }


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP body, decoding any chunked transfer encoding.

    Some crawlers decode the chunks but keep the header, so a body that is not validly chunked is
    returned unchanged. Content encoding is never decoded, because payload digests cover it.
    """
    header_bytes, _, body = block.partition(BLANK_LINE)
    if not re.search(rb"(?i)\ntransfer-encoding:[^\n]*chunked", header_bytes):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    return body


def iter_records(stream: BinaryIO, *, with_blocks: bool = False) -> Iterator[Record]:
    """Yield every record in a stream. Blocks are left empty unless ``with_blocks`` is set."""
    reader = _ChunkReader(iter(lambda: stream.read(_READ_SIZE_BYTES), b""))
    while reader.peek(1):
        start = reader.position
        if reader.peek(len(MAGIC)) == MAGIC:
            yield Record(
                *_read_next_record(reader, with_blocks),
                start,
                reader.position - start,
                None,
            )
            continue
        member_reader = _ChunkReader(_inflate_member(reader))
        record_index = 0
        while member_reader.peek(1):
            content = _read_next_record(member_reader, with_blocks)
            ordinal = record_index if record_index or member_reader.peek(1) else None
            yield Record(*content, start, reader.position - start, ordinal)
            record_index += 1


class _ChunkReader:
    """A buffered reader over an iterator of byte chunks, which are fetched lazily."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = chunks
        self._ahead = b""
        self._at = 0
        self.position = 0

    def peek(self, size: int) -> bytes:
        """Return the next ``size`` bytes without consuming them, or fewer at end of stream."""
        while len(self._ahead) - self._at < size and (chunk := next(self._chunks, b"")):
            self._ahead, self._at = self._ahead[self._at :] + chunk, 0
        return self._ahead[self._at : self._at + size]

    def take(self, max_bytes: int) -> bytes:
        """Consume and return at least one byte and at most ``max_bytes``."""
        if not self.peek(1):
            raise ValueError("its block is cut off")
        data = self._ahead[self._at : self._at + max_bytes]
        self.move(len(data))
        return data

    def move(self, offset: int) -> None:
        """Seek forward over peeked bytes, or backward into the bytes from the last ``take``."""
        self._at, self.position = self._at + offset, self.position + offset


def _read_next_record(
    reader: _ChunkReader, with_block: bool
) -> tuple[dict[str, str], bytes]:
    if reader.peek(len(MAGIC)) != MAGIC:
        raise ValueError("it does not begin as a record does")
    peek_size = 1024
    while (header_end := reader.peek(peek_size).find(BLANK_LINE)) < 0:
        if len(reader.peek(peek_size)) < peek_size:
            raise ValueError("its headers are cut off")
        peek_size *= 2
    headers = parse_headers(reader.take(header_end + len(BLANK_LINE)))
    if not headers.get("content-length", "").strip().isdigit():
        raise ValueError("its length is not a number")
    remaining_bytes = int(headers["content-length"])
    block_chunks = []
    while remaining_bytes:
        remaining_bytes -= len(chunk := reader.take(remaining_bytes))
        if with_block:
            block_chunks.append(chunk)
    while (lookahead := reader.peek(len(BLANK_LINE))).startswith((b"\r", b"\n")):
        reader.move(len(lookahead) - len(lookahead.lstrip(b"\r\n")))
    return headers, b"".join(block_chunks)


def _inflate_member(reader: _ChunkReader) -> Iterator[bytes]:
    """Decompress one gzip member into non-empty chunks, leaving ``reader`` just past its end."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        chunk = decompressor.decompress(reader.take(_READ_SIZE_BYTES), _READ_SIZE_BYTES)
        reader.move(
            -len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        )
        if chunk:
            yield chunk
