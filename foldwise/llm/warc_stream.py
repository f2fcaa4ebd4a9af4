"""Split a plain or gzipped WARC byte stream into records, resynchronising after corrupt data."""

import re
import zlib
from collections.abc import Iterator
from itertools import chain

from foldwise.llm.warc_format import (
    BLANK_LINE,
    SEPARATOR,
    MalformedRecordError,
    Message,
)

# Size of each compressed chunk; decompression expands it by at most about 1000x.
PIECE_BYTES = 2**14

_GZIP_MAGIC = b"\x1f\x8b"

# Corruption may be detected late, so the search for the next gzip member starts this many bytes back.
_LOOK_BACK_BYTES = 2**17

# Placeholder line emitted for data that could not be decompressed.
_CORRUPTION_MARKER = b"\n(damaged compression)\n"

_CONTENT = re.compile(rb"(?=\S)")
_BEFORE_RECORD = re.compile(rb"\n(?=WARC/\d\.\d+\r?\n)")
_AFTER_BLOCK = re.compile(rb"\r\n\r\n|\s*(?:WARC/|\Z)")

# Maximum number of bytes needed to match any of the patterns above.
_PATTERN_BYTES = 32


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield each valid record in a chunked file, and each corrupt span up to the start of the next record."""
    first_chunk = next(chunks, b"")
    chunks = chain([first_chunk], chunks)
    reader = _Unread(
        _decompress_members(chunks) if first_chunk.startswith(_GZIP_MAGIC) else chunks
    )
    while (start := reader.after(_CONTENT)) is not None:
        reader.take(start)
        if length := _record_length(reader):
            yield reader.take(length) + SEPARATOR
        else:
            yield reader.take(reader.after(_BEFORE_RECORD))


def _record_length(reader: "_Unread") -> int | None:
    """Return the next record's header and block size in bytes, or None if its header or content length is invalid."""
    if reader.peek(0, 5) != b"WARC/" or not (header_end := reader.after(BLANK_LINE)):
        return None
    try:
        length = (
            header_end
            + Message.parse(reader.peek(0, header_end), "WARC/").content_length()
        )
    except MalformedRecordError:
        return None
    boundary = reader.peek(length - 1, length + _PATTERN_BYTES)
    return length if boundary and _AFTER_BLOCK.match(boundary, 1) else None


class _Unread:
    """A buffered stream reader that loads chunks on demand and holds only unconsumed bytes."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._held = bytearray()

    def _read_more(self) -> bool:
        self._held += (chunk := next(self._pieces, b""))
        return bool(chunk)

    def peek(self, start: int, end: int) -> bytes:
        while len(self._held) < end and self._read_more():
            pass
        return bytes(self._held[start:end])

    def after(self, pattern: re.Pattern) -> int | None:
        """Return the end offset of the pattern's first match, or None if there is no match."""
        start = 0
        while not (match := pattern.search(self._held, start)):
            start = max(len(self._held) - _PATTERN_BYTES, 0)
            if not self._read_more():
                return None
        return match.end()

    def take(self, n_bytes: int | None) -> bytes:
        """Consume and return ``n_bytes`` from the buffer, or the whole buffer if None."""
        consumed = bytes(self._held[:n_bytes])
        del self._held[:n_bytes]
        return consumed


def _decompress_members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress all gzip members, yielding one ``_CORRUPTION_MARKER`` for each corrupt or truncated span."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    member = b""
    resyncing = False
    for data in chunks:
        while data:
            member = member[-_LOOK_BACK_BYTES:] + data
            try:
                yield decompressor.decompress(data)
            except zlib.error:
                yield b"" if resyncing else _CORRUPTION_MARKER
                data, resyncing = (
                    b"".join(member[1:].partition(_GZIP_MAGIC[:1])[1:]),
                    True,
                )
            else:
                if not decompressor.eof:
                    break
                data, resyncing = decompressor.unused_data.lstrip(b"\0"), False
            decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
            member = b""
    if member and not resyncing:
        yield _CORRUPTION_MARKER
