"""Parse and serialise a single WARC record (ISO 28500), and decode the HTTP response it contains."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

SEPARATOR = b"\r\n\r\n"

BLANK_LINE = re.compile(rb"\n\r?\n")
_CHUNK_HEAD = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


class MalformedRecordError(ValueError):
    """Raised when a record does not conform to the expected format."""


@dataclass(frozen=True)
class Message:
    """A WARC or HTTP message: a start line, header fields in their original order and case, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    by_name: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> "Message":
        header_end = (
            BLANK_LINE.search(data) if data.startswith(protocol.encode()) else None
        )
        if not header_end:
            raise MalformedRecordError(f"no {protocol} header")
        header = data[: header_end.start()].decode(errors="replace").replace("\r", "")
        first_line, *lines = header.replace("\n ", " ").replace("\n\t", " ").split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(
            first_line,
            fields,
            {name.lower(): value for name, value in reversed(fields)},
            data[header_end.end() :],
        )

    def get(self, name: str) -> str:
        """Return the first value of the header with this lowercase name, or an empty string if it is missing."""
        return self.by_name.get(name, "")

    def content_length(self) -> int:
        if not re.fullmatch("[0-9]{1,18}", self.get("content-length")):
            raise MalformedRecordError("no content length")
        return int(self.get("content-length"))

    def as_json(self) -> dict[str, str | list[str]]:
        """Return the header fields keyed by name. A repeated field maps to a list of its values."""
        values_by_name = {}
        for name, value in self.fields:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in values_by_name.items()
        }


def serialise(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a complete WARC record, including its trailing blank lines. Fields without a value are omitted."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}".encode(),
            SEPARATOR,
            block,
            SEPARATOR,
        ]
    )


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(labelled_digest: str, data: bytes) -> bool:
    """Return whether a base32 or hex digest fails to match ``data``. Returns False for an unknown algorithm."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(response: Message, max_inflated_bytes: int | None) -> str:
    """Dechunk and decompress an HTTP response body, then decode it to text.

    Uses the charset from the Content-Type header, falling back to one declared at the start of the body, then UTF-8.
    """
    body = (
        _decode_chunked(response.body)
        if "chunked" in response.get("transfer-encoding").lower()
        else response.body
    )
    if (content_encoding := response.get("content-encoding").lower()) not in (
        "",
        "identity",
    ):
        body = _decompress_body(body, content_encoding, max_inflated_bytes)
    charset_match = _CHARSET.search(response.get("content-type")) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : position])
        if not chunks[-1]:
            break
    # Some crawlers store the dechunked body but keep the original Transfer-Encoding header.
    return b"".join(chunks) if chunks else body


def _decompress_body(
    body: bytes, content_encoding: str, max_bytes: int | None
) -> bytes:
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecordError(f"unsupported content encoding {content_encoding}")
    for wbits in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(
                body, 0 if max_bytes is None else max_bytes + 1
            )
        except zlib.error:
            continue
        if max_bytes is not None and len(decompressed) > max_bytes:
            raise MalformedRecordError(
                f"the body inflates beyond the limit of {max_bytes:,} bytes"
            )
        if decompressor.eof:
            return decompressed
    raise MalformedRecordError("the compressed body is damaged")
