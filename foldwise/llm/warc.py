"""Derive metadata (WAT) and plain-text conversion (WET) records from the responses in a web archive.

The input has a BINARY ``record`` column with one complete WARC record per row, and is processed in a single pass with
no shuffle. New record IDs are derived from the source IDs, so task retries and reruns produce identical bytes.
"""

import io
import json
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from foldwise.functions.sqltext import quote
from foldwise.llm.markup import parse_page
from foldwise.llm.text import CHUNK_BYTES, slice_by_cost
from foldwise.llm.warc_format import (
    SEPARATOR,
    MalformedRecordError,
    Message,
    is_digest_mismatch,
    decode_body,
    digest,
    serialise,
)
from foldwise.llm.warc_stream import PIECE_BYTES, split_records
from foldwise.sources.filesystem import open_in_task, chunked_read_condition

MAX_IN_MEMORY_BYTES = 64 * 2**20

# Default limit on decompressed body size. Guards against decompression bombs, where a megabyte can become a gigabyte.
MAX_INFLATED_BYTES = 2**27

# Use a large buffer because each read from an object store is a separate request.
_READ_BUFFER_BYTES = 8 * 2**20

DERIVATIVE_TYPE = pa.struct(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def build_derivatives(
    records: DataFrame, max_inflated_bytes: int | None = MAX_INFLATED_BYTES
) -> DataFrame:
    """Build a ``metadata`` record for every response, plus a ``conversion`` record for HTML and plain-text responses.

    Both reference the response and keep its URI and date; the metadata record also references its conversion. The
    metadata JSON contains all of the source's WARC and HTTP headers, its digests, and a page's title, meta elements and
    links. Digests declared by the source are preserved and verified, and missing ones are computed. Each output row has
    the other columns of its source row, followed by the fields of :data:`DERIVATIVE_TYPE`.

    Non-response records are dropped. A null, empty or truncated record produces one row with only ``problem`` set. A
    response produces metadata and a ``problem`` but no conversion if it has a digest mismatch, an unreadable body, a
    decompressed body larger than ``max_inflated_bytes`` (None disables the limit), or no content type and a body that
    does not start with a tag. Any other body is converted in full, regardless of length. A missing record ID is derived
    from the response's bytes, responses are not deduplicated, and empty input returns no rows.
    """
    passthrough_cols = records.drop(*DERIVATIVE_TYPE.names).columns
    # Alias passthrough columns by position, because mapInArrow does not support every column name.
    aliased = records.selectExpr(
        *(f"{quote(name)} AS c{i}" for i, name in enumerate(passthrough_cols)), "record"
    )
    passthrough_schema = aliased.drop("record").schema

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_cost(
                pc.binary_length(batch["record"]).fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                sources = batch[chunk]
                rows = (
                    _build_record_derivatives(record, max_inflated_bytes)
                    for record in sources["record"].to_pylist()
                )
                derivatives = pa.array(rows, pa.list_(DERIVATIVE_TYPE))
                passthrough = [
                    sources[name].take(derivatives.value_parent_indices())
                    for name in passthrough_schema.names
                ]
                yield pa.record_batch(
                    [*passthrough, *derivatives.flatten().flatten()],
                    [*passthrough_schema.names, *DERIVATIVE_TYPE.names],
                )

    derived = aliased.mapInArrow(
        derive_batches,
        StructType([*passthrough_schema, *from_arrow_type(DERIVATIVE_TYPE)]),
    )
    return derived.toDF(*passthrough_cols, *DERIVATIVE_TYPE.names)


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _build_record_derivatives(
    record: bytes | None, max_inflated_bytes: int | None
) -> list[dict]:
    try:
        source = Message.parse(record or b"", "WARC/")
        length = source.content_length()
        if len(source.body) < length or source.body[length:].strip():
            raise MalformedRecordError(
                "the block ends early"
                if len(source.body) < length
                else "the block ends late"
            )
    except MalformedRecordError as error:
        return [{"problem": f"{error}; {len(record or b''):,} bytes skipped"}]
    if source.get("warc-type").lower() != "response":
        return []

    blocks, source_info = _convert_response(
        source, source.body[:length], max_inflated_bytes
    )
    source_id = source.get("warc-record-id") or _make_record_id(digest(record))
    uri = source.get("warc-target-uri") or None
    date = source.get("warc-date") or None
    record_ids = {
        warc_type: _make_record_id(f"{warc_type} {source_id}") for warc_type in blocks
    }
    rows = []
    for warc_type, block in blocks.items():
        row = {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "block_digest": digest(block),
            **source_info,
        }
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            (
                "WARC-Concurrent-To",
                record_ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Block-Digest", row["block_digest"]),
            ("Content-Type", _CONTENT_TYPES[warc_type]),
        ]
        rows.append(
            dict(
                row,
                refers_to=source_id,
                target_uri=uri,
                warc_date=date,
                record=serialise(fields, block),
            )
        )
    return rows


def _convert_response(
    source: Message, block: bytes, max_bytes: int | None
) -> tuple[dict[str, bytes], dict[str, str | None]]:
    """Return the derived content blocks keyed by record type, plus the response's digests and any error message."""
    block_digest = source.get("warc-block-digest") or digest(block)
    payload_digest = source.get("warc-payload-digest") or None
    http_metadata = {}
    text = None
    problem = None
    try:
        response = Message.parse(block, "HTTP/")
        payload_digest = payload_digest or digest(response.body)
        http_metadata = {
            "Response-Message": dict(
                zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
            ),
            "Headers": response.as_json(),
            "Entity-Length": len(response.body),
            "Entity-Digest": payload_digest,
        }
        # Skip transfer-encoded payloads: crawlers differ on whether they compute the digest before or after dechunking.
        payload_mismatch = not response.get("transfer-encoding") and is_digest_mismatch(
            payload_digest, response.body
        )
        if payload_mismatch or is_digest_mismatch(block_digest, block):
            raise MalformedRecordError("a digest does not match")
        media_type = response.get("content-type").partition(";")[0].strip().lower()
        if not media_type and not decode_body(response, max_bytes).lstrip().startswith(
            "<"
        ):
            raise MalformedRecordError("no content type")
        if not media_type or media_type in _HTML_TYPES:
            text, title, metas, links = parse_page(decode_body(response, max_bytes))
            http_metadata["HTML-Metadata"] = {
                "Head": {"Title": title, "Metas": metas},
                "Links": links,
            }
        elif media_type == "text/plain":
            text = decode_body(response, max_bytes)
    except MalformedRecordError as error:
        problem = str(error)

    payload = {
        "Actual-Content-Length": len(block),
        "Block-Digest": block_digest,
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.as_json(),
        "Payload-Metadata": payload,
    }
    blocks = {"metadata": json.dumps({"Envelope": envelope}).encode()}
    if text is not None:
        blocks["conversion"] = text.encode(errors="replace")
    return blocks, {
        "source_block_digest": block_digest,
        "source_payload_digest": payload_digest,
        "problem": problem,
    }


def read_records(
    spark: SparkSession, path: str, held_bytes: int = MAX_IN_MEMORY_BYTES
) -> DataFrame:
    """Read the plain or gzipped WARC files matching ``path`` into one (``path``, ``record``) row per record.

    Spark loads files of up to ``held_bytes`` fully into memory. Larger files of any size are streamed a few records at
    a time, unless they are on a filesystem that only Spark can open. A corrupt byte range becomes a single row, which
    :func:`build_derivatives` reports as a problem, and reading resumes at the next record or gzip member.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, uri, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_in_task(uri.as_py())
            ) as file:
                for records in _batch_records(_split_file(file)):
                    yield pa.record_batch(
                        {"path": pa.repeat(file_path, len(records)), "record": records}
                    )

    files = spark.read.format("binaryFile").load(path)
    path_cols = ("path", "_metadata.file_path AS uri")
    should_stream = chunked_read_condition(spark, path, held_bytes)
    in_memory_files = files.where(f"NOT ({should_stream})").selectExpr(
        *path_cols, "content"
    )
    streamed_files = files.where(should_stream).selectExpr(
        *path_cols, "binary(NULL) AS content"
    )
    return in_memory_files.union(streamed_files).mapInArrow(
        extract_records, "path STRING, record BINARY"
    )


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, n_bytes = [], 0
    for record in records:
        if n_bytes > CHUNK_BYTES:
            yield batch
            batch, n_bytes = [], 0
        batch.append(record)
        n_bytes += len(record)
    if batch:
        yield batch


def _split_file(file: pa.NativeFile) -> Iterator[bytes]:
    return split_records(
        iter(
            partial(io.BufferedReader(file, _READ_BUFFER_BYTES).read, PIECE_BYTES), b""
        )
    )


def write_records(
    derivatives: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write WARC files to a new directory, partitioned into ``warc_type=metadata`` and ``warc_type=conversion``."""
    trimmed_record = (
        f"string(substr(record, 1, length(record) - {len(SEPARATOR)})) AS record"
    )
    writer = (
        derivatives.where("record IS NOT NULL")
        .selectExpr("warc_type", trimmed_record)
        .write.partitionBy("warc_type")
    )
    writer.text(output_dir, compression=compression, lineSep=SEPARATOR.decode())
