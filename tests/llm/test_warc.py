"""Tests for WARC processing. All archives are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import re

import pytest

from foldwise.llm.markup import parse_page
from foldwise.llm.warc import (
    MAX_IN_MEMORY_BYTES,
    build_derivatives,
    read_records,
    write_records,
)
from foldwise.runtime import create_local_df
from tests.llm.corpus import (
    collect_and_check_columns,
    generate_text,
    with_conflicting_columns,
)

SAMPLE_HTML = """<!DOCTYPE html><title>Caf&eacute; news</title><meta name=robots content='none'><style>p {}</style>
<script src="app.js">var end = "</p>";</script><!-- <p>hidden</p> --><h1>Caf&eacute;</h1>
<p title="a > b">Open <b>da</b>ily,\n 1 < 2<br>See <A HREF="/menu?a=1&amp;b=2">the menu</A>"""


def sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def response(
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    number: int = 1,
    **overrides,
) -> bytes:
    block = f"HTTP/1.1 200 All Fine\r\n{http_headers}\r\n\r\n".encode() + body
    fields = {
        "Type": "response",
        "Record-ID": f"<urn:test:{number}>",
        "Date": "2020-02-02T02:02:02Z",
        "Target-URI": "https://example.org/é",
        "Block-Digest": sha1(block),
        "Payload-Digest": sha1(body),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    header = "".join(
        f"WARC-{name}: {value}\r\n" for name, value in fields.items() if value
    )
    return (
        f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = bytes(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    assert rest == block + b"\r\n\r\n" and fields["WARC-Block-Digest"] == sha1(block)
    return fields, block


def table(spark, records):
    return create_local_df(spark, enumerate(records), "number INT, record BINARY")


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n c"
    source = response(SAMPLE_HTML.encode(), headers, IP_Address="::1")
    metadata, conversion = build_derivatives(table(spark, [source])).collect()
    (meta_fields, meta_json), (text_fields, text) = parse(metadata.record), parse(
        conversion.record
    )
    source_fields = parse(source)[0]
    assert text.decode() == "Café\nOpen daily, 1 < 2\nSee the menu"
    for row, fields in ((metadata, meta_fields), (conversion, text_fields)):
        assert (
            fields["WARC-Refers-To"] == row.refers_to == "<urn:test:1>"
            and fields["WARC-Type"] == row.warc_type
        )
        assert all(
            fields[name] == source_fields[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert (row.source_payload_digest, row.problem) == (
            sha1(SAMPLE_HTML.encode()),
            None,
        )
    assert (
        meta_fields["WARC-Concurrent-To"]
        == text_fields["WARC-Record-ID"]
        != meta_fields["WARC-Record-ID"]
    )

    envelope = json.loads(meta_json)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (
        envelope["WARC-Header-Metadata"] == source_fields
        and http["Response-Message"]["Reason"] == "All Fine"
    )
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b c"]}
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Café news",
            "Metas": [{"name": "robots", "content": "none"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "app.js"},
            {"path": "A@/href", "url": "/menu?a=1&b=2"},
        ],
    }


def test_decodes_transfer_content_and_character_encodings(spark):
    gzipped = gzip.compress("<p>naïve".encode())
    chunked = b"".join(
        b"%x;x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (gzipped[:11], gzipped[11:], b"")
    )
    sources = [
        response(
            chunked,
            "content-type: TEXT/HTML\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
        ),
        response(
            "naïve".encode("latin-1"), 'Content-Type: text/plain; charset="ISO-8859-1"'
        ),
        response("<meta charset=cp1252>naïve".encode("cp1252")),
        response(
            "naïve".encode("utf-8-sig"), "Content-Type: text/plain; charset=unheard-of"
        ),
    ]
    conversions = (
        build_derivatives(table(spark, sources))
        .where("warc_type = 'conversion'")
        .collect()
    )
    assert [parse(row.record)[1].decode() for row in conversions] == ["naïve"] * 4


def test_handles_edge_case_records(spark):
    both = ["metadata", "conversion"]
    long_text = generate_text(1, 200_000)
    cases = [
        (None, [None], "no WARC/ header"),
        (b"", [None], "no WARC/ header"),
        (response(b"cut off here")[:-9], [None], "the block ends early"),
        (response(b"x", Type="request"), [], None),
        (
            response(b"x", Payload_Digest=sha1(b"y")),
            ["metadata"],
            "a digest does not match",
        ),
        (
            response(b"x", "Content-Type: text/html\r\nContent-Encoding: gzip"),
            ["metadata"],
            "the compressed body",
        ),
        (response(b"\x89PNG", "Content-Type: image/png"), ["metadata"], None),
        (
            response(
                b"",
                Record_ID=None,
                Date=None,
                Target_URI=None,
                Block_Digest=None,
                Payload_Digest=None,
            ),
            both,
            None,
        ),
        *[(response(long_text.encode(), "Content-Type: text/plain"), both, None)] * 2,
    ]
    rows = collect_and_check_columns(
        build_derivatives(
            with_conflicting_columns(
                table(spark, [case[0] for case in cases]), "problem"
            )
        )
    )
    for number, (_, expected_types, problem) in enumerate(cases):
        actual = [row for row in rows if row.number == number]
        assert [row.warc_type for row in actual] == expected_types
        assert all(
            (
                row.problem.startswith(problem)
                if problem
                else row.refers_to and not row.problem
            )
            for row in actual
        )
    assert (
        rows[-1].record == rows[-3].record
        and parse(rows[-1].record)[1].decode() == long_text
    )
    assert build_derivatives(table(spark, [])).count() == 0


@pytest.mark.parametrize(
    "broken", ["<a ", "<a x='", "<!--", "<script>", "<", "&#1", "<a =", "</", "<title"]
)
def test_parses_long_malformed_markup_quickly(broken):
    assert parse_page("<p>Start</p>" + broken * 100_000 + "1" * 5000).text.startswith(
        "Start"
    )


@pytest.mark.parametrize(
    "held_bytes", [MAX_IN_MEMORY_BYTES, 1000, 0], ids=["held", "mixed", "streamed"]
)
def test_file_round_trip_preserves_record_boundaries(spark, tmp_path, held_bytes):
    sources = [
        response(f"<p>{generate_text(n, 9000)}\r\n\r\nWARC/1.0".encode(), number=n)
        for n in range(12)
    ]
    (crawl_dir := tmp_path / "crawl é").mkdir()
    (crawl_dir / "a.warc").write_bytes(b"".join(sources[:2]))
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, sources[2:])))
    (crawl_dir / "cut.warc.gz").write_bytes(gzip.compress(sources[0])[:900])
    derived_df = build_derivatives(read_records(spark, str(crawl_dir), held_bytes))
    assert [
        row.path.rpartition("/")[2]
        for row in derived_df.where("problem IS NOT NULL").collect()
    ] == ["cut.warc.gz"]

    write_records(derived_df, str(tmp_path / "out"))
    written = sorted(
        row.record for row in read_records(spark, f"{tmp_path}/out/*/*.gz").collect()
    )
    assert written == sorted(
        row.record for row in build_derivatives(table(spark, sources)).collect()
    )


def test_falls_back_to_whole_file_read_when_only_spark_can_open_path(
    spark, tmp_path, mounted
):
    (tmp_path / "a.warc").write_bytes(response(b"x") * 2)
    assert [
        row.record for row in read_records(spark, mounted, held_bytes=0).collect()
    ] == [response(b"x")] * 2


def test_skips_corrupt_record_without_losing_valid_records(spark, tmp_path):
    sources = [
        response(f"<p>{generate_text(n, 400)}".encode(), number=n) for n in range(100)
    ]
    header, length, rest = re.split(rb"(?<=Content-Length: )(\d+)", sources[1])
    invalid_lengths = {
        "words": b"many",
        "short": b"90",
        "long": length + b"0",
        "endless": b"9" * 15,
    }
    corrupt_records = {
        name: header + value + rest for name, value in invalid_lengths.items()
    } | {"headless": rest}
    for name, record in corrupt_records.items():
        (tmp_path / f"{name}.warc").write_bytes(
            b"".join([sources[0], record, *sources[2:]])
        )
    members = list(map(gzip.compress, sources))
    gzipped = members[1]
    for name, member in {
        "cut": gzipped[:300],
        "zeroed": gzipped[:200] + bytes(50) + gzipped[250:],
        "bare": rest,
    }.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join([members[0], member, *members[2:]])
        )

    derived_by_path = (
        build_derivatives(read_records(spark, str(tmp_path))).toPandas().groupby("path")
    )
    assert len(derived_by_path) == 8
    for _, rows in derived_by_path:
        conversions = rows[rows.warc_type == "conversion"]
        assert conversions.refers_to.tolist() == [
            f"<urn:test:{n}>" for n in range(100) if n != 1
        ]
        assert [
            bool(re.search(r"; [\d,]+ bytes skipped", problem))
            for problem in rows.problem.dropna()
        ] == [True]


def test_decompression_limit_is_configurable_and_missing_content_type_is_reported(
    spark,
):
    gzip_record = response(
        gzip.compress(b"a" * 5000), "Content-Type: text/plain\r\nContent-Encoding: gzip"
    )
    records_df = table(
        spark,
        [
            gzip_record,
            response(b" <p>Hello", "Server: x"),
            response(b"\x89PNG", "Server: x"),
        ],
    )
    for limit, problem in (
        (4999, "the body inflates beyond the limit of 4,999 bytes"),
        (5000, None),
        (None, None),
    ):
        rows = build_derivatives(records_df, limit).collect()
        assert [row.problem for row in rows if row.warc_type == "metadata"] == [
            problem,
            None,
            "no content type",
        ]
        texts = [parse(row.record)[1] for row in rows if row.warc_type == "conversion"]
        assert texts == [b"a" * 5000] * (not problem) + [b"Hello"]
