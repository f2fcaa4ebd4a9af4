"""Predefined jobs over a directory of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

``labels`` has ``doc_id`` and ``quality`` (0 or 1) for some documents, ``benchmark`` has ``item_id`` and ``text``, and
``embeddings`` has ``vec_id`` and the array ``embedding``.
"""

import hashlib
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from foldwise.functions.sqltext import literal
from foldwise.llm import quality_rules
from foldwise.llm.bpe import compile_tokenizer
from foldwise.llm.decontamination import find_contamination
from foldwise.llm.licenses import find_licenses
from foldwise.llm.line_dedup import remove_repeated_windows
from foldwise.llm.quality_ranking import (
    QualityClassifier,
    train_and_score,
    train_classifier,
)
from foldwise.llm.sanitisation import ENTITY_KINDS, sanitise
from foldwise.llm.secret_scan import LITERAL, SECRET_PATTERNS, find_secrets
from foldwise.llm.sharding import assign_shards
from foldwise.llm.simhash import cluster_near_duplicates
from foldwise.llm.whitening import fit_whitening, quantise
from foldwise.sources.filesystem import safe_join, escape_glob

N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
TOKENIZER_FILE = "byte_bpe_50k.json"

# Quantisation steps per unit and zero point, applied to embeddings before whitening.
GRID_STEPS, GRID_ZERO = 64, 1_000_000
N_COMPONENTS = 32

# Selects the 20% of documents whose labels are held out for testing the classifier.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

_ROUND_TRIP_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(safe_join(data_dir, f"{name}.parquet")))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(f"NOT {HELD_OUT}")


def quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier for ``docs``, excluding held-out labels."""
    return train_classifier(docs, _read_training_labels(docs.sparkSession, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = train_and_score(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(kept) AS predicted"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match, with coverage and span. Documents with no match get one row of nulls."""
    return find_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "inline_outer(licenses)"
    )


def _span_columns(spans: str, base_kinds: Iterable[str], extra_kind: str) -> list[str]:
    """Build SQL for per-kind counts, all ``spans`` as ``kind:start:end``, and ``base_sha256`` over base-kind spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter({spans}, s -> s.kind = '{kind}')))"

    return [
        *(f"{count_spans(kind)} AS n_{kind}" for kind in base_kinds),
        f"""sha2({format_spans(f"filter({spans}, s -> s.kind != '{extra_kind}')")}, 256) AS base_sha256""",
        f"{format_spans(spans)} AS spans",
        f"bigint(size({spans})) AS n_spans",
        f"{count_spans(extra_kind)} AS n_{extra_kind}s",
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by kind, all spans as ``kind:start:end``, and digests for comparing runs.

    ``base_sha256`` covers only the entity mentions, excluding the ``n_terms`` words found to disclose them.
    """
    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *_span_columns("spans", (kind.name for kind in ENTITY_KINDS), "term"),
        "sha2(coalesce(sanitised, ''), 256) AS sanitised_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by pattern, all spans as ``kind:start:end``, and a digest for comparing runs.

    ``base_sha256`` covers only pattern matches, excluding the ``n_literals`` detected by the names they flow into.
    """
    scanned = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.selectExpr(
        "doc_id",
        *_span_columns(
            "secrets", (pattern.kind for pattern in SECRET_PATTERNS), LITERAL
        ),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's ``whitened`` value for each of the first 32 components, numbered from 1.

    Each row also has ``n`` (the number of fitted vectors), ``deviation`` (n squared times the vector's squared distance
    from the mean), ``explained`` (the component's explained variance ratio) and the transform's ``identity_error``.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    quantised = quantise(vectors, steps_per_unit=GRID_STEPS, zero_point=GRID_ZERO)
    model = fit_whitening(quantised, n_components=N_COMPONENTS)
    whitened = model.apply(quantised).withColumn("deviation", model.deviation())
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, value)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.n_rows}L AS n",
        "deviation",
        "value AS whitened",
        f"double(get({literal(model.explained)}, place)) AS explained",
        f"{literal(model.identity_error(quantised))} AS identity_error",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts. Null text is treated as empty.

    ``law`` names the balancing metric. Adding a shard recomputes every assignment, so ``grown_shard`` is always null.
    """
    text = "coalesce(text, '')"
    doc_stats = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"octet_length({text}) AS n_bytes",
        f"crc32({text}) AS text_crc32",
        f"xxhash64({text}) AS text_hash",
    )
    return assign_shards(
        doc_stats, N_SHARDS, F.col("n_bytes") + ROW_OVERHEAD_BYTES, F.col("text_hash")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def compute_round_trips(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Encode and decode each row with the tokenizer in a local directory, which defaults to ``$TOKENIZER_DIR``.

    Returns ``doc_id``, ``n_tokens``, SHA-256 digests of the token ids (as little-endian 32-bit integers) and of the
    decoded text, and optionally ``ids``. A single UDF produces the results so that a task needs only one Python worker.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = compile_tokenizer(docs, f"file://{tokenizer_path.absolute()}")
    schema = (
        pa.struct([*_ROUND_TRIP_TYPE, pa.field("ids", pa.list_(pa.int32()))])
        if with_ids
        else _ROUND_TRIP_TYPE
    )

    def compute_digests(batch: pa.Array) -> pa.Array:
        texts = (
            text.as_buffer()
            for chunk in tokenizer.decode_batch(batch)
            for text in chunk
        )
        ids = (row.values.to_numpy().astype("<u4") for row in batch)
        rows = [
            (len(a), hashlib.sha256(a).hexdigest(), hashlib.sha256(b).hexdigest())
            for a, b in zip(ids, texts)
        ]
        return pa.StructArray.from_arrays(
            pa.array(rows, _ROUND_TRIP_TYPE).flatten() + [batch] * with_ids,
            schema.names,
        )

    round_trip = F.arrow_udf(compute_digests, from_arrow_type(schema))(
        tokenizer.encode("text")
    )
    return docs.select("doc_id", round_trip.alias("trip")).select("doc_id", "trip.*")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return compute_round_trips(read_table(spark, data_dir, "documents"), tokenizer_dir)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    reported = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_expr = (
        f"({quality_rules.TOO_SHORT.rejects}) OR ({quality_rules.REPETITIVE.rejects})"
    )
    evaluated = quality_rules.plan_cascade(docs, reported=reported).apply(docs)
    return evaluated.selectExpr(
        "doc_id", *reported, f"{failed_expr} AS base_failed", "kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate three-line windows removed, and the number of lines removed."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count, and highest-coverage item with its spans."""
    scanned = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = F.expr(
        "get(matches, int(array_position(matches.coverage, array_max(matches.coverage))) - 1)"
    )
    return scanned.withColumn("best", best_match).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "coalesce(best.coverage, 0D) AS coverage",
        "best.item_id",
        "array_join(transform(best.tiles, tile -> concat_ws(':', tile.start, tile.end)), ',') AS tiles",
    )
