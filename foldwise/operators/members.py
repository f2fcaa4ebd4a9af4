"""Align, validate and compare stored ensemble members. Rows are always matched by id, never by position."""

import logging
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_matrix
from foldwise.functions.probability import (
    class_column_names,
    class_index,
    class_name,
    clipped_logit,
    predict_class_index,
    predict_class_name,
    elements,
    is_valid_vector,
    divide_by_priors,
)
from foldwise.functions.sqltext import (
    aliased,
    array,
    in_wide_projection,
    is_in,
    literal,
    over,
)
from foldwise.operators.correlation import MAX_SERIES, correlate
from foldwise.operators.metrics import balanced_accuracy
from foldwise.runtime import aggregate, checkpoint, collect_summary, create_local_df

log = logging.getLogger(__name__)

# A score at or below this threshold most likely means the member's rows or classes are misaligned.
MIN_ALIGNED_SCORE = 0.90

# Maximum number of members to compare pairwise; each task holds two square matrices of this dimension.
MAX_COMPARED_MEMBERS = 2_000


class MissingMemberError(LookupError):
    """Raised when a required member is not in the store."""


def usable(
    predictions: DataFrame, n_classes: int, split: str | None = None
) -> DataFrame:
    """Filter to rows whose ``proba`` has one finite value per class, optionally within a single split."""
    df = (
        predictions
        if split is None
        else predictions.filter(f"split = {literal(split)}")
    )
    return df.filter(is_valid_vector("proba", n_classes))


def join_oof_labels(
    predictions: DataFrame, labels: DataFrame, n_classes: int
) -> DataFrame:
    """Inner join the valid out-of-fold predictions with ``labels`` on ``id``."""
    return usable(predictions, n_classes, "oof").join(labels, "id")


def vector_columns(n_members: int) -> list[str]:
    """Return the names of the probability vector columns produced by :func:`align_members`."""
    return [f"proba{index}" for index in range(n_members)]


def align_members(
    predictions: DataFrame,
    members: Sequence[str],
    n_classes: int,
    split: str | None = None,
) -> DataFrame:
    """Pivot predictions to one row per ``split`` and ``id``, or per ``id`` if a split is given.

    Only rows where every member has a valid vector are kept. The vectors are stored in :func:`vector_columns`, in
    ``members`` order. Requires one shuffle regardless of the number of members.
    """
    keys = ["id"] if split else ["split", "id"]
    vector_exprs = {
        column: array(
            f"max(IF(member = {literal(name)}, {value}, NULL))"
            for value in elements("proba", n_classes)
        )
        for column, name in zip(vector_columns(len(members)), members)
    }
    valid_df = usable(predictions.filter(is_in("member", members)), n_classes, split)
    has_all_members = " AND ".join(
        f"{column}[0] IS NOT NULL" for column in vector_exprs
    )
    return aggregate(valid_df, keys, *aliased(vector_exprs)).filter(has_all_members)


def logit_feature_exprs(names: Sequence[str], classes: Sequence[str]) -> dict[str, str]:
    """Build clipped logit expressions named ``<name>_<class>`` for aligned members."""
    logits = {
        feature: clipped_logit(value)
        for name, column in zip(names, vector_columns(len(names)))
        for feature, value in zip(
            class_column_names(name, classes), elements(column, len(classes))
        )
    }
    first_feature = next(iter(logits))
    return {**logits, first_feature: in_wide_projection(logits[first_feature])}


def find_complete_members(predictions: DataFrame, names: Collection[str]) -> set[str]:
    """Return the members in ``names`` that have both out-of-fold and test predictions."""
    members_df = predictions.filter(is_in("member", sorted(names)))
    coverage_df = aggregate(
        members_df,
        ["member"],
        "bool_or(split = 'oof') AND bool_or(split = 'test') AS complete",
    )
    return {row.member for row in coverage_df.collect() if row.complete}


def resolve_members(
    available: Collection[str], requested: Sequence[str], fallback: str | None = None
) -> tuple[list[str], bool]:
    """Return the members to use and whether the fallback was used. It replaces all members if any is missing."""
    missing = ", ".join(name for name in requested if name not in available)
    if not missing:
        return list(requested), False
    if fallback not in available:
        fallback_suffix = f", nor the fallback {fallback}" if fallback else ""
        raise MissingMemberError(f"not in the store: {missing}{fallback_suffix}")
    log.warning("not in the store: %s; falling back to %s", missing, fallback)
    return [fallback], True


def validate_members(
    predictions: DataFrame,
    reference_df: DataFrame,
    n_classes: int,
    min_score: float = MIN_ALIGNED_SCORE,
) -> DataFrame:
    """Validate each member against ``reference_df`` (``split``, ``id``, ``label``).

    Returns ``missing_oof``, ``missing_test``, ``unknown_ids``, ``bad_vectors``, ``raw_ba`` and ``accepted`` per member.
    A member is accepted if all four counts are 0, its score exceeds ``min_score`` and its id checksum matches. The
    checksum catches a duplicate id that would otherwise mask a missing one.
    """
    checksum_expr = "coalesce(bit_xor(xxhash64(split, id)), 0)"
    reference_stats = reference_df.selectExpr(
        "count_if(split = 'oof')", "count_if(split = 'test')", checksum_expr
    )
    n_oof, n_test, expected_checksum = reference_stats.first()
    pred_df = predictions.selectExpr(
        "member",
        "split",
        "id",
        f"IF({is_valid_vector('proba', n_classes)}, {predict_class_index('proba', n_classes)}, NULL) AS predicted",
    )
    checks = {
        "missing_oof": f"{n_oof} - count_if(known AND split = 'oof')",
        "missing_test": f"{n_test} - count_if(known AND split = 'test')",
        "unknown_ids": "count_if(known IS NULL)",
        "bad_vectors": "count_if(predicted IS NULL)",
    }
    results_df = aggregate(
        pred_df.join(
            reference_df.selectExpr("split", "id", "label", "true AS known"),
            ["split", "id"],
            "left",
        ),
        ["member"],
        *aliased(checks),
        f"double({balanced_accuracy(n_classes)}) AS raw_ba",
        f"{checksum_expr} = {expected_checksum} AS same_ids",
    )
    is_valid = " AND ".join(
        [
            *(f"{name} = 0" for name in checks),
            "same_ids",
            f"raw_ba > {literal(min_score)}",
        ]
    )
    return results_df.selectExpr(
        "member", *checks, "raw_ba", f"coalesce({is_valid}, false) AS accepted"
    )


def balance_probabilities(
    predictions: DataFrame, class_counts: Sequence[int]
) -> DataFrame:
    """Return the valid predictions with ``proba`` divided by the training class priors."""
    n_classes = len(class_counts)
    balanced_expr = array(divide_by_priors(elements("proba", n_classes), class_counts))
    return usable(predictions, n_classes).withColumn("proba", F.expr(balanced_expr))


def average_predictions(
    predictions: DataFrame, keys: Sequence[str], n_classes: int
) -> DataFrame:
    """Group by ``keys`` and return the vector count ``n_models`` and the unweighted mean ``proba``."""
    mean_expr = array(f"avg({value})" for value in elements("proba", n_classes))
    return aggregate(predictions, keys, "count(*) AS n_models", f"{mean_expr} AS proba")


def predicted_class_shares(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the count ``n_rows`` and ``share`` of each predicted ``class`` within each member and split."""
    keys = ["member", "split"]
    pred_df = usable(predictions, len(classes)).selectExpr(
        *keys, f"{predict_class_name('proba', classes)} AS class"
    )
    counts = aggregate(pred_df, [*keys, "class"], "count(*) AS n_rows")
    return counts.selectExpr("*", f"n_rows / sum(n_rows) {over(keys)} AS share")


def pairwise_disagreement(
    predictions: DataFrame, n_classes: int, max_members: int = MAX_COMPARED_MEMBERS
) -> DataFrame:
    """Compute ``n_rows``, ``n_differ`` and the ``disagreement`` rate per split and pair of members with common ids.

    Each id's predictions are packed into one bitmask row, with a bit per class and member. Tasks then count all pairs
    at once by matrix multiplication, which avoids exploding the rows by the number of pairs. Raises an error if there
    are more than ``max_members`` members.
    """
    member_rows = collect_summary(
        predictions.select("member").distinct(), "members to compare", max_members
    )
    members = sorted(row.member for row in member_rows)
    member_index_df = create_local_df(
        predictions.sparkSession, enumerate(members), "voter INT, member STRING"
    )
    indexed_df = usable(predictions, n_classes).join(
        F.broadcast(member_index_df), "member"
    )
    n_words = len(members) * n_classes // 64 + 1
    bitmask_expr = array(
        f"bit_or(IF(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(n_words)
    )
    bitmask_df = aggregate(
        indexed_df.selectExpr(
            "split",
            "id",
            f"{predict_class_index('proba', n_classes)} * {len(members)} + voter AS bit",
        ),
        ["split", "id"],
        f"{bitmask_expr} AS words",
    )
    partial_df = bitmask_df.select("split", "words").mapInArrow(
        lambda batches: _count_agreement(batches, len(members), n_classes),
        "split STRING, a BIGINT, b BIGINT, shared BIGINT, agreed BIGINT",
    )
    pairs_df = aggregate(
        partial_df,
        ["split", "a", "b"],
        "sum(shared) AS n_rows",
        "sum(shared - agreed) AS n_differ",
    )
    names_expr = f"CAST({literal(members)} AS ARRAY<STRING>)"
    return pairs_df.selectExpr(
        "split",
        f"{names_expr}[a] AS member_a",
        f"{names_expr}[b] AS member_b",
        "n_rows",
        "n_differ",
        "n_differ / n_rows AS disagreement",
    )


def error_correlation(
    predictions: DataFrame, labels: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Correlate all members' per-class out-of-fold errors. Members with correlated errors add little when stacked.

    The error is the predicted probability minus the one-hot label. Returns one row per ordered pair of (``member_a``,
    ``class_a``) and (``member_b``, ``class_b``), with the ``correlation`` over the ``n_rows`` labelled rows they share.
    """
    n_classes = len(classes)
    members = _members_to_correlate(predictions, labels, len(classes))
    # An integer index and scalar columns take less space in the join's shuffle and sort than a name and an array.
    proba_exprs = {
        f"p{k}": value for k, value in enumerate(elements("proba", n_classes))
    }
    member_index_expr = f"{class_index('member', members)} AS number"
    indexed_df = predictions.selectExpr(
        "split", "id", "proba", member_index_expr, *aliased(proba_exprs)
    )
    scored_df = join_oof_labels(indexed_df, labels.select("id", "label"), n_classes)
    errors_expr = array(
        f"{column} - int(label = {k})" for k, column in enumerate(proba_exprs)
    )
    pairs_df = checkpoint(
        correlate(scored_df, errors_expr, len(members) * n_classes, part="number")
    )
    empty_series = [
        row.a
        for row in collect_summary(pairs_df.filter("a = b AND n_rows = 0"), "series")
    ]

    def decode_series_index(side: str) -> tuple[str, str]:
        member_expr = (
            f"CAST({literal(members)} AS ARRAY<STRING>)[int({side} div {n_classes})]"
        )
        return (
            f"{member_expr} AS member_{side}",
            f"{class_name(f'{side} % {n_classes}', classes)} AS class_{side}",
        )

    non_empty_df = pairs_df.filter(
        f"NOT ({is_in('a', empty_series)} OR {is_in('b', empty_series)})"
    )
    return non_empty_df.selectExpr(
        *decode_series_index("a"), *decode_series_index("b"), "n_rows", "correlation"
    )


def _members_to_correlate(
    predictions: DataFrame, labels: DataFrame, n_classes: int
) -> list[str]:
    """List members with out-of-fold rows. Labels are joined to drop unscored members only if the limit is exceeded."""
    limit = MAX_SERIES // n_classes
    oof_df = predictions.filter("split = 'oof' AND member IS NOT NULL")
    member_rows = oof_df.select("member").distinct().take(limit + 1)
    if len(member_rows) > limit:
        scored_members_df = (
            join_oof_labels(oof_df, labels, n_classes).select("member").distinct()
        )
        member_rows = collect_summary(scored_members_df, "members to correlate", limit)
    return sorted(row.member for row in member_rows)


def _count_agreement(
    batches: Iterator[pa.RecordBatch], n_members: int, n_classes: int
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        bits = np.unpackbits(
            to_matrix(batch["words"]).view(np.uint8), 1, n_classes * n_members, "little"
        )
        splits = batch["split"].dictionary_encode()
        for code, split in enumerate(splits.dictionary.to_pylist()):
            one_hot = (
                bits[splits.indices.to_numpy() == code]
                .reshape(-1, n_members)
                .astype(np.float64)
            )
            has_prediction = one_hot.reshape(-1, n_classes, n_members).sum(axis=1)
            counts = np.stack([has_prediction.T @ has_prediction, one_hot.T @ one_hot])
            totals[split] = totals.get(split, 0) + counts.astype(np.int64)
    for split, (shared, agreed) in totals.items():
        a, b = np.nonzero(np.triu(shared, 1))
        yield pa.record_batch(
            {
                "split": pa.repeat(split, len(a)),
                "a": a,
                "b": b,
                "shared": shared[a, b],
                "agreed": agreed[a, b],
            }
        )


def find_duplicate_members(predictions: DataFrame) -> DataFrame:
    """Group members with identical predictions. For each member and split, returns ``n_rows``, the group's first
    member ``same_as`` and the group size ``n_same``.

    An order-independent fingerprint finds candidate groups, and each candidate is verified row by row against its
    group's first member. False positives from hash collisions are rehashed with a new seed.
    """
    spark = predictions.sparkSession
    resolved_rows, remaining_df = [], predictions
    same_as_expr = f"min(member) {over(['split', 'n_rows', 'fingerprint'])} AS same_as"
    for seed in count():
        fingerprint_expr = (
            f"bit_xor(xxhash64({seed}, id, size(proba), proba)) AS fingerprint"
        )
        fingerprints_df = aggregate(
            remaining_df, ["member", "split"], "count(*) AS n_rows", fingerprint_expr
        )
        candidates = collect_summary(
            fingerprints_df.selectExpr("member", "split", "n_rows", same_as_expr),
            "members",
        )
        false_positives = _find_false_duplicates(
            predictions, [row for row in candidates if row.member != row.same_as]
        )
        resolved_rows += [
            row for row in candidates if (row.member, row.split) not in false_positives
        ]
        if not false_positives:
            break
        retry_df = create_local_df(
            spark, false_positives, "member STRING, split STRING"
        )
        remaining_df = predictions.join(
            F.broadcast(retry_df), ["member", "split"], "left_semi"
        )
    group_sizes = Counter((row.split, row.same_as) for row in resolved_rows)
    return create_local_df(
        spark,
        ((*row, group_sizes[row.split, row.same_as]) for row in resolved_rows),
        "member STRING, split STRING, n_rows BIGINT, same_as STRING, n_same INT",
    )


def _find_false_duplicates(
    predictions: DataFrame, candidates: list
) -> set[tuple[str, str]]:
    """Return the (member, split) of each candidate duplicate that has a row missing from its ``same_as`` member."""
    if not candidates:
        return set()
    pairs_df = create_local_df(
        predictions.sparkSession,
        ((row.member, row.split, row.same_as) for row in candidates),
        "member STRING, split STRING, same_as STRING",
    )
    candidate_df = predictions.filter(
        is_in("member", {row.member for row in candidates})
    )
    canonical_df = predictions.filter(
        is_in("member", {row.same_as for row in candidates})
    ).selectExpr("member AS _member", "split AS _split", "id AS _id", "proba AS _proba")
    unmatched_df = candidate_df.join(F.broadcast(pairs_df), ["member", "split"]).join(
        canonical_df,
        F.expr(
            "same_as = _member AND split = _split AND id = _id AND proba <=> _proba"
        ),
        "left_anti",
    )
    return set(map(tuple, unmatched_df.select("member", "split").distinct().collect()))
