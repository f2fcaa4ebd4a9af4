"""Deterministic folds and samples. Results depend only on ids, classes and the seed, not row order or partitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame

from foldwise.dataset import TRAIN_ONLY_FOLD, N_FOLDS, SEED, Dataset
from foldwise.functions.sqltext import array, literal, quote
from foldwise.operators.quantiles import exact_quantiles
from foldwise.operators.ranking import with_shuffled_position
from foldwise.runtime import aggregate, checkpoint, collect_summary


def value_counts(df: DataFrame, column: str) -> dict:
    """Count rows per value of a non-null, low-cardinality column such as the class, sorted by ascending value."""
    counts = aggregate(df, [column], "count(*) AS _n")
    return dict(sorted(map(tuple, collect_summary(counts, f"values of {column}"))))


def label_counts(df: DataFrame, n_classes: int) -> list[int]:
    """Count rows per ``label``, returning 0 for missing labels."""
    counts = value_counts(df, "label")
    return [counts.get(label, 0) for label in range(n_classes)]


def stratified_folds(
    df: DataFrame, stratify_by: str = "class", n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign ``fold`` round-robin over each stratum's shuffled rows, so per-stratum fold sizes differ by at most 1."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    numbered_df = with_shuffled_position(
        df, [stratify_by], str(seed), {"_position": "true"}
    )
    return numbered_df.selectExpr(
        *map(quote, df.columns), f"int(_position % {n_folds}) AS fold"
    )


def apply_predefined_folds(
    dataset: Dataset, folds_df: DataFrame
) -> tuple[Dataset, list[int]]:
    """Apply (``id``, ``fold``) assignments with any number of folds, and return the dataset and original fold ids.

    Folds are reindexed from 0 in the order of the returned fold ids. Each id gets its smallest non-negative fold. Ids
    without one are included in every training split and never used for validation.
    """
    min_fold_df = aggregate(
        folds_df.filter("fold >= 0"), ["id"], "int(min(fold)) AS fold"
    )
    train_df = checkpoint(dataset.train.drop("fold").join(min_fold_df, "id", "left"))
    fold_ids = list(value_counts(train_df.filter("fold IS NOT NULL"), "fold"))
    fold_expr = f"coalesce(int(array_position(CAST({literal(fold_ids)} AS ARRAY<INT>), fold)) - 1, {TRAIN_ONLY_FOLD}) AS fold"
    return (
        replace(dataset, train=train_df.selectExpr("* EXCEPT (fold)", fold_expr)),
        fold_ids,
    )


def ensure_folds(labelled_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign folds stratified by ``label`` unless a ``fold`` column already exists."""
    return (
        labelled_df
        if "fold" in labelled_df.columns
        else stratified_folds(labelled_df, "label", n_folds)
    )


def fold_label_counts(df: DataFrame) -> dict[tuple[int, int], int]:
    """Count rows per (``fold``, ``label``)."""
    counts = collect_summary(aggregate(df, ["fold", "label"], "count(*)"), "folds")
    return {(fold, label): n for fold, label, n in counts}


def inner_folds(
    df: DataFrame,
    stratify_by: str,
    n_outer: int,
    n_inner: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``inner_folds``: the row's stratified fold in each outer training split, or null for its own outer fold."""
    position_filters = {
        f"_position{fold}": f"fold != {fold}" for fold in range(n_outer)
    }
    numbered_df = with_shuffled_position(
        df, [stratify_by], f"inner:{seed}", position_filters
    )
    folds_expr = array(f"int({position} % {n_inner})" for position in position_filters)
    return numbered_df.selectExpr(
        *map(quote, df.columns), f"{folds_expr} AS inner_folds"
    )


def count_folds(df: DataFrame) -> int:
    """Return the number of folds, computed as the maximum ``fold`` plus 1."""
    return df.selectExpr("coalesce(max(fold) + 1, 0)").first()[0]


def count_nonempty_folds(class_counts: Mapping, n_folds: int = N_FOLDS) -> int:
    """Return how many folds :func:`stratified_folds` populates: ``n_folds``, capped at the largest class size."""
    return min(n_folds, max(class_counts.values(), default=0))


def expand_fold_splits(df: DataFrame, n_folds: int) -> DataFrame:
    """Explode each row into one row per fold. ``side`` is ``valid`` in the row's own fold, ``test`` if its fold is
    null, and ``fit`` otherwise."""
    other_columns = [quote(name) for name in df.columns if name != "fold"]
    exploded_df = df.selectExpr(
        "*", f"explode(CAST({literal(list(range(n_folds)))} AS ARRAY<INT>)) AS _fold"
    )
    side_expr = "CASE WHEN fold IS NULL THEN 'test' WHEN fold = _fold THEN 'valid' ELSE 'fit' END"
    return exploded_df.selectExpr(
        "_fold AS fold", f"{side_expr} AS side", *other_columns
    )


def proportional_quotas(counts: Mapping, size: int) -> dict:
    """Allocate ``size`` rows (capped at the total) to strata by the largest remainder method, breaking ties by name."""
    total = sum(counts.values())
    size = min(size, total)
    quotas = {name: size * count // total for name, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda name: (-(size * counts[name] % total), name)
    )
    for name in by_remainder[: size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def stratified_sample_condition(
    df: DataFrame,
    stratify_by: str,
    size: int,
    seed: int = SEED,
    counts: Mapping | None = None,
) -> str:
    """Build a SQL predicate that samples exactly ``size`` rows, uniformly within strata and preserving proportions.

    Each id gets a distinct hash, and each stratum keeps the rows with the smallest hashes. Only the cutoff hashes are
    computed, so the table is never sorted or shuffled. Pass ``counts`` to reuse precomputed stratum counts.
    """
    counts = value_counts(df, stratify_by) if counts is None else counts
    if size >= sum(counts.values()):
        return "true"
    quotas = {
        name: quota
        for name, quota in proportional_quotas(counts, size).items()
        if quota
    }
    hash_expr = f"xxhash64({literal(f'sample:{seed}')}, id)"
    fractions = [
        Fraction(quota - 1, max(counts[name] - 1, 1)) for name, quota in quotas.items()
    ]
    cutoffs = exact_quantiles(
        df.selectExpr(quote(stratify_by), f"{hash_expr} AS _draw"),
        ["_draw"],
        fractions,
        [stratify_by],
    )
    predicates = [
        f"{quote(stratify_by)} = {literal(name)} AND {hash_expr} <= {cutoffs[name, '_draw'].values[quota - 1]}"
        for name, quota in quotas.items()
    ]
    return f"({' OR '.join(predicates)})" if predicates else "false"


def stratified_cap(
    df: DataFrame, class_counts: Sequence[int], max_rows: int, seed: int = SEED
) -> tuple[str, list[int]]:
    """Return a SQL predicate for a stratified sample of at most ``max_rows`` rows, and its row counts per ``label``."""
    nonzero_counts = {label: n for label, n in enumerate(class_counts) if n}
    quotas = proportional_quotas(nonzero_counts, max_rows)
    predicate = stratified_sample_condition(df, "label", max_rows, seed, nonzero_counts)
    return predicate, [quotas.get(label, 0) for label in range(len(class_counts))]


def uniform_sample_condition(
    df: DataFrame, size: int, seed: int = SEED, total: int | None = None
) -> str:
    """Build a SQL predicate that samples exactly ``size`` rows uniformly without replacement."""
    total = df.count() if total is None else total
    if not 0 < size < total:
        return literal(size > 0)
    hash_expr = f"xxhash64({literal(f'uniform:{seed}')}, id)"
    cutoffs = exact_quantiles(
        df.selectExpr(f"{hash_expr} AS _draw"),
        ["_draw"],
        [Fraction(size - 1, total - 1)],
    )
    return f"({hash_expr} <= {cutoffs[('_draw',)].values[size - 1]})"
