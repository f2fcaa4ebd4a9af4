"""Row-level derived features, class labels and class weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foldwise.dataset import Pair
from foldwise.functions.probability import class_index
from foldwise.functions.sqltext import aliased, literal, quote
from foldwise.operators.splits import value_counts

# Added to a ratio's denominator, which is often exactly 0.
RATIO_OFFSET = 1e-6


def difference_exprs(pairs: Sequence[Pair]) -> dict[str, str]:
    """Build an ``a - b`` expression named ``a_b`` for each pair of columns."""
    return {f"{a}_{b}": f"{quote(a)} - {quote(b)}" for a, b in pairs}


def ratios(pairs: Sequence[Pair], offset: float = RATIO_OFFSET) -> dict[str, str]:
    """Build an ``a / (b + offset)`` expression named ``a_ratio`` for each pair. Division by zero yields null."""
    return {
        f"{a}_ratio": f"try_divide({quote(a)}, {quote(b)} + {literal(offset)})"
        for a, b in pairs
    }


def with_features(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add a column for each named expression."""
    return df.selectExpr("*", *aliased(expressions))


def zone(
    column: str, upper_bounds: Mapping[str, float], default: str = "unknown"
) -> str:
    """Build a CASE expression that returns the name of the first zone whose upper bound exceeds the value.

    Null and unmatched values map to ``default``.
    """
    cases = (
        f"WHEN {quote(column)} < {literal(bound)} THEN {literal(name)}"
        for name, bound in upper_bounds.items()
    )
    return f"CASE {' '.join(cases)} ELSE {literal(default)} END"


def balanced_weights(class_counts: Sequence[int]) -> list[float]:
    """Compute ``total / (n_present * count)`` per class to equalize total class weights. Absent classes get 0."""
    total = sum(class_counts)
    n_present = sum(count > 0 for count in class_counts)
    return [total / (n_present * count) if count else 0.0 for count in class_counts]


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add ``label``, the alphabetical index among the classes present, and the balanced class ``weight``."""
    class_counts = value_counts(df, "class")
    weights_expr = f"CAST({literal(balanced_weights(list(class_counts.values())))} AS ARRAY<DOUBLE>)"
    labelled_df = df.selectExpr(
        "*", f"{class_index('class', list(class_counts))} AS label"
    )
    return labelled_df.selectExpr("*", f"get({weights_expr}, label) AS weight")
