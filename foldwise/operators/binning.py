"""Equal-frequency binning: fit bin edges on one DataFrame and apply them to any other."""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from foldwise.functions.sqltext import aliased, literal, quote
from foldwise.operators.quantiles import (
    OrderStatistics,
    approximate_quantiles,
    exact_quantiles,
)

# An edge within this distance of the previous edge is dropped.
MIN_BIN_WIDTH = 1e-8


@dataclass(frozen=True)
class Bins:
    """A column and its sorted inner bin edges. A value's bin index is the number of edges at or below it."""

    column: str
    edges: Sequence[float]

    @property
    def n_levels(self) -> int:
        return len(self.edges) + 1


def fit_quantile_bins(
    df: DataFrame, specs: Mapping[str, tuple[str, int]]
) -> dict[str, Bins]:
    """Fit exact quantile bins in shared passes. ``specs`` maps each output name to its input column and bin count.

    Duplicate edges are merged, so a constant or empty column has a single bin.
    """
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    fractions = {
        Fraction(edge, n_bins)
        for _, n_bins in specs.values()
        for edge in range(n_bins + 1)
    }
    quantiles = exact_quantiles(df, columns, fractions)
    return {
        name: Bins(column, _inner_edges(quantiles[(column,)], n_bins))
        for name, (column, n_bins) in specs.items()
    }


def _inner_edges(stats: OrderStatistics, n_bins: int) -> list[float]:
    if not stats.n:
        return []
    edges = [stats.linear(Fraction(edge, n_bins)) for edge in range(n_bins + 1)]
    return [
        edge for prev_edge, edge in pairwise(edges) if edge - prev_edge > MIN_BIN_WIDTH
    ][:-1]


def fit_approximate_bins(df: DataFrame, column: str, n_bins: int) -> Bins | None:
    """Fit bins with a single-pass quantile sketch, or return None if the column has no values. Duplicate edges are
    kept as empty bins, so bin ``b`` always lies near the quantile ``b / n_bins``."""
    edges = (
        approximate_quantiles(
            df, [column], [edge / n_bins for edge in range(1, n_bins)]
        )
        .first()
        .quantiles
    )
    return None if edges is None else Bins(column, edges)


def with_bins(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Add one INT bin column per entry using binary search. Out-of-range values map to the end bins, nulls to -1."""
    input_exprs, splits, bin_exprs = {}, {}, {}
    for index, (name, fitted) in enumerate(bins.items()):
        value_expr = f"nanvl(double({quote(fitted.column)}), NULL)"
        bin_expr = "0"
        if fitted.edges:
            # Adding 0 normalizes -0.0 to 0.0; the binary search would otherwise treat them as different values.
            distinct = sorted({edge + 0.0 for edge in fitted.edges})
            input_exprs[f"_value{index}"] = f"coalesce({value_expr}, 0D) + 0D"
            splits[f"_bin{index}"] = [-inf, *distinct, inf]
            bin_expr = f"int(_bin{index})"
            if len(distinct) < len(fitted.edges):
                bin_expr = f"get({literal([0, *(bisect_right(fitted.edges, edge) for edge in distinct)])}, {bin_expr})"
        bin_exprs[name] = f"IF({value_expr} IS NULL, -1, {bin_expr})"

    binned_df = df.selectExpr("*", *aliased(input_exprs))
    if splits:
        bucketizer = Bucketizer(
            inputCols=list(input_exprs),
            outputCols=list(splits),
            splitsArray=list(splits.values()),
        )
        binned_df = bucketizer.transform(binned_df)
    return binned_df.selectExpr(*map(quote, df.columns), *aliased(bin_exprs))
