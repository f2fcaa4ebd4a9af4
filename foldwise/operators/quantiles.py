"""Exact quantiles without sorting the table or holding a column in one task.

Spark's exact ``percentile`` keeps all distinct values of a group in one task's memory. Here the first pass builds a
histogram with logarithmic buckets (cells) to locate each target rank. Later passes subdivide only the cells that
contain a target rank, until every rank resolves to a value. Only counts are shuffled, so even a heavily skewed value
takes just one row. Typically two passes are enough for 10^7 rows per group, three for 10^10 and four for 10^14.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sqltext import array, literal, over, quote, unnest
from foldwise.runtime import aggregate, collect_summary, create_local_df

MINIMUM, Q1, MEDIAN, Q3, MAXIMUM = FIVE_NUMBERS = tuple(
    Fraction(quarter, 4) for quarter in range(5)
)

# A cell of at most ``SORTABLE_ROWS`` rows is split by distinct value; a larger one into ``CELL_PARTS`` equal ranges.
SORTABLE_ROWS = 250_000
CELL_PARTS = 4096

# Sketch size of the approximate quantiles: their rank error is at most the row count divided by this.
SKETCH_ACCURACY = 10_000

# Order-preserving bucketing with 128 cells per factor of e. The logarithm of a double is never below -745.
_FIRST_CELL = (
    "coalesce(signum(_value) * rint(128 * (ln(abs(double(_value))) + 746)), 0D)"
)


@dataclass
class OrderStatistics:
    """A column's value count and its values at the requested ranks, ranked in ascending order."""

    n: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def linear(self, fraction: Fraction) -> float | None:
        """Return the quantile linearly interpolated at position (n - 1) * fraction, or None if there are no values."""
        if not self.n:
            return None
        rank, remainder = divmod((self.n - 1) * fraction, 1)
        low = self.values[rank]
        if not remainder or low == self.values[rank + 1]:
            return low
        high = self.values[rank + 1]
        return (
            low / 2 + high / 2
            if remainder == MEDIAN
            else low + (high - low) * float(remainder)
        )

    def nearest(self, fraction: Fraction) -> float | None:
        """Return the value at position (n - 1) * fraction rounded half up, or None if there are no values."""
        return (
            self.values[math.floor((self.n - 1) * fraction + MEDIAN)]
            if self.n
            else None
        )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Iterable[Fraction],
    by: Sequence[str] = (),
    weight: str = "1",
) -> dict[tuple, OrderStatistics]:
    """Compute the order statistics for the given quantiles, for all columns and groups in the same passes.

    The columns must share a numeric type; nulls and NaN are ignored. The number of groups must be small. Each row is
    counted ``weight`` times, which must be a positive integer. The result is keyed by ``(*group, column)`` and defaults
    to an empty :class:`OrderStatistics` for a key without values.
    """
    return _search(df, columns, sorted(set(fractions)), by, weight)


def out_of_fold_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Iterable[Fraction], n_folds: int
) -> dict[tuple, OrderStatistics]:
    """Compute :func:`exact_quantiles` over the rows outside each ``fold``, keyed by ``(fold, column)``.

    Each row is counted once, under its own fold. Only the counts, and the rows of the few cells that need refinement,
    are replicated to the other folds.
    """

    def replicate_to_other_folds(fold_df: DataFrame) -> DataFrame:
        other_folds = (
            f"array_remove(CAST({literal(list(range(n_folds)))} AS ARRAY<INT>), _by0)"
        )
        return fold_df.withColumn("_by0", F.explode(F.expr(other_folds)))

    return _search(
        df, columns, sorted(set(fractions)), ["fold"], "1", replicate_to_other_folds
    )


def _search(
    df: DataFrame,
    columns: Sequence[str],
    fractions: list[Fraction],
    by: Sequence[str],
    weight: str,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[tuple, OrderStatistics]:
    stats_by_key: dict[tuple, OrderStatistics] = defaultdict(OrderStatistics)
    if not columns or not fractions:
        return stats_by_key
    keys = [*(f"_by{i}" for i in range(len(by))), "_column"]
    values = (
        df.selectExpr(
            *(f"{quote(name)} AS {key}" for name, key in zip(by, keys)),
            f"{weight} AS _weight",
            f"posexplode({array(map(quote, columns))}) AS (_column, _value)",
        )
        .filter("_value IS NOT NULL AND NOT isnan(_value)")
        .selectExpr(
            "*", "0L AS _start", "CAST(NULL AS BIGINT) AS _n", f"{_FIRST_CELL} AS _cell"
        )
    )
    while True:
        histogram = _count_cells(values, keys, "_weight", "_value", "_value")
        if regroup:
            histogram = _count_cells(regroup(histogram), keys, "size", "low", "high")
        cells = _select_target_cells(histogram, keys, fractions)
        unresolved = []
        for cell in collect_summary(cells, "quantile cells"):
            stats = stats_by_key[(*cell[: len(by)], columns[cell["_column"]])]
            if not _resolve_ranks(stats, cell, fractions):
                unresolved.append(cell)
        if not unresolved:
            return stats_by_key
        cells = create_local_df(df.sparkSession, unresolved, cells.schema)
        if regroup:
            values = regroup(
                values.join(F.broadcast(cells), ["_column", "_cell"], "left_semi")
            )
            regroup = None
        values = _split_cells(values, keys, cells)


def _count_cells(
    df: DataFrame, keys: list[str], size: str, low: str, high: str
) -> DataFrame:
    agg_exprs = (
        f"sum({size}) AS size",
        f"min({low}) AS low",
        f"max({high}) AS high",
        "max(_n) AS _n",
    )
    return aggregate(df, [*keys, "_start", "_cell"], *agg_exprs)


def _select_target_cells(
    histogram: DataFrame, keys: list[str], fractions: list[Fraction]
) -> DataFrame:
    """Select the cells at the target ranks. ``_start`` is the first rank of the parent cell."""
    parent_keys = [*keys, "_start"]
    ranked = histogram.selectExpr(
        *parent_keys,
        "_cell",
        "size",
        "low",
        "high",
        f"coalesce(_n, sum(size) {over(parent_keys)}) AS n",
        f"_start + sum(size) {over(parent_keys, '_cell')} - size AS before",
    )
    return ranked.filter(_near_quantile_condition(fractions))


def _near_quantile_condition(fractions: list[Fraction]) -> str:
    """Build a predicate for cells within one rank of a quantile. Long quantile lists are tested as regular grids."""
    start, end = (
        f"(({rank}) / greatest(n - 1, 1))" for rank in ("before - 1", "before + size")
    )
    if len(fractions) <= 16:
        return " OR ".join(
            f"{literal(float(fraction))} BETWEEN {start} AND {end}"
            for fraction in fractions
        )
    denominators = {fraction.denominator for fraction in fractions}
    grid_sizes = sorted(
        d
        for d in denominators
        if not any(other % d == 0 for other in denominators - {d})
    )
    return " OR ".join(
        f"ceil({start} * {grid_size}) <= {end} * {grid_size}"
        for grid_size in grid_sizes
    )


def _resolve_ranks(stats: OrderStatistics, cell, fractions: list[Fraction]) -> bool:
    """Record the ranks determined by the cell's min and max, and return whether all its target ranks are resolved."""
    stats.n = cell.n
    first = cell.before
    last = cell.before + cell.size - 1
    stats.values.update({first: cell.low, last: cell.high})

    def position(fraction: Fraction) -> Fraction:
        return (cell.n - 1) * fraction

    targets = fractions[
        bisect_left(fractions, first, key=position) : bisect_right(
            fractions, last, key=position
        )
    ]
    ranks = {
        round_fn(position(fraction))
        for fraction in targets
        for round_fn in (math.floor, math.ceil)
    }
    if cell.low == cell.high:
        stats.values.update(dict.fromkeys(ranks, cell.low))
    return ranks <= stats.values.keys()


def _split_cells(values: DataFrame, keys: list[str], cells: DataFrame) -> DataFrame:
    """Filter the values to the given cells and assign them to finer cells."""
    # A single hashed join key is much faster than several nullable ones; the range check guards against collisions.
    hash_inputs = [*keys, *(f"{key} IS NULL" for key in keys[:-1]), "_start", "_cell"]
    value_keys, cell_keys = (
        ", ".join(f"{alias}.{expr}" for expr in hash_inputs) for alias in "vc"
    )
    join_condition = f"xxhash64({value_keys}) = xxhash64({cell_keys}) AND _value BETWEEN low AND high"
    width = "(double(high) - double(low))"
    subcell = f"floor((double(_value) - double(low)) / {width} * {CELL_PARTS})"
    return (
        values.alias("v")
        .join(F.broadcast(cells.alias("c")), F.expr(join_condition))
        .selectExpr(
            *(f"v.{key}" for key in keys),
            "_value",
            "_weight",
            "before AS _start",
            "n AS _n",
            f"IF(size <= {SORTABLE_ROWS} OR {width} = 0, _value, {subcell}) AS _cell",
        )
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return ``feature``, exact ``n_values`` and uninterpolated ``quantiles`` from one pass of mergeable sketches."""
    sketches = aggregate(
        df,
        [],
        *(
            f"struct(count({quote(name)}) AS n, "
            f"percentile_approx({quote(name)}, {literal(list(fractions))}, {SKETCH_ACCURACY}) AS q) AS c{i}"
            for i, name in enumerate(columns)
        ),
    )
    return sketches.selectExpr(
        unnest(
            {"feature": literal(name), "n_values": f"c{i}.n", "quantiles": f"c{i}.q"}
            for i, name in enumerate(columns)
        )
    )
