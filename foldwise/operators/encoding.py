"""Ordinal encoding of categorical levels, integer buckets, quantile bins and bucket feature crosses."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from foldwise.dataset import DatasetSpec, tagged_union
from foldwise.functions.numeric import floor_as_double
from foldwise.functions.sqltext import aliased, array, literal, quote
from foldwise.operators.binning import Bins, fit_quantile_bins, with_bins
from foldwise.operators.lookup import Lookup, fits_broadcast, share_broadcast_budget
from foldwise.operators.ranking import number_rows
from foldwise.runtime import (
    aggregate,
    checkpoint,
    collect_summary,
    run_concurrently,
    create_local_df,
)

# Code for nulls and for levels not seen during fitting.
UNKNOWN = -1

# Encoded columns with at most this many levels are one-hot encoded.
MAX_ONE_HOT_LEVELS = 10

# Hash table overhead per dictionary entry, excluding the level itself.
ENTRY_BYTES = 48


@dataclass(frozen=True)
class CodeDictionary:
    """Level-to-code mapping for the feature given by the SQL expression ``level``. The table stays on the cluster."""

    level: str
    codes: Lookup
    n_levels: int


def fit_first_seen(
    rows: DataFrame, levels: Mapping[str, str]
) -> dict[str, CodeDictionary]:
    """Assign zero-based codes to each feature's non-null levels, ordered by each level's minimum id.

    ``levels`` maps output column names to level expressions. The expressions must have the same type and are fitted
    in one pass.
    """
    return _fit_dictionaries(rows, levels, "first_id")


def fit_sorted(rows: DataFrame, levels: Mapping[str, str]) -> dict[str, CodeDictionary]:
    """Like :func:`fit_first_seen`, but assign codes in ascending level order. Strings sort by code point."""
    return _fit_dictionaries(rows, levels, "level")


def _fit_dictionaries(
    rows: DataFrame, levels: Mapping[str, str], order_by: str
) -> dict[str, CodeDictionary]:
    if not levels:
        return {}
    long_df = rows.selectExpr(
        "id", f"posexplode({array(levels.values())}) AS (feature, level)"
    )
    levels_df = checkpoint(
        aggregate(
            long_df.filter("level IS NOT NULL"),
            ["feature", "level"],
            "min(id) AS first_id",
            "count(*) AS n_rows",
        )
    )
    sizes_df = aggregate(
        levels_df,
        ["feature"],
        "count(*)",
        f"sum({ENTRY_BYTES} + octet_length(string(level)))",
    )
    sizes = {
        feature: (n_levels, n_bytes)
        for feature, n_levels, n_bytes in collect_summary(sizes_df, "features")
    }
    if fits_broadcast(sum(n_bytes for _, n_bytes in sizes.values())):
        # The levels are small enough to rank in a single partition, which avoids a shuffle per feature.
        levels_df = levels_df.coalesce(1)

    dictionaries = {}
    for index, (name, level) in enumerate(levels.items()):
        n_levels, n_bytes = sizes.get(index, (0, 0))
        feature_df = levels_df.filter(f"feature = {index}")
        if fits_broadcast(n_bytes):
            code_expr = (
                f"row_number() OVER (PARTITION BY feature ORDER BY {order_by}) - 1"
            )
        else:
            feature_df = number_rows(feature_df, "feature", [order_by])
            code_expr = "position"
        table = feature_df.selectExpr("level", "n_rows", f"int({code_expr}) AS value")
        dictionaries[name] = CodeDictionary(
            level, Lookup(table, ["level"], n_bytes), n_levels
        )
    return dictionaries


def with_codes(
    rows: DataFrame, dictionaries: Mapping[str, CodeDictionary]
) -> DataFrame:
    """Add an encoded column for each dictionary. Null and unseen levels map to ``UNKNOWN``."""
    encoded_df = rows
    lookups = share_broadcast_budget(
        [dictionary.codes for dictionary in dictionaries.values()]
    )
    for (name, dictionary), lookup in zip(dictionaries.items(), lookups):
        encoded_df = lookup.attach(encoded_df, [dictionary.level], name)
    fill_exprs = {name: f"coalesce({quote(name)}, {UNKNOWN})" for name in dictionaries}
    return encoded_df.selectExpr(*map(quote, rows.columns), *aliased(fill_exprs))


def list_levels(dictionaries: Mapping[str, CodeDictionary]) -> DataFrame:
    """Union the fitted dictionaries into one DataFrame of ``feature``, ``level``, ``code`` and ``n_rows``."""
    tables = {name: dictionary.codes.table for name, dictionary in dictionaries.items()}
    return tagged_union(tables, "feature").selectExpr(
        "feature", "level", "value AS code", "n_rows"
    )


def categorical_level_exprs(spec: DatasetSpec) -> dict[str, str]:
    """Build the level expression for each categorical column, keyed by its encoded column name."""
    return {
        code_col: f"string({quote(column)})"
        for column, code_col in spec.categorical.items()
    }


def bucket_level_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Build an integer bucket (floor) expression named ``<column>_code`` for each column."""
    return {f"{column}_code": floor_as_double(quote(column)) for column in columns}


def get_bin_specs(spec: DatasetSpec) -> dict[str, tuple[str, int]]:
    """Map each bin column name, ``<column>_bin_<bins>``, to its source column and number of bins."""
    return {
        f"{column}_bin_{n}": (column, n)
        for column, bin_counts in spec.quantile_bins.items()
        for n in bin_counts
    }


@dataclass(frozen=True)
class Codebook:
    """Fitted encoders of all types. Fitting does not use class labels, so one codebook can be reused across folds."""

    dictionaries: Mapping[str, CodeDictionary]
    bins: Mapping[str, Bins]
    crosses: Mapping[str, CodeDictionary]
    parts: Mapping[str, tuple[str, str]]

    @property
    def n_levels(self) -> dict[str, int]:
        """Cardinality of each encoded column: its largest code plus 1, with a minimum of 1."""
        encoders = {**self.dictionaries, **self.bins, **self.crosses}
        return {name: max(encoder.n_levels, 1) for name, encoder in encoders.items()}

    def apply(self, rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
        """Add the named encoded columns (all by default), joining only the dictionaries they require."""
        names = list(self.n_levels) if names is None else names
        required = {
            *names,
            *(input_col for name in names for input_col in self.parts.get(name, ())),
        }
        df = with_codes(rows, _filter_by_names(self.dictionaries, required))
        df = with_codes(
            with_bins(df, _filter_by_names(self.bins, required)),
            _filter_by_names(self.crosses, required),
        )
        return df.selectExpr(*map(quote, [*rows.columns, *names]))


def _filter_by_names[T](encoders: Mapping[str, T], names: set[str]) -> dict[str, T]:
    return {name: encoder for name, encoder in encoders.items() if name in names}


def fit_crosses(
    train: DataFrame, spec: DatasetSpec, also_bucket: Iterable[str] = ()
) -> Codebook:
    """Fit codes for the crossed columns' integer buckets, then for pairs of those codes, both in first-seen order.

    Within a pair, ``UNKNOWN`` is treated as a regular value. The ``also_bucket`` columns are fitted in the same pass.
    """
    cross_inputs = {
        f"{a}_{b}_code": (f"{a}_code", f"{b}_code") for a, b in spec.crosses.values()
    }
    buckets = fit_first_seen(
        train, bucket_level_exprs(chain(also_bucket, *spec.crosses.values()))
    )
    encoded_df = with_codes(
        train,
        _filter_by_names(
            buckets, {col for pair in cross_inputs.values() for col in pair}
        ),
    )
    cross_exprs = {
        name: f"shiftleft(bigint({quote(a)}), 32) + {quote(b)}"
        for name, (a, b) in cross_inputs.items()
    }
    return Codebook(buckets, {}, fit_first_seen(encoded_df, cross_exprs), cross_inputs)


def fit_codebook(train: DataFrame, spec: DatasetSpec) -> Codebook:
    """Fit all encoders for a dataset: categoricals, integer buckets, quantile bins and feature crosses."""
    categoricals, bins, cross_codebook = run_concurrently(
        train.sparkSession,
        lambda: fit_first_seen(train, categorical_level_exprs(spec)),
        lambda: fit_quantile_bins(train, get_bin_specs(spec)),
        lambda: fit_crosses(train, spec, also_bucket=spec.numeric),
    )
    return Codebook(
        {**categoricals, **cross_codebook.dictionaries},
        bins,
        cross_codebook.crosses,
        cross_codebook.parts,
    )


def clipped_code_expr(name: str, n_levels: int) -> str:
    """Build an expression that clips a code to ``[0, n_levels - 1]``, merging ``UNKNOWN`` with the first level."""
    return f"least(greatest({quote(name)}, 0), {n_levels - 1})"


def unknown_as_last_expr(name: str, n_levels: int) -> str:
    """Build an expression that maps ``UNKNOWN`` to the last code, ``n_levels - 1``, which is reserved for it."""
    return f"IF({quote(name)} = {UNKNOWN}, {n_levels - 1}, {quote(name)})"


def code_cardinalities(encoded_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``n_levels``, clipped row counts by ``split`` and the zero count after clipping, per ``feature``."""
    codes = encoded_df.selectExpr(
        "split", f"posexplode({array(map(quote, names))}) AS (position, code)"
    )
    counts = aggregate(
        codes,
        ["position"],
        "max(code) AS largest",
        "count_if(code < 0 AND split = 'train') AS clipped_train",
        "count_if(code < 0 AND split = 'test') AS clipped_test",
        "count_if(code <= 0) AS zero_rows",
    )
    features = create_local_df(
        encoded_df.sparkSession, enumerate(names), "position INT, feature STRING"
    )
    return features.join(counts, "position", "left").selectExpr(
        "feature",
        "greatest(largest + 1, 1) AS n_levels",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("clipped_train", "clipped_test", "zero_rows")
        ),
    )


def one_hot_small(
    rows: DataFrame,
    codebook: Codebook,
    keep_cols: Sequence[str],
    max_levels: int = MAX_ONE_HOT_LEVELS,
) -> DataFrame:
    """One-hot encode the low-cardinality features.

    Returns one row per input row and feature, with ``keep_cols``, ``feature``, the clipped ``code`` and ``indicators``.
    """
    cardinalities = {
        name: n_levels
        for name, n_levels in codebook.n_levels.items()
        if n_levels <= max_levels
    }
    codes_expr = array(
        clipped_code_expr(name, n_levels) for name, n_levels in cardinalities.items()
    )
    identity_matrices = [
        [[int(i == j) for j in range(n)] for i in range(n)]
        for n in cardinalities.values()
    ]
    long_df = codebook.apply(rows, list(cardinalities)).selectExpr(
        *map(quote, keep_cols),
        f"posexplode(CAST({codes_expr} AS ARRAY<INT>)) AS (_feature, code)",
    )
    return long_df.selectExpr(
        *map(quote, keep_cols),
        f"CAST({literal(list(cardinalities))} AS ARRAY<STRING>)[_feature] AS feature",
        "code",
        f"CAST({literal(identity_matrices)} AS ARRAY<ARRAY<ARRAY<INT>>>)[_feature][code] AS indicators",
    )
