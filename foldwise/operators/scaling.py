"""Robust scaling of numeric columns, with optional post-scaling transforms."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.dataset import SEED
from foldwise.functions.numeric import smooth_clip
from foldwise.functions.sqltext import (
    aliased,
    array,
    in_wide_projection,
    literal,
    quote,
    unnest,
)
from foldwise.operators.quantiles import FIVE_NUMBERS, OrderStatistics, exact_quantiles


@dataclass(frozen=True)
class Scale:
    """A column's median and spread (the IQR, or half the range if the IQR is 0). Both are None for an empty column."""

    median: float | None
    spread: float | None

    @classmethod
    def of(cls, stats: OrderStatistics) -> "Scale":
        if not stats.n:
            return cls(None, None)
        minimum, q1, median, q3, maximum = (
            float(stats.linear(fraction)) for fraction in FIVE_NUMBERS
        )
        return cls(median, q3 - q1 or (maximum - minimum) / 2)

    @property
    def terms(self) -> tuple[float | None, float]:
        """The (center, divisor) pair. The divisor is infinity when the spread is 0, so the column scales to 0."""
        return self.median, self.spread or math.inf


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's scaling parameters from its exact quartiles."""
    quantiles = exact_quantiles(df, columns, FIVE_NUMBERS)
    return {name: Scale.of(quantiles[(name,)]) for name in columns}


def robust_scale(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each column with (x - median) / spread, or 0 if its spread is 0. Nulls are preserved."""
    return _replace_columns(
        df,
        {
            name: _scale_expr(name, *map(literal, scale.terms))
            for name, scale in scales.items()
        },
    )


def scales_by_fold(
    quantiles: Mapping[tuple[int, str], OrderStatistics],
    columns: Sequence[str],
    n_folds: int,
) -> dict[str, list[Scale]]:
    """Return each column's per-fold scaling parameters, given the ``quantiles`` of each fold's training split."""
    return {
        name: [Scale.of(quantiles[fold, name]) for fold in range(n_folds)]
        for name in columns
    }


def robust_scale_by_fold(
    splits_df: DataFrame, scales: Mapping[str, Sequence[Scale]]
) -> DataFrame:
    """Scale each row using the parameters fitted for its ``fold``."""

    def build_scaled_expr(name: str) -> str:
        terms = [scale.terms for scale in scales[name]]
        expr = _scale_expr(
            name,
            *(
                f"get({literal([fold_terms[i] for fold_terms in terms])}, fold)"
                for i in (0, 1)
            ),
        )
        return in_wide_projection(expr) if name == next(iter(scales)) else expr

    return _replace_columns(
        splits_df, {name: build_scaled_expr(name) for name in scales}
    )


def _scale_expr(name: str, median: str, divisor: str) -> str:
    # Adding 0 normalizes -0.0 to 0.0.
    return f"({quote(name)} - double({median})) / double({divisor}) + 0D"


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *aliased({name: expressions.get(name, quote(name)) for name in df.columns})
    )


def apply_smooth_clip(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smoothly clip each column to the range [-3, 3]."""
    return _replace_columns(df, {name: smooth_clip(quote(name)) for name in columns})


def l2_norm_expr(columns: Sequence[str]) -> str:
    """Build a SQL expression for a row's L2 norm, ignoring nulls. A zero norm becomes 1 to avoid division by zero."""
    sum_of_squares = " + ".join(
        f"coalesce({quote(name)} * {quote(name)}, 0D)" for name in columns
    )
    return f"coalesce(nullif(sqrt({sum_of_squares}), 0D), 1D)"


def apply_l2_normalization(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each row to unit L2 norm over the given columns. All-zero rows are unchanged."""
    with_norm_df = df.selectExpr("*", f"{l2_norm_expr(columns)} AS _length")
    return _replace_columns(
        with_norm_df, {name: f"{quote(name)} / _length" for name in columns}
    ).drop("_length")


def preprocess(
    df: DataFrame, scales: Mapping[str, Scale], steps: Sequence[str]
) -> DataFrame:
    """Apply ``steps`` in the given order. Supports ``median_center``, ``robust_scale`` (divide by the spread),
    ``smooth_clip`` and ``l2_normalize``, and raises ValueError for any other name."""
    transforms = {
        "median_center": lambda frame: robust_scale(
            frame, {n: Scale(s.median, 1.0) for n, s in scales.items()}
        ),
        "robust_scale": lambda frame: robust_scale(
            frame, {n: Scale(0.0, s.spread) for n, s in scales.items()}
        ),
        "smooth_clip": lambda frame: apply_smooth_clip(frame, list(scales)),
        "l2_normalize": lambda frame: apply_l2_normalization(frame, list(scales)),
    }
    for step in steps:
        if step not in transforms:
            raise ValueError(
                f"unknown step {step!r}; choose among {', '.join(transforms)}"
            )
        df = transforms[step](df)
    return df


def unpivot_features(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str], value_name: str
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_columns``, the name as ``feature`` and the value as ``value_name``."""
    unpivot_expr = unnest(
        {"feature": literal(column), value_name: quote(column)} for column in columns
    )
    return df.selectExpr(*map(quote, id_columns), unpivot_expr)


def periodic_features(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    n_frequencies: int = 4,
    frequency_scale: float = 5.0,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per input row, ``feature`` and ``wave``, with ``value`` = cos(2 pi (x * frequency + phase)).

    Periodic embeddings let a smooth model resolve narrow ranges of a feature. Frequencies are sampled from a normal
    distribution and phases from a uniform distribution.
    """
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(0, frequency_scale, (len(columns), n_frequencies)).tolist()
    phases = rng.uniform(-math.pi, math.pi, (len(columns), n_frequencies)).tolist()
    exploded_df = df.selectExpr(
        *map(quote, id_columns),
        f"posexplode({array(map(quote, columns))}) AS (_feature, x)",
    ).selectExpr(
        "*", f"posexplode({literal(frequencies)}[_feature]) AS (wave, frequency)"
    )
    return exploded_df.selectExpr(
        *map(quote, id_columns),
        f"{literal(columns)}[_feature] AS feature",
        "wave",
        "x",
        "frequency",
        f"{literal(phases)}[_feature][wave] AS phase",
    ).selectExpr("*", "cos(2 * pi() * (x * frequency + phase)) AS value")
