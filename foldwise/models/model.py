"""The learner interface, its input columns and the fitted model it returns."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.probability import divide_by_priors
from foldwise.functions.sqltext import array, in_wide_projection, literal, quote
from foldwise.models.stages import STAGE_TYPES, Stage
from foldwise.sources.filesystem import safe_join, read_text, write_text

# Up to this many features, several models' inputs still fit in a single Spark codegen method.
_NARROW_FEATURES = 16


@dataclass(frozen=True)
class Inputs:
    """A learner's input columns: nullable numerics, and categorical codes (starting at -1) with their cardinalities."""

    numeric: Sequence[str]
    codes: Mapping[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.codes]

    def plus(self, numeric_cols: Sequence[str]) -> "Inputs":
        return Inputs([*self.numeric, *numeric_cols], self.codes)


@dataclass(frozen=True)
class Model:
    """A fitted classifier: SQL feature expressions, scoring stages and SQL probability expressions.

    Attributes:
        features: the expressions that populate the ``_values`` array.
        stages: the fitted stages, which write their probabilities to ``_p0``, ``_p1`` and so on.
        probabilities: one expression per class that computes its probability from those columns.
        facts: metadata reported by training.
    """

    features: Sequence[str]
    stages: Sequence[Stage]
    probabilities: Sequence[str]
    facts: Mapping = field(default_factory=dict)

    @classmethod
    def of_priors(cls, class_counts: Sequence[int]) -> "Model":
        """Build a fallback model that predicts the class priors, or a uniform distribution if there are no rows."""
        counts = class_counts if sum(class_counts) else [1] * len(class_counts)
        return cls([], [], [literal(count / sum(counts)) for count in counts])

    @classmethod
    def of_stages(
        cls,
        features: Sequence[str],
        stages: Sequence[Stage],
        weights: Sequence[int],
        n_classes: int,
        metadata: Mapping,
    ) -> "Model":
        """Build a model that predicts the weighted mean of its stages' probabilities."""

        def weighted_mean_expr(k: int) -> str:
            terms = (
                f"{weight} * get(_p{index}, {k})"
                for index, weight in enumerate(weights)
            )
            return (
                f"({' + '.join(terms)}) / {sum(weights)}"
                if len(stages) > 1
                else f"get(_p0, {k})"
            )

        return cls(
            features,
            stages,
            [weighted_mean_expr(k) for k in range(n_classes)],
            metadata,
        )

    def predict(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        """Add the class probabilities as the array column ``output_col``."""
        scored = df
        if self.stages:
            first, *rest = self.features
            features_expr = array(
                [
                    (
                        in_wide_projection(first)
                        if len(rest) > _NARROW_FEATURES
                        else first
                    ),
                    *rest,
                ]
            )
            scored = df.withColumn("_values", F.expr(features_expr))
            for index, stage in enumerate(self.stages):
                scored = stage.score(scored, f"_p{index}")
        return scored.selectExpr(
            *map(quote, df.columns),
            f"{array(self.probabilities)} AS {quote(output_col)}",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The manifest is written last, so an interrupted save cannot be loaded."""
        for index, stage in enumerate(self.stages):
            stage.save(spark, safe_join(path, f"stage{index}"))
        manifest = {
            **vars(self),
            "stages": [type(stage).__name__ for stage in self.stages],
        }
        write_text(spark, safe_join(path, "model.json"), json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        manifest = json.loads(read_text(spark, safe_join(path, "model.json")))
        type_names = manifest.pop("stages")
        stages = [
            STAGE_TYPES[name].load(spark, safe_join(path, f"stage{i}"))
            for i, name in enumerate(type_names)
        ]
        return cls(stages=stages, **manifest)


class Learner(Protocol):
    """A configured estimator that fits a :class:`Model`."""

    def fit(self, df: DataFrame, inputs: Inputs, class_counts: Sequence[int]) -> Model:
        """Fit on a DataFrame with ``id``, ``label`` and the input columns. At least two classes must be present."""


@dataclass(frozen=True)
class PriorBalanced:
    """Wraps a learner and divides its predicted probabilities by the training class priors."""

    learner: Learner

    def fit(self, df: DataFrame, inputs: Inputs, class_counts: Sequence[int]) -> Model:
        model = self.learner.fit(df, inputs, class_counts)
        return replace(
            model, probabilities=divide_by_priors(model.probabilities, class_counts)
        )
