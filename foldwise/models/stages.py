"""Fitted model stages. Each maps the feature array ``_values`` to an array of class probabilities."""

import io
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.arrays import to_matrix, to_vectors
from foldwise.functions.sqltext import aliased, literal
from foldwise.models.tree_arrays import (
    Trees,
    bin_features,
    softmax,
    count_trees_per_round,
)
from foldwise.operators.neighbors import nearest_neighbors, vote_shares
from foldwise.runtime import checkpoint
from foldwise.sources.filesystem import (
    safe_join,
    escape_glob,
    read_bytes,
    read_text,
    write_bytes,
    write_text,
)

# Number of boosting rounds evaluated at once on a batch of rows, which bounds memory usage.
_ROUNDS_PER_BATCH = 8


@dataclass(frozen=True)
class ForestStage:
    """An MLlib random forest that reads ``_features`` and writes ``_votes``."""

    forest: RandomForestClassificationModel

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored = self.forest.transform(
            df.withColumn("_features", array_to_vector(F.col("_values")))
        )
        return scored.withColumn(output_col, vector_to_array("_votes")).drop(
            "_features", "_votes"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestStage":
        return cls(RandomForestClassificationModel.load(path))


@dataclass(frozen=True)
class BoostedStage:
    """Gradient-boosted trees: numeric bin ``edges``, each class's initial margin, and ``trees`` in round order."""

    edges: Sequence[np.ndarray]
    start: np.ndarray
    trees: Trees

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (row, class)."""
        bins = bin_features(values, self.edges)
        width = count_trees_per_round(len(self.start))
        margins = np.repeat(self.start[:, None], len(values), axis=1)
        for start in range(0, len(self.trees), width * _ROUNDS_PER_BATCH):
            for delta in (
                self.trees.part(start, width * _ROUNDS_PER_BATCH)
                .values(bins)
                .reshape(-1, width, len(values))
            ):
                margins[-width:] += delta
        return softmax(margins).T

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        def boosted_trees(vectors: pa.Array) -> pa.Array:
            return to_vectors(self.predict(to_matrix(vectors)))

        return df.withColumn(
            output_col, F.arrow_udf(boosted_trees, "ARRAY<DOUBLE>")("_values")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, self.start, self.trees.nodes, self.trees.listed, *self.edges
        )
        write_bytes(spark, safe_join(path, "trees.npz"), buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedStage":
        start, nodes, listed, *edges = np.load(
            io.BytesIO(read_bytes(spark, safe_join(path, "trees.npz")))
        ).values()
        return cls(edges, start, Trees(nodes, listed))


@dataclass(frozen=True)
class ContextStage:
    """A k-nearest-neighbors classifier. ``_values`` holds ``n_numeric`` finite numbers, then the categorical codes.

    Attributes:
        context: the reference table, with ``space``, ``id``, ``label``, the coordinates and the codes.
        axes: each coordinate's projection weights over the numeric features. None uses the features directly.
    """

    context: DataFrame
    k: int
    n_classes: int
    n_numeric: int
    n_codes: int
    axes: Sequence[Sequence[float]] | None

    @classmethod
    def of(cls, df: DataFrame, *params) -> "ContextStage":
        """Build a stage from a DataFrame with ``id``, ``label`` and ``_values``, checkpointing the reference table."""
        stage = cls(df, *params)
        return replace(stage, context=checkpoint(stage._located(df, "id", "label")))

    def _coordinates(self) -> dict[str, str]:
        exprs = [f"_values[{index}]" for index in range(self.n_numeric)]
        if self.axes is not None:
            exprs = [
                " + ".join(f"{literal(weight)} * {x}" for weight, x in zip(axis, exprs))
                for axis in self.axes
            ]
        return {f"x{index}": expr for index, expr in enumerate(exprs)}

    def _codes(self) -> dict[str, str]:
        return {
            f"code{index}": f"int(_values[{self.n_numeric + index}])"
            for index in range(self.n_codes)
        }

    def _located(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        return df.selectExpr(
            "0 AS space",
            *passthrough_cols,
            *aliased(self._coordinates() | self._codes()),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        # Input ids may be null or duplicated, so generate a surrogate key and checkpoint to keep it stable.
        keyed_df = checkpoint(df.withColumn("_query", F.monotonically_increasing_id()))
        query_df = self._located(keyed_df, "_query AS id")
        cols = (list(self._coordinates()), list(self._codes()))
        output_exprs = {"shares": vote_shares(self.n_classes)}
        neighbors_df = nearest_neighbors(
            query_df, self.context, *cols, self.k, kept=output_exprs
        )
        votes_df = neighbors_df.selectExpr(
            "id AS _query", *aliased({output_col: "shares"})
        )
        return keyed_df.join(votes_df, "_query").drop("_query")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the reference table to a new path, then point the metadata at it so a prior save stays valid."""
        table_name = f"context-{uuid.uuid4().hex}"
        self.context.write.parquet(safe_join(path, table_name))
        write_text(
            spark,
            safe_join(path, "vote.json"),
            json.dumps(vars(self) | {"context": table_name}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContextStage":
        metadata = json.loads(read_text(spark, safe_join(path, "vote.json")))
        return cls(
            **metadata
            | {
                "context": spark.read.parquet(
                    escape_glob(safe_join(path, metadata["context"]))
                )
            }
        )


type Stage = ForestStage | BoostedStage | ContextStage

STAGE_TYPES = {
    stage_cls.__name__: stage_cls
    for stage_cls in (ForestStage, BoostedStage, ContextStage)
}
