"""Join a lookup table with one row per key to a DataFrame whose join keys may be heavily skewed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sqltext import quote
from foldwise.runtime import checkpoint

BROADCAST_BYTES = 64 * 2**20

# For tables above the broadcast threshold, only this many of the most frequent keys are broadcast. Every other key
# accounts for less than 1/10,000 of the rows used to compute the key frequencies.
HOT_KEYS = 10_000

# Only keys above this fraction of rows are hot key candidates, so the ranking task receives fewer than 100,000 keys
# across all partitions.
MIN_HOT_SHARE = 1e-5


def fits_broadcast(n_bytes: float) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its size. Rows have unique ``keys``, a non-null ``value`` and the key frequency ``n_rows``."""

    table: DataFrame
    keys: Sequence[str]
    n_bytes: float

    @classmethod
    def unbounded(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Checkpoint a table of fixed-width rows that grows with the data. Only its hot keys are ever broadcast."""
        return cls(checkpoint(table), keys, math.inf)

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str], row_bytes: int) -> "Lookup":
        """Checkpoint a table of fixed-width rows and compute its size from the row count."""
        table = checkpoint(table)
        return cls(table, keys, table.count() * row_bytes)

    def attach(
        self, df: DataFrame, on: Sequence[str], name: str, spread_by: str = "id"
    ) -> DataFrame:
        """Left join on the key expressions ``on`` and add the lookup value as column ``name`` (null if unmatched).

        A small table is broadcast. For a large table, hot keys use a broadcast join and the rest use a shuffle join.
        Rows with a hot or null key are salted by ``spread_by`` to avoid skew in that shuffle.
        """
        input_cols = list(map(quote, df.columns))
        if fits_broadcast(self.n_bytes):
            joined_df = df.join(
                F.broadcast(self._side(self.table, "_found")),
                self._matches(on, "_found"),
                "left",
            )
            return joined_df.selectExpr(*input_cols, f"_found AS {quote(name)}")

        # Cast the join keys to the lookup's types, since equal values only hash the same if their types match.
        on = [
            f"CAST({key} AS {self.table.schema[col].dataType.simpleString()})"
            for key, col in zip(on, self.keys)
        ]
        threshold = self.table.select(F.sum("n_rows") * MIN_HOT_SHARE).scalar()
        hot_df = (
            self.table.filter(F.col("n_rows") > threshold)
            .orderBy(F.desc("n_rows"), *self.keys)
            .limit(HOT_KEYS)
        )
        needs_salt = " OR ".join(
            ["_hot IS NOT NULL", *(f"({key}) IS NULL" for key in on)]
        )
        salted_df = df.join(
            F.broadcast(self._side(hot_df, "_hot")), self._matches(on, "_hot"), "left"
        ).selectExpr(
            "*",
            f"IF({needs_salt}, xxhash64({spread_by}), xxhash64({', '.join(on)})) AS _route",
        )
        hash_matches = F.expr(
            f"_route = xxhash64({', '.join(f'_cold{i}' for i in range(len(on)))})"
        )
        joined_df = salted_df.join(
            self._side(self.table, "_cold"),
            self._matches(on, "_cold") & hash_matches,
            "left",
        )
        return joined_df.selectExpr(
            *input_cols, f"coalesce(_hot, _cold) AS {quote(name)}"
        )

    def _side(self, table: DataFrame, prefix: str) -> DataFrame:
        key_exprs = (f"{quote(key)} AS {prefix}{i}" for i, key in enumerate(self.keys))
        return table.selectExpr(*key_exprs, f"value AS {prefix}")

    @staticmethod
    def _matches(on: Sequence[str], prefix: str):
        return F.expr(
            " AND ".join(f"({key}) = {prefix}{i}" for i, key in enumerate(on))
        )


def share_broadcast_budget(lookups: Sequence[Lookup]) -> list[Lookup]:
    """Return the lookups with cumulative sizes, summed smallest first, so one plan's broadcasts share the threshold."""
    adjusted_lookups = list(lookups)
    cumulative_bytes = 0
    for index in sorted(range(len(lookups)), key=lambda index: lookups[index].n_bytes):
        cumulative_bytes += lookups[index].n_bytes
        adjusted_lookups[index] = replace(lookups[index], n_bytes=cumulative_bytes)
    return adjusted_lookups
