"""Train and test tables for a classification task, and the roles of their columns.

Operators share a few column names. ``id`` is a table's unique BIGINT key, ``class`` is the class name and ``label`` is
the class index. A *member* is one model's saved probabilities, with columns ``member``, ``split``, ``id``
and ``proba``, where the split is ``oof`` (out-of-fold, for labelled ids) or ``test``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.probability import class_index
from foldwise.functions.sqltext import literal

SEED = 42
N_FOLDS = 5

# Fold id for labelled rows that are always used for training and never for validation.
TRAIN_ONLY_FOLD = -1

# Non-feature columns added by the operators.
RESERVED_COLUMNS = frozenset(
    {
        "id",
        "class",
        "label",
        "split",
        "fold",
        "inner_fold",
        "side",
        "member",
        "proba",
        "predicted",
    }
)

type Pair = Sequence[str]


@dataclass(frozen=True)
class DatasetSpec:
    """Column roles and derived feature definitions.

    Attributes:
        classes: class names, in the order used by every probability vector.
        numeric: the DOUBLE feature columns.
        categorical: mapping from each string feature column to the name of its encoded column.
        tree_differences: column pairs used as difference features for the tree models.
        network_differences: column pairs used as difference features for the network.
        ratios: (numerator, denominator) pairs used as ratio features for the network.
        quantile_bins: mapping from numeric column to the bin counts used for equal-frequency binning.
        crosses: mapping from target encoding prefix to the pair of numeric columns whose integer buckets are
            crossed.
        unknown_code: whether the network uses a dedicated code for missing and unseen categories instead of mapping
            them to the first category.
    """

    classes: Sequence[str]
    numeric: Sequence[str]
    categorical: Mapping[str, str] = field(default_factory=dict)
    tree_differences: Sequence[Pair] = ()
    network_differences: Sequence[Pair] = ()
    ratios: Sequence[Pair] = ()
    quantile_bins: Mapping[str, Sequence[int]] = field(default_factory=dict)
    crosses: Mapping[str, Pair] = field(default_factory=dict)
    unknown_code: bool = False

    def __post_init__(self):
        if len(self.classes) < 2 or len(set(self.classes)) < len(self.classes):
            raise ValueError("a task needs two or more classes, all different")
        if conflicts := RESERVED_COLUMNS & {
            name.lower() for name in [*self.numeric, *self.categorical]
        }:
            raise ValueError(
                f"rename these features, as the library uses their names: {', '.join(sorted(conflicts))}"
            )

    @property
    def n_classes(self) -> int:
        return len(self.classes)


@dataclass(frozen=True)
class Dataset:
    """A labelled training table (``id``, features, ``class``) and an unlabelled test table (``id``, features).

    Jobs assign their own folds unless the training table has a ``fold`` column; see
    :func:`foldwise.operators.splits.apply_predefined_folds`.
    """

    train: DataFrame
    test: DataFrame
    spec: DatasetSpec

    @property
    def spark(self) -> SparkSession:
        return self.train.sparkSession

    def labelled(self) -> DataFrame:
        """Return the training table with a ``label`` column added."""
        return with_label(self.train, self.spec.classes)

    def labels(self) -> DataFrame:
        """Return the ``id`` and ``label`` of each training row."""
        return self.labelled().select("id", "label")

    def both(self) -> DataFrame:
        """Union both tables with a ``split`` column set to ``train`` or ``test``."""
        return tagged_union({"train": self.train, "test": self.test}, "split")

    def objects(self) -> DataFrame:
        """Union both tables using the member ``split`` values (``oof`` or ``test``), with ``label`` where known."""
        return tagged_union({"oof": self.labelled(), "test": self.test}, "split")


def with_label(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add a ``label`` column with the index of each row's ``class``. A class not in ``classes`` fails the job."""
    error_expr = "raise_error(concat('unknown class: ', coalesce(class, 'null')))"
    return df.selectExpr(
        "*", f"coalesce({class_index('class', classes)}, {error_expr}) AS label"
    )


def union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    union_df = dfs[0]
    for df in dfs[1:]:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def tagged_union(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, keeping duplicates, with a leading ``tag_col`` column that identifies each row's source."""
    return union(
        [
            df.selectExpr(f"{literal(name)} AS {tag_col}", "*")
            for name, df in dfs.items()
        ]
    )
