"""Cross-fitting: each labelled row is scored by a model trained without that row's fold."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldwise.dataset import TRAIN_ONLY_FOLD, N_FOLDS, Dataset, tagged_union, union
from foldwise.functions.probability import vector_mean
from foldwise.functions.sqltext import quote
from foldwise.models.boosting import BoostedTrees, boost, plan_runs
from foldwise.models.model import Inputs, Learner, Model, PriorBalanced
from foldwise.models.neighbors import NeighborVote
from foldwise.operators.derived import difference_exprs, with_features
from foldwise.operators.encoding import (
    CodeDictionary,
    categorical_level_exprs,
    fit_sorted,
    with_codes,
)
from foldwise.operators.splits import fold_label_counts, label_counts, ensure_folds
from foldwise.runtime import checkpoint, map_concurrently
from foldwise.sources.filesystem import safe_join


@dataclass(frozen=True)
class Design:
    """Train and test features, computed once and reused across fits.

    Attributes:
        train: ``id``, ``fold``, ``label`` and the input columns.
        test: ``id`` and the input columns.
        counts: row counts per (fold, label), precomputed to avoid a count in every fit.
    """

    train: DataFrame
    test: DataFrame
    inputs: Inputs
    n_classes: int
    counts: Mapping[tuple[int, int], int]

    @classmethod
    def of(
        cls,
        folded_df: DataFrame,
        test_df: DataFrame | None,
        inputs: Inputs,
        n_classes: int,
    ) -> "Design":
        """Build a design, checkpointing the labelled rows so executor loss causes a reread but never changes a fit."""
        input_cols = list(map(quote, inputs.names))
        train_df = checkpoint(folded_df.selectExpr("id", "fold", "label", *input_cols))
        test_df = (train_df.filter("false") if test_df is None else test_df).selectExpr(
            "id", *input_cols
        )
        return cls(train_df, test_df, inputs, n_classes, fold_label_counts(train_df))

    @property
    def spark(self) -> SparkSession:
        return self.train.sparkSession

    @property
    def folds(self) -> list[int]:
        return sorted({fold for fold, _ in self.counts} - {TRAIN_ONLY_FOLD})

    def fit_side(self, fold: int | None) -> tuple[DataFrame, list[int]]:
        """Return the training rows outside ``fold`` (all rows if None) and their class counts."""
        counts = [0] * self.n_classes
        for (row_fold, label), n in self.counts.items():
            counts[label] += n * (row_fold != fold)
        return (
            self.train if fold is None else self.train.filter(f"fold != {fold}")
        ), counts

    def valid_side(self, fold: int) -> DataFrame:
        return self.train.filter(f"fold = {fold}")


def tree_design(
    data: Dataset,
    derived: Mapping[str, str] | None = None,
    n_folds: int = N_FOLDS,
    dictionaries: Mapping[str, CodeDictionary] | None = None,
) -> Design:
    """Build a design on the shared folds from numeric, ``derived`` and encoded categorical features. By default,
    ``derived`` is the task's tree difference features and ``dictionaries`` are fitted on both train and test.
    """
    spec = data.spec
    derived = difference_exprs(spec.tree_differences) if derived is None else derived
    dictionaries = dictionaries or fit_sorted(
        data.both(), categorical_level_exprs(spec)
    )
    dfs = ensure_folds(data.labelled(), n_folds), data.test
    train_df, test_df = (
        with_features(with_codes(df, dictionaries), derived) for df in dfs
    )
    inputs = Inputs(
        [*spec.numeric, *derived],
        {name: codes.n_levels for name, codes in dictionaries.items()},
    )
    return Design.of(train_df, test_df, inputs, spec.n_classes)


def has_multiple_classes(class_counts: Sequence[int]) -> bool:
    """Return whether at least two classes have a nonzero count."""
    return sum(map(bool, class_counts)) > 1


def fit(
    learner: Learner,
    design: Design,
    df: DataFrame,
    class_counts: Sequence[int] | None = None,
) -> Model:
    """Fit one model on a DataFrame with the design's training schema."""
    counts = (
        label_counts(df, design.n_classes) if class_counts is None else class_counts
    )
    return (
        learner.fit(df, design.inputs, counts)
        if has_multiple_classes(counts)
        else Model.of_priors(counts)
    )


@dataclass(frozen=True)
class FoldModels:
    """One model per fold, each trained with that fold held out."""

    models: Mapping[int, Model]
    n_classes: int

    @property
    def facts(self) -> dict[int, Mapping]:
        """Training metadata for each fold."""
        return {fold: model.facts for fold, model in self.models.items()}

    def out_of_fold(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        """Return the training rows of the fitted folds with their out-of-fold predictions."""
        fold_dfs = map_concurrently(
            df.sparkSession,
            lambda fold: self.models[fold].predict(
                df.filter(f"fold = {fold}"), output_col
            ),
            self.models,
        )
        return (
            union(fold_dfs) if fold_dfs else self.mean(df.filter("false"), output_col)
        )

    def mean(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        """Score new rows with the mean prediction of all fold models, in one pass and without a shuffle."""
        models = list(self.models.values()) or [Model.of_priors([0] * self.n_classes)]
        scored = df
        cols = [f"_fold{index}" for index in range(len(models))]
        for model, col in zip(models, cols):
            scored = model.predict(scored, col)
        return scored.selectExpr(
            *map(quote, df.columns),
            f"{vector_mean(cols, self.n_classes)} AS {quote(output_col)}",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        map_concurrently(
            spark,
            lambda fold: self.models[fold].save(spark, safe_join(path, f"fold{fold}")),
            self.models,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, folds: Sequence[int], n_classes: int
    ) -> "FoldModels":
        models = map_concurrently(
            spark, lambda fold: Model.load(spark, safe_join(path, f"fold{fold}")), folds
        )
        return cls(dict(zip(folds, models)), n_classes)


def cross_fit(
    learner: Learner,
    design: Design,
    folds: Iterable[int] | None = None,
    get_train_split: (
        Callable[[int], tuple[DataFrame, Sequence[int] | None]] | None
    ) = None,
) -> FoldModels:
    """Fit the folds concurrently, each as its own distributed job. Boosted trees also share data passes across folds.

    Args:
        folds: the folds to fit; all by default.
        get_train_split: overrides :meth:`Design.fit_side` to cap or augment each fold's training rows.
    """
    folds = list(design.folds if folds is None else folds)
    if isinstance(learner, BoostedTrees) and not get_train_split:
        return FoldModels(_boost_folds(learner, design, folds), design.n_classes)
    learners = (
        dict.fromkeys(folds, learner)
        if get_train_split
        else _prepare_fold_learners(learner, design, folds)
    )
    get_train_split = get_train_split or design.fit_side
    models = map_concurrently(
        design.spark,
        lambda fold: fit(learners[fold], design, *get_train_split(fold)),
        folds,
    )
    return FoldModels(dict(zip(folds, models)), design.n_classes)


def _prepare_fold_learners(
    learner: Learner, design: Design, folds: Sequence[int]
) -> dict[int, Learner]:
    """Return a learner for each fold's full training split, precomputing the work shared across folds."""
    if isinstance(learner, PriorBalanced):
        return {
            fold: PriorBalanced(base)
            for fold, base in _prepare_fold_learners(
                learner.learner, design, folds
            ).items()
        }
    if isinstance(learner, NeighborVote):
        return learner.outside_folds(design.train, design.inputs, folds)
    return dict.fromkeys(folds, learner)


def _boost_folds(
    learner: BoostedTrees, design: Design, folds: Sequence[int]
) -> dict[int, Model]:
    counts = {fold: design.fit_side(fold)[1] for fold in folds}
    trainable_folds = [fold for fold in folds if has_multiple_classes(counts[fold])]
    runs = plan_runs(
        design.train,
        design.n_classes,
        ((learner, f"fold != {fold}") for fold in trainable_folds),
    )
    models = dict(zip(trainable_folds, boost(design.train, design.inputs, runs)))
    return {fold: models.get(fold) or Model.of_priors(counts[fold]) for fold in folds}


def union_predictions(
    oof_df: DataFrame, test_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union OOF and test predictions as ``split``, ``id``, ``fold``, ``label``, ``proba`` and any ``extra_cols``."""
    labelled_df = oof_df.selectExpr("id", "fold", "label", "proba", *extra_cols)
    return tagged_union(
        {"oof": labelled_df, "test": test_df.selectExpr("id", "proba", *extra_cols)},
        "split",
    )
