"""Metrics and error analysis for stored members and logged training runs."""

from pyspark.sql import DataFrame, SparkSession

from foldwise import sky
from foldwise.functions.probability import class_columns, predict_class_name
from foldwise.operators import blending, diagnostics, members, metrics, runs, scoring
from foldwise.operators.derived import balanced_weights, difference_exprs, zone
from foldwise.operators.splits import label_counts, stratified_folds
from foldwise.operators.tuning import tune_multipliers
from foldwise.plans import assessment
from foldwise.queries.roster import BASELINE, STACK_BASES
from foldwise.runtime import checkpoint
from foldwise.sources.tables import Tables
from foldwise.sources.workspace import Workspace


def _load_scored_rows(tables: Tables, labelled: DataFrame | None = None) -> DataFrame:
    labelled = tables.labels() if labelled is None else labelled
    return members.join_oof_labels(
        tables["member_predictions"], labelled, sky.N_CLASSES
    )


def member_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold balanced accuracy, accuracy, macro-F1 and log loss for each stored member."""
    return metrics.classification_metrics(
        _load_scored_rows(Tables(spark, data_dir)), ["member"], sky.N_CLASSES
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's confusion matrix."""
    return metrics.confusion_matrix(
        _load_scored_rows(Tables(spark, data_dir)), ["member"], sky.CLASSES
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's metrics per shared fold. Their variance shows how much of a score difference is noise."""
    tables = Tables(spark, data_dir)
    scored = _load_scored_rows(tables, stratified_folds(tables.labels(), "label"))
    return metrics.fold_metrics(scored, ["member"], sky.N_CLASSES)


def smoothed_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each member with the networks' training loss: class-weighted cross-entropy with label smoothing."""
    tables = Tables(spark, data_dir)
    weights = balanced_weights(label_counts(tables.labels(), sky.N_CLASSES))
    return metrics.smoothed_loss(_load_scored_rows(tables), ["member"], weights)


def custom_metric_selection(
    spark: SparkSession, data_dir: str, metric: metrics.Metric = metrics.balanced_error
) -> DataFrame:
    """Select the best member by ``metric`` among those with full coverage."""
    return metrics.select_by_metric(
        _load_scored_rows(Tables(spark, data_dir)), "member", sky.N_CLASSES, metric
    )


def tune_class_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each member's class multipliers and report its balanced accuracy before and after applying them."""
    tuned = tune_multipliers(
        _load_scored_rows(Tables(spark, data_dir)), "member", sky.N_CLASSES
    )
    return tuned.selectExpr(
        "* EXCEPT (multipliers)", *class_columns("multipliers", sky.CLASSES, "m")
    )


def member_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all members by tuned score against the baseline, and write the ranking as CSV."""
    tables = Tables(spark, data_dir)
    ranking = checkpoint(
        blending.build_leaderboard(
            tables["member_predictions"], tables.labels(), sky.N_CLASSES, BASELINE
        )
    )
    Workspace.at(spark, output).write_ranking("members", ranking)
    return ranking


def public_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's latest public score on the hidden test labels with its tuned out-of-fold score."""
    tables = Tables(spark, data_dir)
    return assessment.public_score_gap(
        tables["submission_scores"], _load_scored_rows(tables), sky.N_CLASSES
    )


def holdout_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's tuned score with its score on a fold held out from tuning."""
    tables = Tables(spark, data_dir)
    scored = _load_scored_rows(
        tables, checkpoint(stratified_folds(tables.labels(), "label"))
    )
    return assessment.holdout_gap(scored, "fold = 0", sky.N_CLASSES)


def score_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sampling noise in the baseline's and base models' scores and gains, and how often each ranks first."""
    tables = Tables(spark, data_dir)
    member_names = [BASELINE, *STACK_BASES]
    return assessment.score_noise(
        tables["member_predictions"], member_names, tables.labels(), sky.N_CLASSES
    )


def member_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disagreement rate for each pair of members. Only members that differ are worth ensembling."""
    return members.pairwise_disagreement(
        Tables(spark, data_dir)["member_predictions"], sky.N_CLASSES
    )


def member_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class error correlations between all stored members to show which are redundant or complementary."""
    tables = Tables(spark, data_dir)
    return members.error_correlation(
        tables["member_predictions"], tables.labels(), sky.CLASSES
    )


def predicted_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's predicted class distribution per split, as a sanity check before submitting."""
    return members.predicted_class_shares(
        Tables(spark, data_dir)["member_predictions"], sky.CLASSES
    )


def validate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored member's coverage, shape and score. A low score indicates misaligned rows or classes."""
    tables = Tables(spark, data_dir)
    return members.validate_members(
        tables["member_predictions"], tables.dataset().objects(), sky.N_CLASSES
    )


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored members with identical predictions."""
    return members.find_duplicate_members(Tables(spark, data_dir)["member_predictions"])


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation predictions from each training run's best epoch, taking the earliest on ties."""
    tables = Tables(spark, data_dir)
    best_predictions = runs.best_checkpoints(
        tables["epoch_predictions"], tables.labels(), sky.N_CLASSES
    )
    return best_predictions.selectExpr(
        "* EXCEPT (proba)", *class_columns("proba", sky.CLASSES)
    )


def _load_aligned_bases(tables: Tables) -> tuple[DataFrame, list[str]]:
    aligned = members.align_members(
        tables["member_predictions"], STACK_BASES, sky.N_CLASSES, "oof"
    )
    return aligned.join(tables.labelled(), "id"), members.vector_columns(
        len(STACK_BASES)
    )


def consensus_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects misclassified by every base model and compare their redshift with the rest."""
    return diagnostics.consensus_errors(
        *_load_aligned_bases(Tables(spark, data_dir)), sky.N_CLASSES, "redshift"
    )


def oracle_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute oracle balanced accuracy, counting an object as correct if any base model classifies it correctly."""
    return diagnostics.oracle_bound(
        *_load_aligned_bases(Tables(spark, data_dir)), sky.CLASSES
    )


def zone_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each member's confidence as a predictor of correctness, per redshift zone."""
    tables = Tables(spark, data_dir)
    labels_with_zone = tables.labelled().selectExpr(
        "id", "label", f"{zone('redshift', sky.REDSHIFT_ZONES)} AS redshift_zone"
    )
    return diagnostics.confidence_auc(
        _load_scored_rows(tables, labels_with_zone),
        ["member", "redshift_zone"],
        sky.N_CLASSES,
    )


def accuracy_ceiling_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best achievable balanced accuracy on these features, and whether more modelling is worthwhile."""
    return assessment.estimate_ceiling(
        _load_scored_rows(Tables(spark, data_dir)), sky.N_CLASSES
    )


def label_objects(objects: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``id``, ``p_<class>`` and ``class`` from the fitted linear model for a batch or streaming DataFrame."""
    terms = {
        **{name: name for name in sky.MEASUREMENTS},
        **difference_exprs(sky.ADJACENT_COLORS),
    }
    return scoring.batch_score(objects, weights, terms, sky.CLASSES).selectExpr(
        "id",
        *class_columns("proba", sky.CLASSES),
        f"{predict_class_name('proba', sky.CLASSES)} AS class",
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every test object with the fitted multi-head linear model."""
    tables = Tables(spark, data_dir)
    return label_objects(tables["sky_test"], tables["model_weights"])
