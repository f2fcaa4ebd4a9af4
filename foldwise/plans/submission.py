"""Evaluate predicted probabilities, store them as ensemble members and write submissions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from foldwise.dataset import Dataset
from foldwise.functions.probability import (
    class_columns,
    predict_class_name,
    vector_mean,
)
from foldwise.functions.sqltext import literal, quote
from foldwise.operators.blend_search import find_best_blend
from foldwise.operators.blending import (
    BLEND_STEP,
    Tuned,
    blend,
    tune_members,
    tune_single_member,
)
from foldwise.operators.members import (
    align_members,
    join_oof_labels,
    usable,
    vector_columns,
)
from foldwise.operators.metrics import classification_metrics, confusion_matrix
from foldwise.operators.selection import N_PICKS, pick_shares, select_greedily
from foldwise.runtime import checkpoint, run_concurrently, delete_checkpoint
from foldwise.sources.workspace import Workspace

log = logging.getLogger(__name__)


def evaluate(scored: DataFrame, classes: Sequence[str]) -> dict:
    """Return a model's metrics, tuning results and confusion matrix normalised by true class."""
    scores, tuned, cells = run_concurrently(
        scored.sparkSession,
        lambda: classification_metrics(scored, [], len(classes)).first(),
        lambda: tune_single_member(scored, len(classes)),
        lambda: confusion_matrix(scored, [], classes).collect(),
    )
    confusion = {
        name: {c.predicted_class: c.share for c in cells if c.true_class == name}
        for name in classes
    }
    metrics = {name: scores[name] for name in ("accuracy", "macro_f1", "log_loss")}
    return {**asdict(tuned), **metrics, "confusion_matrix": confusion}


def publish_member(
    predictions: DataFrame,
    name: str,
    classes: Sequence[str],
    workspace: Workspace | None,
    details: Mapping,
    inputs_valid: bool = True,
    submit: bool = True,
) -> DataFrame:
    """Evaluate, tune and store a new member, then write its submission and report. Every training job calls this last.

    Args:
        predictions: ``split``, ``id``, ``fold``, ``label`` and ``proba``; extra columns are passed through.
        workspace: None for a dry run, which logs its report and writes nothing.
        details: job-specific fields to include in the report.
        inputs_valid: False if the job's inputs failed validation, in which case only the report is written.
        submit: False if the job skipped the test rows.

    Returns:
        ``split``, ``id``, ``fold``, ``p_<class>``, the ``predicted`` class using the tuned multipliers, and any extra
        columns.
    """
    spark = predictions.sparkSession
    checkpointed = checkpoint(predictions)
    metrics, _ = run_concurrently(
        spark,
        lambda: evaluate(checkpointed.filter("split = 'oof'"), classes),
        lambda: inputs_valid
        and workspace
        and workspace.members.write(
            checkpointed.selectExpr("*", f"{literal(name)} AS member")
        ),
    )
    extra_columns = [
        column
        for column in checkpointed.columns
        if column not in ("split", "id", "fold", "label", "proba")
    ]
    labelled = checkpointed.selectExpr(
        "split",
        "id",
        "fold",
        *class_columns("proba", classes),
        f"{predict_class_name('proba', classes, metrics['multipliers'])} AS predicted",
        *map(quote, extra_columns),
    )
    if workspace is None:
        log.info("%s (not stored): %s", name, {**details, **metrics})
        return labelled
    if inputs_valid and submit:
        workspace.write_submission(
            name,
            labelled.filter("split = 'test'").selectExpr("id", "predicted AS class"),
        )
    workspace.report(name, {**details, **metrics, "written": inputs_valid})
    return labelled


def submit_member(
    predictions: DataFrame,
    member: str,
    data: Dataset,
    workspace: Workspace,
    single_file: bool = False,
) -> DataFrame:
    """Write a stored member's submission using its tuned multipliers, and return the written rows.

    Every test id gets a row; its class is null if the member has no valid probability vector for it.
    """
    classes = data.spec.classes
    member_predictions = predictions.filter(f"member = {literal(member)}")
    tuned = tune_single_member(
        join_oof_labels(member_predictions, data.labels(), len(classes)), len(classes)
    )
    test_predictions = usable(member_predictions, len(classes), "test").selectExpr(
        "id", f"{predict_class_name('proba', classes, tuned.multipliers)} AS class"
    )
    log.info("%s: %s", member, tuned)
    return workspace.write_submission(
        member, data.test.select("id").join(test_predictions, "id", "left"), single_file
    )


def submit_blend(
    predictions: DataFrame,
    members: Sequence[str],
    data: Dataset,
    workspace: Workspace,
    name: str = "blend",
    step: float = BLEND_STEP,
) -> DataFrame:
    """Find the best blend of stored members, store it as the member ``name`` and write its submission.

    To prevent partial submissions, only the report is written unless the members cover every test id.

    Returns:
        Per test id: the blend's ``p_<class>`` and ``class`` (null where a member has no valid probability vector), and
        the best blend's ``weights`` and ``tuned_ba``. Empty if there are no rows to tune on.
    """
    if len(set(members)) < len(members):
        raise ValueError("a member may be named only once in a blend")
    spark = data.spark
    n_classes = data.spec.n_classes
    labels = data.labels()
    aligned = align_members(predictions, members, n_classes, "oof").join(labels, "id")
    tuned_by_member, best_blend = run_concurrently(
        spark,
        lambda: tune_members(
            join_oof_labels(predictions, labels, n_classes), members, n_classes
        ),
        lambda: find_best_blend(aligned, vector_columns(len(members)), n_classes, step),
    )
    weights, tuned = best_blend or ([0.0] * len(members), Tuned.untouched(n_classes))
    blended = blend(predictions, dict(zip(members, weights)), n_classes)
    details = {
        "tuned_ba_alone": {
            member: result.tuned_ba for member, result in tuned_by_member.items()
        },
        "weights": dict(zip(members, weights)),
    }
    labelled = _submit_ensemble(blended, tuned, data, workspace, name, details)
    return labelled.selectExpr(
        "*",
        f"{literal(weights)} AS weights",
        f"double({literal(tuned.tuned_ba)}) AS tuned_ba",
    )


def submit_greedy_ensemble(
    predictions: DataFrame,
    members: Sequence[str],
    data: Dataset,
    workspace: Workspace,
    name: str = "greedy_ensemble",
    n_picks: int = N_PICKS,
) -> DataFrame:
    """Weight any number of stored members by :func:`select_greedily`; store and submit as :func:`submit_blend` does.

    Candidates are scored without tuning on the labelled ids that all members cover, with ties broken by name. The
    earliest ensemble with the best score is selected, and its multipliers are tuned on the same ids.

    Returns:
        Per test id: ``p_<class>`` and ``class`` (null where a selected member has no valid vector), all ``picks``, and
        the selected ensemble's ``n_picks``, ``raw_ba`` and ``tuned_ba``. Empty if there are no rows to evaluate on.
    """
    if not members or n_picks < 1:
        raise ValueError("an ensemble needs at least one member and one pick")
    names = sorted(set(members))
    n_classes = data.spec.n_classes
    aligned = checkpoint(
        align_members(predictions, names, n_classes, "oof").join(data.labels(), "id")
    )
    selection = select_greedily(aligned, vector_columns(len(names)), n_classes, n_picks)
    picks = [names[pick] for pick in selection.picks]
    selected = [names[pick] for pick in selection.kept] or names[:1]

    def ensemble_mean_expr(aligned_members: Sequence[str]) -> str:
        vectors = dict(zip(aligned_members, vector_columns(len(aligned_members))))
        return f"{vector_mean([vectors[member] for member in selected], n_classes)} AS proba"

    tuned = tune_single_member(
        aligned.selectExpr("label", ensemble_mean_expr(names)), n_classes
    )
    distinct_selected = sorted(set(selected))
    delete_checkpoint(aligned)
    ensemble = align_members(predictions, distinct_selected, n_classes).selectExpr(
        "split", "id", ensemble_mean_expr(distinct_selected)
    )
    details = {
        "picks": [
            {"member": member, "raw_ba": float(score)}
            for member, score in zip(picks, selection.scores)
        ],
        "weights": dict(zip(names, pick_shares(selection.kept, len(names)))),
    }
    return _submit_ensemble(ensemble, tuned, data, workspace, name, details).selectExpr(
        "*",
        f"{literal(','.join(picks))} AS picks",
        f"{len(selected)} AS n_picks",
        f"double({literal(tuned.raw_ba)}) AS raw_ba",
        f"double({literal(tuned.tuned_ba)}) AS tuned_ba",
    )


def _submit_ensemble(
    ensemble: DataFrame,
    tuned: Tuned,
    data: Dataset,
    workspace: Workspace,
    name: str,
    details: Mapping,
) -> DataFrame:
    """Predict the test classes; if every test id is covered, store both ensemble splits and write the submission."""
    classes = data.spec.classes
    test_predictions = checkpoint(
        data.test.select("id").join(ensemble.filter("split = 'test'"), "id", "left")
    )
    labelled = test_predictions.filter(literal(tuned.n_rows > 0)).selectExpr(
        "id",
        *class_columns("proba", classes),
        f"{predict_class_name('proba', classes, tuned.multipliers)} AS class",
    )
    n_test, n_covered = labelled.selectExpr("count(*)", "count(class)").first()
    is_complete = n_covered == n_test > 0
    if is_complete:
        run_concurrently(
            data.spark,
            lambda: workspace.members.write(
                ensemble.selectExpr("*", f"{literal(name)} AS member")
            ),
            lambda: workspace.write_submission(name, labelled),
        )
    else:
        log.warning(
            "%s covers %d of %d test ids, so it is neither stored nor submitted",
            name,
            n_covered,
            n_test,
        )
    write_status = {
        "test_ids_without_predictions": n_test - n_covered,
        "written": is_complete,
    }
    workspace.report(name, {**details, **asdict(tuned), **write_status})
    return labelled
