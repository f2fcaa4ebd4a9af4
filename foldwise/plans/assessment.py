"""Assess out-of-fold score reliability, headroom for improvement and ensemble diversity."""

import math
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldwise.dataset import SEED
from foldwise.functions.probability import predict_class_index
from foldwise.functions.sqltext import array, is_in, literal, unnest
from foldwise.operators.blending import (
    Tuned,
    find_best_blend,
    mean_disagreement,
    tune_members,
    tune_single_member,
)
from foldwise.operators.diagnostics import accuracy_ceiling
from foldwise.operators.members import (
    align_members,
    average_predictions,
    vector_columns,
)
from foldwise.operators.metrics import balanced_accuracy
from foldwise.operators.runs import growing_ensembles
from foldwise.operators.splits import label_counts
from foldwise.operators.tuning import tune_multipliers
from foldwise.runtime import (
    aggregate,
    checkpoint,
    collect_summary,
    run_concurrently,
    map_concurrently,
    delete_checkpoint,
    create_local_df,
)
from foldwise.sources.workspace import Workspace

# Weight grid step for comparing groups. It is coarser because groups have more members than a final blend.
SCREEN_STEP = 0.1

# A strong member has at least this fraction of the largest member row count and scores within this margin of the best.
STRONG_COVERAGE = 0.9
STRONG_MARGIN = 0.02

# With this many bootstrap resamples, the standard error of a win probability is at most 0.005.
N_RESAMPLES = 10_000

_NOISE_SCHEMA = "member STRING, n_rows BIGINT, tuned_ba DOUBLE, gain DOUBLE, ba_std DOUBLE, gain_std DOUBLE, win_chance DOUBLE"
_CEILING_SCHEMA = (
    "n_rows BIGINT, n_members INT, best_member STRING, best_member_ba DOUBLE, ensemble_ba DOUBLE, ceiling_ba DOUBLE, "
    "upper_bound_ba DOUBLE, headroom DOUBLE, standard_error DOUBLE, worthwhile BOOLEAN"
)


def rank_by_score[K](scores: Mapping[K, float | None]) -> dict[K, int]:
    """Return each key's 1-based rank by descending score, best first. Ties preserve input order."""
    ranked = sorted(
        scores, key=lambda name: math.inf if scores[name] is None else -scores[name]
    )
    return {name: rank for rank, name in enumerate(ranked, 1)}


def rank_candidates(
    tuned: Mapping[str, Tuned],
    key: str,
    workspace: Workspace,
    report_name: str,
    **size_columns: Mapping[str, int],
) -> DataFrame:
    """Write a ranking report and return one row per candidate: its name as ``key``, any ``size_columns``, ``n_rows``,
    ``raw_ba``, ``tuned_ba``, its ``gain`` over the first candidate and its rank as ``place``.
    """
    scores = {name: result.tuned_ba for name, result in tuned.items()}
    baseline = next(iter(scores.values()))
    ranking = [
        {
            key: name,
            **{column: values[name] for column, values in size_columns.items()},
            "n_rows": tuned[name].n_rows,
            "raw_ba": tuned[name].raw_ba,
            "tuned_ba": scores[name],
            "gain": (
                None if None in (baseline, scores[name]) else scores[name] - baseline
            ),
            "place": rank,
        }
        for name, rank in rank_by_score(scores).items()
    ]
    workspace.report(report_name, {"best": ranking[0], "ranking": ranking})
    leading_fields = ", ".join(
        [f"{key} STRING", *(f"{column} INT" for column in size_columns)]
    )
    schema = f"{leading_fields}, n_rows BIGINT, raw_ba DOUBLE, tuned_ba DOUBLE, gain DOUBLE, place INT"
    return create_local_df(workspace.spark, (row.values() for row in ranking), schema)


def public_score_gap(
    submissions_df: DataFrame, scored_df: DataFrame, n_classes: int
) -> DataFrame:
    """Compare public and local scores. Returns one row per member with a public score: ``n_submissions``, the latest
    ``submission_id`` and ``public_score``, the member's ``tuned_ba`` and the ``gap`` between the two scores.
    """
    public_df = submissions_df.filter("member IS NOT NULL AND public_score IS NOT NULL")
    latest_df = aggregate(
        public_df,
        ["member"],
        "count(*) AS n_submissions",
        "max(struct(submitted_at, submission_id, public_score)) AS latest",
    )
    # Filter on literal member names so the scan can prune all other members.
    members = sorted(
        row.member
        for row in collect_summary(
            public_df.select("member").distinct(), "submitted members"
        )
    )
    tuned_df = tune_multipliers(
        scored_df.filter(is_in("member", members)), "member", n_classes
    )
    return latest_df.join(tuned_df, "member", "left").selectExpr(
        "member",
        "n_submissions",
        "latest.submission_id",
        "latest.public_score",
        "tuned_ba",
        "latest.public_score - tuned_ba AS gap",
    )


def holdout_gap(
    scored_df: DataFrame, holdout_condition: str, n_classes: int
) -> DataFrame:
    """Tune each member's multipliers on the non-holdout rows and evaluate them on the holdout set.

    Returns ``tuned_ba``, ``holdout_rows``, ``holdout_ba`` and ``gap`` for each member with rows in both splits. A
    clearly negative gap means the multipliers are overfitting.
    """
    df = scored_df.selectExpr(
        "member", "label", "proba", f"{holdout_condition} AS held"
    )
    tuned_df = tune_multipliers(df.filter("NOT held"), "member", n_classes)
    local_tuned_df = create_local_df(
        df.sparkSession, collect_summary(tuned_df, "members"), tuned_df.schema
    )
    scaled_expr = array(f"proba[{k}] * multipliers[{k}]" for k in range(n_classes))
    predictions_df = (
        df.filter("held")
        .join(F.broadcast(local_tuned_df), "member")
        .selectExpr("member", "tuned_ba", "label", f"{scaled_expr} AS scaled")
        .selectExpr("*", f"{predict_class_index('scaled', n_classes)} AS predicted")
    )
    score_expr = f"double({balanced_accuracy(n_classes)}) AS holdout_ba"
    metrics_df = aggregate(
        predictions_df, ["member", "tuned_ba"], "count(*) AS holdout_rows", score_expr
    )
    return metrics_df.selectExpr("*", "holdout_ba - tuned_ba AS gap")


def ensemble_gain(log_df: DataFrame, labels_df: DataFrame, n_classes: int) -> DataFrame:
    """Measure the gain from averaging additional random restarts, using only the training log.

    For each ``config`` and ``n_models``, scores the mean of the first ``n_models`` replicas on the ``n_rows`` ids they
    all cover. Returns ``raw_ba``, ``tuned_ba`` and the ``gain`` over the first replica tuned on the same ids.
    """
    ensembles_df = growing_ensembles(log_df, labels_df, n_classes).selectExpr(
        "label",
        "n_models",
        "config",
        "stack(2, true, proba, false, single) AS (averaged, proba)",
    )
    keyed_df = ensembles_df.selectExpr(
        "*", "concat_ws(':', averaged, n_models, config) AS ensemble"
    )
    tuned_df = tune_multipliers(keyed_df, "ensemble", n_classes).selectExpr(
        "*", "split(ensemble, ':', 3) AS parts"
    )
    return aggregate(
        tuned_df.selectExpr(
            "*",
            "boolean(parts[0]) AS averaged",
            "int(parts[1]) AS n_models",
            "parts[2] AS config",
        ),
        ["config", "n_models"],
        *(
            f"max({name}) FILTER (WHERE averaged) AS {name}"
            for name in ("n_rows", "raw_ba", "tuned_ba")
        ),
        "sum(IF(averaged, tuned_ba, -tuned_ba)) AS gain",
    )


def score_noise(
    predictions_df: DataFrame,
    members: Sequence[str],
    labels_df: DataFrame,
    n_classes: int,
) -> DataFrame:
    """Estimate score variability with a paired bootstrap, stratified by class.

    Tuned predictions are held fixed, so a resample's scores depend only on its per-class counts of each correctness
    pattern (which members classify a row correctly). The patterns are counted in one pass. Standard deviations are
    computed exactly from the counts and win probabilities from seeded multinomial samples, avoiding row-level
    resampling.

    Returns:
        One row per ``member``, evaluated on the ``n_rows`` ids shared by all members: ``tuned_ba``, the ``gain`` over
        the first member, the standard deviations ``ba_std`` and ``gain_std``, and ``win_chance``, with ties split
        evenly. Empty if there are no shared ids.
    """
    spark = labels_df.sparkSession
    proba_columns = dict(zip(members, vector_columns(len(members))))
    aligned_df = checkpoint(
        align_members(predictions_df, members, n_classes, "oof").join(labels_df, "id")
    )
    unpivot_expr = unnest(
        {"member": literal(name), "proba": column}
        for name, column in proba_columns.items()
    )
    tuned = tune_members(
        aligned_df.selectExpr("label", unpivot_expr), members, n_classes
    )
    hits_expr = array(
        f"int({predict_class_index(proba_columns[name], n_classes, tuned[name].multipliers)} = label)"
        for name in members
    )
    counts_df = aggregate(
        aligned_df.selectExpr("label", f"{hits_expr} AS hits"),
        ["label", "hits"],
        "count(*)",
    )
    patterns = sorted(collect_summary(counts_df, "patterns of right and wrong members"))
    delete_checkpoint(aligned_df)

    rng = np.random.default_rng(SEED)
    variances = []
    recall_samples = []
    for _, class_patterns in groupby(patterns, key=lambda row: row.label):
        _, correct, counts = map(np.array, zip(*class_patterns))
        proportions = counts / counts.sum()
        outcomes = np.stack([correct, correct - correct[:, :1]])
        variances.append(
            proportions
            @ (outcomes - (proportions @ outcomes)[:, None]) ** 2
            / counts.sum()
        )
        recall_samples.append(
            rng.multinomial(counts.sum(), proportions, N_RESAMPLES)
            @ correct
            / counts.sum()
        )
    if not recall_samples:
        return create_local_df(spark, [], _NOISE_SCHEMA)
    scores = np.mean(recall_samples, axis=0)
    wins = scores >= scores.max(axis=1, keepdims=True) - 1e-15
    stats = np.vstack(
        [
            np.sqrt(sum(variances)) / len(recall_samples),
            (wins / wins.sum(axis=1, keepdims=True)).mean(axis=0),
        ]
    )
    rows = (
        (
            name,
            result.n_rows,
            result.tuned_ba,
            result.tuned_ba - tuned[members[0]].tuned_ba,
            *member_stats,
        )
        for (name, result), member_stats in zip(tuned.items(), stats.T.tolist())
    )
    return create_local_df(spark, rows, _NOISE_SCHEMA)


def compare_group_diversity(
    predictions_df: DataFrame,
    labels_df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    n_classes: int,
) -> list[Row]:
    """Measure member disagreement and the best blend score for each group.

    Each group blends its first N members, where N is the smallest group size, so larger groups have no advantage.
    Returns one row per group whose members share labelled ids: ``group_name``, ``n_rows``, ``mean_disagreement``,
    ``blend_ba`` and ``weights``.
    """
    spark = labels_df.sparkSession
    n_blended = min(map(len, groups.values()))

    def evaluate_group(name: str) -> Row | None:
        proba_columns = vector_columns(len(groups[name]))
        aligned_df = checkpoint(
            align_members(predictions_df, groups[name], n_classes, "oof").join(
                labels_df, "id"
            )
        )
        best_blend, disagreement = run_concurrently(
            spark,
            lambda: find_best_blend(
                aligned_df, proba_columns[:n_blended], n_classes, SCREEN_STEP
            ),
            lambda: mean_disagreement(aligned_df, proba_columns, n_classes),
        )
        if best_blend is None:
            return None
        weights, tuned = best_blend
        return Row(
            group_name=name,
            n_rows=tuned.n_rows,
            mean_disagreement=disagreement,
            blend_ba=tuned.tuned_ba,
            weights=[abs(round(weight, 1)) for weight in weights],
        )

    return [row for row in map_concurrently(spark, evaluate_group, groups) if row]


def estimate_ceiling(scored_df: DataFrame, n_classes: int) -> DataFrame:
    """Estimate from stored predictions whether more modelling is worthwhile. Returns one row, or none without members.

    The mean prediction of the strong members approximates the true class probabilities. ``ceiling_ba`` is the midpoint
    of the best achieved score and the in-sample score of the best decision rule on that mean, and ``upper_bound_ba`` is
    a conservative upper bound (see :func:`accuracy_ceiling`). ``headroom`` is the ceiling minus the best member's
    score, and ``worthwhile`` is true if it exceeds two standard errors of that score. The estimate cannot account for
    signal that no member has captured.
    """
    spark = scored_df.sparkSession
    members = collect_summary(
        tune_multipliers(scored_df, "member", n_classes), "members"
    )
    if not members:
        return create_local_df(spark, [], _CEILING_SCHEMA)
    max_rows = max(row.n_rows for row in members)
    eligible = [row for row in members if row.n_rows >= STRONG_COVERAGE * max_rows]
    best = min(eligible, key=lambda row: (-row.tuned_ba, row.member))
    strong_members = [
        row.member for row in eligible if row.tuned_ba >= best.tuned_ba - STRONG_MARGIN
    ]
    mean_df = checkpoint(
        average_predictions(
            scored_df.filter(is_in("member", strong_members)),
            ["id", "label"],
            n_classes,
        )
    )
    counts = label_counts(mean_df, n_classes)
    ensemble, bounds = run_concurrently(
        spark,
        lambda: tune_single_member(mean_df, n_classes),
        lambda: accuracy_ceiling(mean_df, counts).first(),
    )
    achieved_ba = max(best.tuned_ba, ensemble.tuned_ba, bounds.held_out)
    ceiling = (achieved_ba + max(achieved_ba, bounds.in_sample)) / 2
    nonzero_counts = [count for count in counts if count]
    std_error = math.sqrt(
        best.tuned_ba * (1 - best.tuned_ba) * sum(1 / count for count in nonzero_counts)
    ) / len(nonzero_counts)
    headroom = ceiling - best.tuned_ba
    scores = (
        best.tuned_ba,
        ensemble.tuned_ba,
        ceiling,
        max(ceiling, bounds.pair_bound),
    )
    row = (
        sum(counts),
        len(strong_members),
        best.member,
        *scores,
        headroom,
        std_error,
        headroom > 2 * std_error,
    )
    return create_local_df(spark, [row], _CEILING_SCHEMA)
