"""The results of :mod:`foldwise.queries.evaluation` in DuckDB SQL."""

from foldwise.queries.roster import STACK_BASES
from foldwise.queries.shared_sql import (
    CLASS_LIST,
    CLASS_ROWS,
    FOLDS_CTE,
    FOUR_COLORS,
    IS_VALID_PROBA,
    OBJECTS_CTE,
    PREDICTIONS_CTES,
    TUNED_CLASS,
    balanced_accuracy_cte,
    argmax_class_sql,
    unpivot_sql,
    spread,
    tuning,
)
from foldwise.sky import MEASUREMENTS

_TRUE_CLASS_PROBA = f"proba[list_position({CLASS_LIST}, class)]"


def _metrics_ctes(relation: str, group_keys: str) -> str:
    return f"""{balanced_accuracy_cte("recalls", relation, group_keys)},
scores AS (
    SELECT * FROM recalls
    JOIN (SELECT {group_keys}, avg((class = predicted)::INT) AS accuracy FROM {relation} GROUP BY ALL) USING ({group_keys})
    JOIN (
        SELECT {group_keys}, avg(f1) AS macro_f1
        FROM (
            SELECT {group_keys}, involved, avg((class = predicted)::INT) AS f1
            FROM (SELECT *, unnest([class, predicted]) AS involved FROM {relation}) GROUP BY ALL
        )
        GROUP BY ALL
    ) USING ({group_keys})
)"""


MEMBER_METRICS = f"""
WITH {PREDICTIONS_CTES}, {_metrics_ctes("scored", "member")}
SELECT * FROM scores JOIN (
    SELECT member, avg(-ln(least(greatest({_TRUE_CLASS_PROBA}, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss FROM scored GROUP BY ALL
) USING (member)"""

CONFUSION_MATRIX = f"""
WITH {PREDICTIONS_CTES}
SELECT member, class AS true_class, predicted AS predicted_class, count(id) AS n_rows,
    count(id) / greatest(sum(count(id)) OVER (PARTITION BY member, class), 1) AS share
FROM (SELECT * FROM (SELECT DISTINCT member FROM scored), {CLASS_ROWS}, {CLASS_ROWS} AS picks(predicted))
LEFT JOIN scored USING (member, class, predicted)
GROUP BY member, class, predicted"""

_SCORED_FOLDS_CTES = f"{PREDICTIONS_CTES}, {FOLDS_CTE}, folded AS (SELECT scored.*, fold FROM scored JOIN folds USING (id))"

FOLD_METRICS = f"""
WITH {_SCORED_FOLDS_CTES}, {_metrics_ctes("folded", "member, fold")}, {balanced_accuracy_cte("pooled", "scored", "member")}
SELECT scores.*, pooled.balanced_accuracy AS pooled_ba,
    stddev_pop(scores.balanced_accuracy) OVER (PARTITION BY member) AS ba_std
FROM scores JOIN pooled USING (member)"""

SMOOTHED_LOSS = f"""
WITH {PREDICTIONS_CTES}
SELECT member, count(*) AS n_rows,
    -sum(weight * (0.04e0 / 3 * list_sum(proba) + 0.96e0 * {_TRUE_CLASS_PROBA})) / sum(weight) AS loss
FROM (SELECT member, class, list_transform(proba, lambda p: ln(least(greatest(p, 1e-15), 1))) AS proba FROM scored)
JOIN (SELECT class, sum(count(*)) OVER () / (3 * count(*)) AS weight FROM sky_train GROUP BY class) USING (class)
GROUP BY member"""

CUSTOM_METRIC_SELECTION = f"""
WITH {PREDICTIONS_CTES}, {balanced_accuracy_cte("scores", "scored", "member")}
SELECT member, 1 - balanced_accuracy AS loss, balanced_accuracy,
    row_number() OVER (ORDER BY loss, member) = 1 AS selected
FROM scores WHERE n_rows = (SELECT max(n_rows) FROM scores)"""

TUNE_CLASS_MULTIPLIERS = f"""
WITH {PREDICTIONS_CTES}, {tuning("scored")}
SELECT member, n_rows, raw_ba, tuned_ba, m1 AS m_galaxy, m2 AS m_qso, m3 AS m_star FROM tuned"""

MEMBER_LEADERBOARD = f"""
WITH {PREDICTIONS_CTES}, {tuning("scored")}
SELECT member, n_rows / (SELECT count(*) FROM sky_train) AS coverage, raw_ba, tuned_ba,
    tuned_ba - (SELECT tuned_ba FROM tuned WHERE member = 'mlp_ens') AS gain,
    (row_number() OVER (ORDER BY tuned_ba DESC, member))::INT AS place
FROM tuned"""

PUBLIC_SCORE_GAP = f"""
WITH {PREDICTIONS_CTES}, {tuning("scored")}
SELECT member, count(*) OVER (PARTITION BY member) AS n_submissions, submission_id, public_score, tuned_ba,
    public_score - tuned_ba AS gap
FROM submission_scores LEFT JOIN tuned USING (member)
WHERE member NOTNULL AND public_score NOTNULL
QUALIFY row_number() OVER (PARTITION BY member ORDER BY submitted_at DESC, submission_id DESC) = 1"""

HOLDOUT_GAP = f"""
WITH {_SCORED_FOLDS_CTES}, {tuning("(SELECT * FROM folded WHERE fold > 0)")},
held AS (
    SELECT member, tuned_ba, class, {TUNED_CLASS} AS predicted FROM folded JOIN tuned USING (member) WHERE fold = 0
),
{balanced_accuracy_cte("scores", "held", "member, tuned_ba")}
SELECT member, tuned_ba, n_rows AS holdout_rows, balanced_accuracy AS holdout_ba, holdout_ba - tuned_ba AS gap
FROM scores"""

MEMBER_DISAGREEMENT = f"""
WITH {PREDICTIONS_CTES}
SELECT split, a.member AS member_a, b.member AS member_b, count(*) AS n_rows,
    count(*) FILTER (a.predicted != b.predicted) AS n_differ, n_differ / n_rows AS disagreement
FROM usable AS a JOIN usable AS b USING (split, id) WHERE a.member < b.member
GROUP BY split, a.member, b.member"""

PREDICTED_CLASS_SHARES = f"""
WITH {PREDICTIONS_CTES}
SELECT member, split, predicted AS class, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY member, split) AS share
FROM usable GROUP BY member, split, predicted"""

VALIDATE_MEMBERS = f"""
WITH {OBJECTS_CTE}, {PREDICTIONS_CTES}, {balanced_accuracy_cte("scores", "scored", "member")}
SELECT counts.*, balanced_accuracy AS raw_ba,
    coalesce(missing_oof + missing_test + unknown_ids + bad_vectors = 0 AND raw_ba > 0.9e0, false) AS accepted
FROM (
    SELECT member, (SELECT count(*) FROM sky_train) - count(known) FILTER (split = 'oof') AS missing_oof,
        (SELECT count(*) FROM sky_test) - count(known) FILTER (split = 'test') AS missing_test,
        count(*) - count(known) AS unknown_ids, count(*) FILTER (NOT {IS_VALID_PROBA}) AS bad_vectors
    FROM member_predictions LEFT JOIN (SELECT split, id, true AS known FROM addressed) USING (split, id)
    GROUP BY member
) AS counts LEFT JOIN scores USING (member)"""

DUPLICATE_MEMBERS = """
SELECT member, split, n_rows, min(member) OVER alike AS same_as, (count(*) OVER alike)::INT AS n_same
FROM (
    SELECT member, split, count(*) AS n_rows, list((id, proba) ORDER BY id)::VARCHAR AS content
    FROM member_predictions GROUP BY ALL
)
WINDOW alike AS (PARTITION BY split, content)"""

EPOCH_SCORES_CTES = f"""
logged AS (SELECT DISTINCT *, {argmax_class_sql()} AS predicted FROM epoch_predictions WHERE {IS_VALID_PROBA}),
validated AS (SELECT logged.*, class FROM logged JOIN sky_train USING (id) WHERE split = 'oof'),
{balanced_accuracy_cte("epoch_scores", "validated", "run_id, epoch")},
best_epochs AS (
    SELECT * FROM epoch_scores
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY balanced_accuracy DESC, epoch) = 1
)"""

BEST_CHECKPOINT = f"""
WITH {EPOCH_SCORES_CTES}
SELECT run_id, id, epoch, balanced_accuracy, {spread()} FROM validated JOIN best_epochs USING (run_id, epoch)"""

_ANY_CORRECT_CTES = f"""{PREDICTIONS_CTES},
verdicts AS (
    SELECT id, class, redshift, bool_or(class = predicted) AS any_right
    FROM scored WHERE member IN {STACK_BASES} GROUP BY ALL HAVING count(*) = {len(STACK_BASES)}
)"""

CONSENSUS_ERRORS = f"""
WITH {_ANY_CORRECT_CTES}
SELECT NOT any_right AS all_wrong, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
    median(redshift) AS median_redshift
FROM verdicts GROUP BY any_right"""

ORACLE_BOUND = f"""
WITH {_ANY_CORRECT_CTES}
SELECT *, avg(oracle_recall) OVER () AS oracle_ba
FROM (
    SELECT class, count(*) AS n_rows, count(*) FILTER (any_right) AS n_any_right, n_any_right / n_rows AS oracle_recall
    FROM verdicts GROUP BY class
)"""

ZONE_AUC = f"""
WITH {PREDICTIONS_CTES},
zoned AS (
    SELECT member, class = predicted AS is_right, list_max(proba) AS confidence,
        CASE WHEN redshift IS NULL THEN 'unknown' WHEN redshift < 0.05e0 THEN 'near' WHEN redshift < 0.3e0 THEN 'low'
            WHEN redshift < 1 THEN 'mid' ELSE 'high' END AS redshift_zone
    FROM scored
)
SELECT member, redshift_zone, count(*) FILTER (is_right) AS n_right, count(*) FILTER (NOT is_right) AS n_wrong, auc
FROM zoned LEFT JOIN (
    SELECT member, redshift_zone, avg((sign(a.confidence - b.confidence) + 1) / 2) AS auc
    FROM zoned AS a JOIN zoned AS b USING (member, redshift_zone) WHERE a.is_right AND NOT b.is_right GROUP BY ALL
) USING (member, redshift_zone)
GROUP BY ALL"""

BATCH_SCORE = f"""
WITH colored AS (SELECT *, 1e0 AS bias, {FOUR_COLORS} FROM sky_test),
terms AS {unpivot_sql("colored", "id", ["bias", *MEASUREMENTS, "u_g", "g_r", "r_i", "i_z"])},
heads AS (
    SELECT id, head, [sum(x * w_galaxy), sum(x * w_qso), sum(x * w_star)] AS scores
    FROM (
        SELECT pairs.*, coalesce((value - center) * factor, 0) AS x
        FROM (SELECT id, model_weights.*, term AS feature FROM sky_test, model_weights) AS pairs
        LEFT JOIN terms USING (id, feature)
    )
    GROUP BY id, head
)
SELECT id, {spread()}, {argmax_class_sql()} AS class
FROM (
    SELECT id, [avg(odds[1] / list_sum(odds)), avg(odds[2] / list_sum(odds)), avg(odds[3] / list_sum(odds))] AS proba
    FROM (SELECT id, list_transform(scores, lambda score: exp(score - list_max(scores))) AS odds FROM heads) GROUP BY id
)"""

MEMBER_ERROR_CORRELATION = f"""
WITH {PREDICTIONS_CTES},
errors AS (
    SELECT member, name AS class, id, proba[list_position({CLASS_LIST}, name)] - (scored.class = name)::INT AS error
    FROM scored, unnest({CLASS_LIST}) AS classes(name)
),
series AS (SELECT DISTINCT member, class FROM errors)
SELECT * REPLACE (coalesce(n_rows, 0) AS n_rows)
FROM (SELECT * FROM series AS a(member_a, class_a), series AS b(member_b, class_b)) NATURAL LEFT JOIN (
    SELECT a.member AS member_a, a.class AS class_a, b.member AS member_b, b.class AS class_b, count(*) AS n_rows,
        if(min(a.error) < max(a.error) AND min(b.error) < max(b.error), corr(a.error, b.error), NULL) AS correlation
    FROM errors AS a JOIN errors AS b USING (id) GROUP BY ALL
)"""
