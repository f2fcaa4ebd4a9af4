"""The results of :mod:`foldwise.queries.ensembles` in DuckDB SQL."""

from itertools import combinations

from foldwise.queries.evaluation_sql import EPOCH_SCORES_CTES
from foldwise.queries.roster import (
    BLEND_PAIR,
    BLEND_TRIPLE,
    DIVERSITY_GROUPS,
    INSPECTED_MEMBERS,
    STACK_BASES,
)
from foldwise.queries.shared_sql import (
    CLASS_LIST,
    CLASS_ROWS,
    MEASUREMENT_COLUMNS_SQL,
    OBJECTS_CTE,
    PREDICTIONS_CTES,
    TUNED_CLASS,
    align_members_sql,
    balanced_accuracy_cte,
    format_each,
    argmax_class_sql,
    spread,
    tuning,
)
from foldwise.sky import CLASSES


def _blend_sql(weights: dict[str, str]) -> str:
    terms = (
        " + ".join(f"{weight} * {member}[{k}]" for member, weight in weights.items())
        for k in (1, 2, 3)
    )
    return f"[{', '.join(terms)}] AS proba"


def _logits_sql(member: str) -> str:
    clipped = (
        f"list_transform({member}, lambda p: least(greatest(p, 1e-15), 1 - 1e-15))"
    )
    return spread(
        f"list_transform({clipped}, lambda p: least(greatest(ln(p / (1 - p)), -30), 30))",
        member,
    )


ALIGN_MEMBERS = f"""
WITH {PREDICTIONS_CTES}
SELECT id, class, list_position({CLASS_LIST}, class) - 1 AS label, {", ".join(spread(m, m) for m in INSPECTED_MEMBERS)}
FROM {align_members_sql(INSPECTED_MEMBERS)} JOIN sky_train USING (id) WHERE split = 'oof'"""

STACK_FEATURES = f"""
WITH {OBJECTS_CTE}, {PREDICTIONS_CTES}
SELECT split, id, {", ".join(map(_logits_sql, STACK_BASES))}, {MEASUREMENT_COLUMNS_SQL}
FROM {align_members_sql(STACK_BASES)} JOIN addressed USING (split, id)"""

BLEND_FIXED_WEIGHTS = f"""
WITH {PREDICTIONS_CTES}
SELECT split, id, {spread()}, {argmax_class_sql()} AS class
FROM (SELECT split, id, {_blend_sql({"mlp_ens": "0.65e0", "tree_a": "0.35e0"})} FROM {align_members_sql(BLEND_PAIR)})"""

SEARCH_BLEND_WEIGHTS = f"""
WITH {PREDICTIONS_CTES},
blends AS (
    SELECT a * 100 + b AS candidate, class,
        {_blend_sql({"mlp_ens": "(a / 20)", "tree_a": "(b / 20)", "net_c": "(1 - (a / 20 + b / 20))"})}
    FROM {align_members_sql(BLEND_TRIPLE)} JOIN sky_train USING (id), range(21) AS first(a), range(21) AS second(b)
    WHERE split = 'oof' AND a + b <= 20
),
{tuning("blends", "candidate")}
SELECT (candidate // 100)::INT AS step_a, (candidate % 100)::INT AS step_b, raw_ba, tuned_ba, m1 AS m_galaxy,
    m2 AS m_qso, m3 AS m_star, row_number() OVER (ORDER BY tuned_ba DESC, candidate) = 1 AS is_best
FROM tuned"""

BLEND_SUBMISSION = f"""
WITH {PREDICTIONS_CTES},
blends AS (
    SELECT split, id, weight, {_blend_sql({"mlp_ens": "weight", "tree_a": "(1 - weight)"})}
    FROM {align_members_sql(BLEND_PAIR)}, (SELECT range / 20 AS weight FROM range(21))
),
{tuning("(SELECT * FROM blends JOIN sky_train USING (id) WHERE split = 'oof')", "weight")}
SELECT id, {spread()}, {TUNED_CLASS} AS class, weight, tuned_ba
FROM (SELECT * FROM sky_test, (SELECT * FROM tuned ORDER BY tuned_ba DESC, weight LIMIT 1))
LEFT JOIN (SELECT * FROM blends WHERE split = 'test') USING (id, weight)"""


def _mean_proba_sql(picks: str) -> str:
    sums = (
        f"list_reduce([vectors[name][{k}] FOR name IN {picks}], lambda a, b: a + b)"
        for k in (1, 2, 3)
    )
    return f"[{', '.join(f'{total} / len({picks})' for total in sums)}] AS proba"


def _greedy_step_ctes(step: int) -> str:
    candidates_sql = f"""(
    SELECT *, {argmax_class_sql()} AS predicted FROM (
        SELECT picks, class, {_mean_proba_sql("picks")}
        FROM judged,
            (SELECT list_append(picks, base) AS picks FROM pick{step - 1}, unnest({list(STACK_BASES)}) AS _(base))
    )
)"""
    best_sql = (
        f"SELECT * FROM tried{step} ORDER BY balanced_accuracy DESC, picks LIMIT 1"
    )
    return f"{balanced_accuracy_cte(f'tried{step}', candidates_sql, 'picks')}, pick{step} AS MATERIALIZED ({best_sql})"


GREEDY_ENSEMBLE_SUBMISSION = f"""
WITH {PREDICTIONS_CTES},
gathered AS (
    SELECT split, id, map(list(member), list(proba)) AS vectors FROM usable WHERE member IN {STACK_BASES} GROUP BY ALL
),
judged AS MATERIALIZED (
    SELECT class, vectors FROM gathered JOIN sky_train USING (id) WHERE split = 'oof' AND cardinality(vectors) = 8
),
pick0 AS (SELECT []::VARCHAR[] AS picks), {", ".join(map(_greedy_step_ctes, range(1, 26)))},
best AS MATERIALIZED (
    SELECT picks AS kept FROM ({format_each("FROM pick{0}", range(1, 26), " UNION ALL ")})
    ORDER BY balanced_accuracy DESC, len(picks) LIMIT 1
),
{tuning(f"(SELECT 'kept' AS member, class, {_mean_proba_sql('kept')} FROM judged, best)")}
SELECT id, {spread()}, {TUNED_CLASS} AS class, array_to_string(picks, ',') AS picks, len(kept)::INT AS n_picks, raw_ba,
    tuned_ba
FROM (SELECT * FROM sky_test, best, (SELECT picks FROM pick25), tuned)
LEFT JOIN (SELECT id, {_mean_proba_sql("kept")} FROM gathered, best WHERE split = 'test') USING (id)"""

AVERAGE_RUN_PREDICTIONS = f"""
WITH {EPOCH_SCORES_CTES}
SELECT config, split, id, count(*) AS n_models, avg(proba[1]) AS p_galaxy, avg(proba[2]) AS p_qso,
    avg(proba[3]) AS p_star
FROM (
    SELECT config, split, id, proba FROM validated JOIN best_epochs USING (run_id, epoch)
    UNION ALL SELECT config, split, id, proba FROM logged JOIN sky_test USING (id) WHERE split = 'test'
)
GROUP BY ALL"""

SEED_ENSEMBLE_GAIN = f"""
WITH {EPOCH_SCORES_CTES},
replicas AS (
    SELECT config, replica, id, class, [{format_each("avg(proba[{0}])", (1, 2, 3))}] AS proba,
        dense_rank() OVER (PARTITION BY config ORDER BY replica)::INT AS n_models
    FROM validated JOIN best_epochs USING (run_id, epoch)
    GROUP BY config, replica, id, class
),
grown AS (
    SELECT config, class, n_models, list(proba) OVER (PARTITION BY config, id ORDER BY replica) AS vectors
    FROM replicas QUALIFY len(vectors) = n_models
),
means AS (
    SELECT {{'config': config, 'n_models': n_models, 'averaged': averaged}} AS ensemble, class, if(
        averaged,
        [{format_each("list_reduce([p[{0}] FOR p IN vectors], lambda a, b: a + b) / n_models", (1, 2, 3))}],
        vectors[1]
    ) AS proba
    FROM grown, (VALUES (true), (false)) AS kinds(averaged)
),
{tuning("means", "ensemble")}
SELECT ensemble.config, ensemble.n_models, n_rows, raw_ba, tuned_ba,
    tuned_ba - first(tuned_ba) OVER (PARTITION BY ensemble.config, ensemble.n_models ORDER BY ensemble.averaged) AS gain
FROM tuned QUALIFY ensemble.averaged"""

BALANCE_PROBABILITIES = f"""
WITH {PREDICTIONS_CTES}
SELECT member, split, id, {spread("list_transform(lifted, lambda p: p / nullif(list_sum(lifted), 0))")}
FROM (
    SELECT *, [{format_each("coalesce(proba[{0}] / nullif(priors[{0}], 0), 0)", (1, 2, 3))}] AS lifted
    FROM usable, (SELECT [{format_each("avg((class = '{0}')::INT)", CLASSES)}] AS priors FROM sky_train)
)"""


def _group_diversity_sql(name: str, members: tuple[str, ...]) -> str:
    class_exprs = [
        argmax_class_sql(f"{member}[1]", f"{member}[2]", f"{member}[3]")
        for member in members
    ]
    disagreement_exprs = [f"({a} != {b})::INT" for a, b in combinations(class_exprs, 2)]
    weights = ("(a / 10)", "(b / 10)", "(c / 10)", "(1 - (a / 10 + b / 10 + c / 10))")
    return f"""(
WITH {PREDICTIONS_CTES},
shared AS (SELECT * FROM {align_members_sql(members)} JOIN sky_train USING (id) WHERE split = 'oof'),
blends AS (
    SELECT a * 10000 + b * 100 + c AS candidate, class, {_blend_sql(dict(zip(members, weights)))}
    FROM shared, range(11) AS first(a), range(11) AS second(b), range(11) AS third(c) WHERE a + b + c <= 10
),
{tuning("blends", "candidate")}
SELECT '{name}' AS group_name, n_rows,
    (SELECT avg({" + ".join(disagreement_exprs)}) / {len(disagreement_exprs)} FROM shared) AS mean_disagreement, tuned_ba AS blend_ba,
    candidate // 10000 / 10 AS w1, candidate // 100 % 100 / 10 AS w2, candidate % 100 / 10 AS w3,
    abs(round(1 - w1 - w2 - w3, 1)) AS w4
FROM tuned ORDER BY tuned_ba DESC, candidate LIMIT 1
)"""


DIVERSITY_FROM_STORE = " UNION ALL ".join(
    _group_diversity_sql(*group) for group in DIVERSITY_GROUPS.items()
)

COMPARE_SUBMISSIONS = f"""
WITH {PREDICTIONS_CTES}, {tuning(f"(SELECT * FROM scored WHERE member IN {BLEND_PAIR})")},
labelled AS (
    SELECT member, id, {TUNED_CLASS} AS class
    FROM usable JOIN sky_test USING (id) LEFT JOIN tuned USING (member) WHERE split = 'test'
)
SELECT class_a, class_b, count(id) AS n_rows, count(id) / nullif(sum(count(id)) OVER (), 0) AS share
FROM (SELECT * FROM {CLASS_ROWS} AS first(class_a), {CLASS_ROWS} AS second(class_b)) LEFT JOIN (
    SELECT id, a.class AS class_a, b.class AS class_b
    FROM labelled AS a JOIN labelled AS b USING (id) WHERE a.member = 'mlp_ens' AND b.member = 'tree_a'
) USING (class_a, class_b)
GROUP BY class_a, class_b"""
