"""Shared SQL fragments for the DuckDB reference queries that tests compare the Spark jobs against.

The queries favour simplicity, using full-table sorts and cross joins, and share no code with the Spark operators.
Each CTE fragment is a comma-separated list of common table expressions.
"""

from collections.abc import Iterable, Sequence

from foldwise.sky import CLASSES, MEASUREMENTS

CLASS_LIST = "['GALAXY', 'QSO', 'STAR']"
CLASS_ROWS = f"(SELECT unnest({CLASS_LIST}) AS class)"
FEATURE_ROWS = f"(SELECT unnest({list(MEASUREMENTS)}) AS feature)"
MEASUREMENT_COLUMNS_SQL = ", ".join(MEASUREMENTS)
FOUR_COLORS = "u - g AS u_g, g - r AS g_r, r - i AS r_i, i - z AS i_z"

IS_VALID_PROBA = "coalesce(len(proba) = 3 AND isfinite(proba[1]) AND isfinite(proba[2]) AND isfinite(proba[3]), false)"


def format_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def spread(vector: str = "proba", prefix: str = "p") -> str:
    """Build a select list that expands a vector into one column per class."""
    return ", ".join(
        f"{vector}[{k}] AS {prefix}_{name.lower()}" for k, name in enumerate(CLASSES, 1)
    )


def argmax_class_sql(
    a: str = "proba[1]", b: str = "proba[2]", c: str = "proba[3]"
) -> str:
    """Build an expression for the class with the highest of three scores, breaking ties by class order."""
    return (
        f"CASE WHEN {a} >= {b} AND {a} >= {c} THEN 'GALAXY' WHEN {b} >= {c} THEN 'QSO' "
        f"WHEN {c} IS NOT NULL THEN 'STAR' END"
    )


def unpivot_sql(
    table: str,
    id_cols: str,
    columns: Sequence[str] = MEASUREMENTS,
    value_name: str = "value",
) -> str:
    """Build a subquery that unpivots ``columns`` to long format, with one row per input row and column."""
    return f"({format_each(f"SELECT {id_cols}, '{{0}}' AS feature, {{0}} AS {value_name} FROM {table}", columns, ' UNION ALL ')})"


def rounded_ratio_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build an expression for a ratio of counts with half-up rounding."""
    return f"((2 * {10**decimals} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)) / {10**decimals}"


OBJECTS_CTE = """
objects AS (SELECT 'train' AS split, * FROM sky_train UNION ALL BY NAME SELECT 'test' AS split, * FROM sky_test),
addressed AS (SELECT * REPLACE (if(split = 'train', 'oof', 'test') AS split) FROM objects)"""

FOLDS_CTE = """
folds AS (
    SELECT id, class, ((row_number() OVER (PARTITION BY class ORDER BY md5('42:' || id), id) - 1) % 5)::INT AS fold
    FROM sky_train
)"""

PREDICTIONS_CTES = f"""
usable AS (SELECT *, {argmax_class_sql()} AS predicted FROM member_predictions WHERE {IS_VALID_PROBA}),
scored AS (SELECT usable.*, class, redshift FROM usable JOIN sky_train USING (id) WHERE split = 'oof')"""


def balanced_accuracy_cte(cte_name: str, source: str, group_cols: str) -> str:
    """Build a CTE that computes ``n_rows`` and ``balanced_accuracy`` per group.

    ``source`` must have ``class`` and ``predicted`` columns.
    """
    return f"""
{cte_name} AS (
    SELECT {group_cols}, sum(n)::BIGINT AS n_rows, round(avg(recall), 13) AS balanced_accuracy
    FROM (SELECT {group_cols}, class, count(*) AS n, avg((class = predicted)::INT) AS recall FROM {source} GROUP BY ALL)
    GROUP BY ALL
)"""


def tuning(source: str, group_col: str = "member") -> str:
    """Build CTEs that tune class multipliers for balanced accuracy using coordinate-wise grid search.

    The final CTE, ``tuned``, has ``n_rows``, ``raw_ba``, ``tuned_ba`` and multipliers ``m1`` to ``m3`` per group.
    Each row is weighted by the product of the other classes' row counts, so scores are exact integers.
    """
    count_product = " * ".join(
        f"greatest(count_if(class = '{name}') OVER whole, 1)::HUGEINT"
        for name in CLASSES
    )
    ctes = [f"""
worth AS MATERIALIZED (
    SELECT {group_col} AS key, class, proba[1] AS p1, proba[2] AS p2, proba[3] AS p3,
        ({count_product} // count(*) OVER (PARTITION BY {group_col}, class))::BIGINT AS worth
    FROM {source} WINDOW whole AS (PARTITION BY {group_col})
),
step0 AS MATERIALIZED (
    SELECT key, count(*) AS n_rows, sum(worth) AS perfect, 1e0 AS m1, 1e0 AS m2, 1e0 AS m3,
        sum(if(class = {argmax_class_sql("p1", "p2", "p3")}, worth, 0)) AS score
    FROM worth GROUP BY key
)"""]
    for step in range(1, 10):
        class_index = (step - 1) % 3 + 1
        scores = (
            f"p{k} * {'value' if k == class_index else f'm{k}'}" for k in (1, 2, 3)
        )
        ctes.append(f"""
step{step} AS MATERIALIZED (
    SELECT last.* REPLACE (if(trial > score, value, m{class_index}) AS m{class_index}, greatest(trial, score) AS score)
    FROM step{step - 1} AS last JOIN (
        SELECT key, value, sum(if(class = {argmax_class_sql(*scores)}, worth, 0)) AS trial
        FROM worth JOIN step{step - 1} USING (key), (SELECT 0.2e0 + range * (2.8e0 / 28) AS value FROM range(29))
        GROUP BY key, value
        QUALIFY row_number() OVER (PARTITION BY key ORDER BY trial DESC, value) = 1
    ) USING (key)
)""")
    ctes.append(f"""
tuned AS (
    SELECT key AS {group_col}, n_rows, raw / perfect AS raw_ba, score / perfect AS tuned_ba,
        {format_each("m{0} / ((step9.m1 + step9.m2 + step9.m3) / 3) AS m{0}", (1, 2, 3))}
    FROM step9 JOIN (SELECT key, score AS raw FROM step0) USING (key)
)""")
    return ",".join(ctes)


TUNED_CLASS = argmax_class_sql(*(f"proba[{k}] * coalesce(m{k}, 1)" for k in (1, 2, 3)))


def bin_edges_cte(cte_name: str, source: str, n_bins: int) -> str:
    """Build a CTE listing the ``inner_edges`` of equal-frequency bins per ``feature`` of a long-format ``source``."""
    return f"""
{cte_name} AS (
    SELECT feature, list(edge ORDER BY j)[2:-2] AS inner_edges
    FROM (
        SELECT feature, j, if(rest = 0, low, low + (high - low) * (rest / {n_bins})) AS edge
        FROM (
            SELECT feature, j, (len(sorted) - 1) * j % {n_bins} AS rest,
                sorted[(len(sorted) - 1) * j // {n_bins} + 1] AS low,
                sorted[(len(sorted) - 1) * j // {n_bins} + 2] AS high
            FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM {source} WHERE value NOTNULL GROUP BY ALL),
                range({n_bins + 1}) AS edges(j)
        )
        QUALIFY j = 0 OR edge - lag(edge) OVER (PARTITION BY feature ORDER BY j) > 1e-8
    )
    GROUP BY feature
)"""


def align_members_sql(members: Sequence[str]) -> str:
    """Build a subquery that inner-joins valid predictions on ``split`` and ``id``, one vector column per member."""
    first, *others = (
        f"(SELECT split, id, proba AS {name} FROM usable WHERE member = '{name}')"
        for name in members
    )
    return f"(SELECT * FROM {first} {format_each('JOIN {0} USING (split, id)', others, ' ')})"
