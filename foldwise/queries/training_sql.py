"""The results of :mod:`foldwise.queries.training` that DuckDB SQL can state."""

from foldwise.queries.shared_sql import (
    FOLDS_CTE,
    TUNED_CLASS,
    format_each,
    spread,
    tuning,
)
from foldwise.sky import CATEGORICALS, CLASSES, MEASUREMENTS

_SCALE_STATS_TEMPLATE = """median({0}) AS {0}_median,
    coalesce(nullif(quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25), 0), (max({0}) - min({0})) / 2) AS {0}_spread"""
_SCALED_COLUMNS = format_each(
    "coalesce(({0} - {0}_median) / nullif({0}_spread, 0), 0) AS {0}", MEASUREMENTS
)

TRAIN_NEIGHBOR_MEMBER = f"""
WITH {FOLDS_CTE},
placed AS (SELECT * FROM sky_train JOIN folds USING (id, class) UNION ALL BY NAME SELECT *, 5 AS fold FROM sky_test),
contexts AS (SELECT placed.* REPLACE (range AS fold) FROM placed, range(6) WHERE placed.fold NOT IN (range, 5)),
scales AS (SELECT fold, {format_each(_SCALE_STATS_TEMPLATE, MEASUREMENTS)} FROM contexts GROUP BY fold),
nearest AS (
    SELECT fold, own.id, own.class, other.id AS neighbor, other.class AS vote,
        {format_each("(own.{0} - other.{0}) * (own.{0} - other.{0})", MEASUREMENTS, " + ")}
        + {format_each("(own.{0} IS DISTINCT FROM other.{0})::INT", CATEGORICALS, " + ")} AS d
    FROM (SELECT * REPLACE ({_SCALED_COLUMNS}) FROM placed JOIN scales USING (fold)) AS own
    JOIN (SELECT * REPLACE ({_SCALED_COLUMNS}) FROM contexts JOIN scales USING (fold)) AS other USING (fold)
    QUALIFY row_number() OVER (PARTITION BY fold, own.id ORDER BY d, neighbor) <= 15
),
voted AS MATERIALIZED (
    SELECT 'neighbors' AS member, fold, id, class, first(neighbor ORDER BY d, neighbor) AS nearest_id,
        [{format_each("sum(if(vote = '{0}', 1 / (1 + d), 0) ORDER BY d) / sum(1 / (1 + d) ORDER BY d)", CLASSES)}] AS proba
    FROM nearest GROUP BY fold, id, class
),
{tuning("(SELECT * FROM voted WHERE fold < 5)")}
SELECT if(fold < 5, 'oof', 'test') AS split, id, nullif(fold, 5)::INT AS fold, nearest_id, {spread()},
    {TUNED_CLASS} AS predicted
FROM voted LEFT JOIN tuned USING (member)"""
