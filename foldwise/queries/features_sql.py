"""The results of :mod:`foldwise.queries.features` in DuckDB SQL."""

from foldwise.queries.shared_sql import (
    FOLDS_CTE,
    FOUR_COLORS,
    MEASUREMENT_COLUMNS_SQL,
    OBJECTS_CTE,
    bin_edges_cte,
    format_each,
    unpivot_sql,
)
from foldwise.sky import CATEGORICALS, CLASSES, MEASUREMENTS, SPEC

_BUCKET_CODES = [f"{name}_code" for name in MEASUREMENTS]
_CROSSES = {"sky": "alpha_delta_code", "uz": "u_z_code"}
_CODES = [
    "spectral_code",
    "population_code",
    *_BUCKET_CODES,
    "delta_bin_100",
    "delta_bin_500",
    *_CROSSES.values(),
]
_TARGET_ENCODED_COLUMNS = [
    f"{prefix}_{name.lower()}" for prefix in _CROSSES for name in CLASSES
]
_NUMERIC = [
    *MEASUREMENTS,
    "u_g",
    "u_r",
    "g_r",
    "r_i",
    "i_z",
    "g_i",
    "g_ratio",
    "i_ratio",
    *_TARGET_ENCODED_COLUMNS,
]

_COLORS_AND_RATIOS = """u - g AS u_g, u - r AS u_r, g - r AS g_r, r - i AS r_i, i - z AS i_z, g - i AS g_i,
    g / nullif(redshift + 1e-6, 0) AS g_ratio, i / nullif(redshift + 1e-6, 0) AS i_ratio"""


def _code(
    table: str,
    level_template: str,
    alias: str,
    fit_filter: str = "split = 'train'",
    order_by: str = "min(id)",
) -> str:
    """Build an expression that ordinal-encodes the outer row ``own``, using -1 for null or unseen levels.

    ``level_template`` is the expression to encode, with ``{0}`` as a placeholder for the table name.
    """
    return f"""coalesce((
        SELECT code FROM (
            SELECT {level_template.format(table)} AS level, row_number() OVER (ORDER BY {order_by}) - 1 AS code
            FROM {table} WHERE {fit_filter} AND level NOTNULL GROUP BY level
        ) WHERE level = {level_template.format("own")}
    ), -1)::INT AS {alias}"""


def _bin(n_bins: int) -> str:
    bin_index = f"(SELECT count(*) FROM (SELECT unnest(inner_edges) AS edge FROM edges{n_bins}) WHERE edge <= delta)"
    return f"if(delta IS NULL, -1, {bin_index})::INT AS delta_bin_{n_bins}"


_CODED_CTES = f"""{OBJECTS_CTE},
{bin_edges_cte("edges100", unpivot_sql("sky_train", "id", ["delta"]), 100)},
{bin_edges_cte("edges500", unpivot_sql("sky_train", "id", ["delta"]), 500)},
bucketed AS MATERIALIZED (
    SELECT *, {", ".join(_code("objects", "{0}." + column, name) for column, name in SPEC.categorical.items())},
        {", ".join(_code("objects", f"floor({{0}}.{name})", f"{name}_code") for name in MEASUREMENTS)},
        {_bin(100)}, {_bin(500)}
    FROM objects AS own
),
coded AS MATERIALIZED (
    SELECT *, {_code("bucketed", "[{0}.alpha_code, {0}.delta_code]", "alpha_delta_code")},
        {_code("bucketed", "[{0}.u_code, {0}.z_code]", "u_z_code")}
    FROM bucketed AS own
)"""


def _target_encoding_sql(prefix: str, class_name: str) -> str:
    n = f"{prefix}.n"
    mean = f"{prefix}.{class_name}"
    prior = f"overall.{class_name}"
    weight = f"({n} * {prior} * (1 - {prior}) / nullif({n} * {prior} * (1 - {prior}) + {mean} * (1 - {mean}), 0))"
    return f"coalesce({weight} * {mean} + (1 - {weight}) * {prior}, {prior}) AS {prefix}_{class_name.lower()}"


_CLASS_SHARES = "count(*) AS n, " + format_each(
    "count(*) FILTER (class = '{0}') / count(*) AS {0}", CLASSES
)

_TARGET_ENCODED_CTES = f"""{_CODED_CTES}, {FOLDS_CTE},
sides AS MATERIALIZED (
    SELECT *, if(side = 'fit',
        (row_number() OVER (PARTITION BY fold, side, class ORDER BY md5('inner:42:' || id), id) - 1) % 5, 5) AS part
    FROM (
        SELECT coded.*, each_fold.fold,
            CASE WHEN split = 'test' THEN 'test' WHEN folds.fold = each_fold.fold THEN 'valid' ELSE 'fit' END AS side
        FROM coded LEFT JOIN folds USING (id), (SELECT DISTINCT fold FROM folds) AS each_fold
    )
),
sources AS (SELECT sides.* REPLACE (range AS part) FROM sides, range(6) WHERE side = 'fit' AND sides.part != range),
encoded AS (
    SELECT sides.*, {", ".join(_target_encoding_sql(prefix, name) for prefix in _CROSSES for name in CLASSES)}
    FROM sides
    LEFT JOIN (SELECT fold, part, {_CLASS_SHARES} FROM sources GROUP BY ALL) AS overall USING (fold, part)
    LEFT JOIN (SELECT fold, part, alpha_delta_code, {_CLASS_SHARES} FROM sources GROUP BY ALL) AS sky
        USING (fold, part, alpha_delta_code)
    LEFT JOIN (SELECT fold, part, u_z_code, {_CLASS_SHARES} FROM sources GROUP BY ALL) AS uz
        USING (fold, part, u_z_code)
)"""

_SCALE_STATS_TEMPLATE = """median({0}) AS {0}_median,
    coalesce(nullif(quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25), 0), (max({0}) - min({0})) / 2) AS {0}_spread"""
_SCALED_COLUMN_TEMPLATE = (
    "if({0}_spread = 0, {0} * 0, ({0} - {0}_median) / {0}_spread) AS {0}"
)

STRATIFIED_FOLDS = f"WITH {FOLDS_CTE} SELECT * FROM folds"

FOLD_SPLITS = f"""
WITH {FOLDS_CTE}
SELECT each_fold.fold, id, class, if(folds.fold = each_fold.fold, 'valid', 'fit') AS side
FROM folds, (SELECT DISTINCT fold FROM folds) AS each_fold"""

LEVEL_UNION = f"""
WITH {OBJECTS_CTE}
SELECT feature, level, (row_number() OVER (PARTITION BY feature ORDER BY level) - 1)::INT AS code, count(*) AS n_rows
FROM {unpivot_sql("objects", "id", CATEGORICALS, "level")} WHERE level NOTNULL GROUP BY feature, level"""

TREE_FEATURES = f"""
WITH {OBJECTS_CTE}
SELECT split, id, {MEASUREMENT_COLUMNS_SQL}, {FOUR_COLORS},
    {", ".join(_code("objects", "{0}." + column, name, "true", "level") for column, name in SPEC.categorical.items())},
    if(split = 'train', dense_rank() OVER (ORDER BY class) - 1, NULL)::INT AS label
FROM objects AS own"""

COLOR_RATIO_FEATURES = (
    f"WITH {OBJECTS_CTE} SELECT split, id, {_COLORS_AND_RATIOS} FROM objects"
)

BALANCED_CLASS_WEIGHTS = """
SELECT id, class, (dense_rank() OVER (ORDER BY class) - 1)::INT AS label,
    count(*) OVER () / (count(DISTINCT class) OVER () * count(*) OVER (PARTITION BY class)) AS weight
FROM sky_train"""

FIRST_SEEN_CODES = (
    f"WITH {_CODED_CTES} SELECT split, id, spectral_code, population_code FROM coded"
)

FLOOR_BUCKET_CODES = (
    f"WITH {_CODED_CTES} SELECT split, id, {', '.join(_BUCKET_CODES)} FROM coded"
)

QUANTILE_BINS = (
    f"WITH {_CODED_CTES} SELECT split, id, delta_bin_100, delta_bin_500 FROM coded"
)

CROSS_CODES = (
    f"WITH {_CODED_CTES} SELECT split, id, alpha_delta_code, u_z_code FROM coded"
)

CODE_CARDINALITIES = f"""
WITH {_CODED_CTES}
SELECT feature, greatest(max(code) + 1, 1) AS n_levels, count(*) FILTER (code < 0 AND split = 'train') AS clipped_train,
    count(*) FILTER (code < 0 AND split = 'test') AS clipped_test, count(*) FILTER (code <= 0) AS zero_rows
FROM (SELECT unnest({_CODES}) AS feature) LEFT JOIN {unpivot_sql("coded", "split", _CODES, "code")} USING (feature)
GROUP BY feature"""

ONE_HOT_SMALL = f"""
WITH {_CODED_CTES}
SELECT split, id, feature, code, list_transform(range(n_levels), lambda level: (level = code)::INT) AS indicators
FROM (
    SELECT *, greatest(raw, 0) AS code, max(greatest(raw, 0)) OVER (PARTITION BY feature) + 1 AS n_levels
    FROM {unpivot_sql("coded", "split, id", _CODES, "raw")}
)
WHERE n_levels <= 10"""

TARGET_ENCODE = f"WITH {_TARGET_ENCODED_CTES} SELECT fold, side, id, {', '.join(_TARGET_ENCODED_COLUMNS)} FROM encoded"

ROBUST_SCALE = f"""
WITH {OBJECTS_CTE}
SELECT split, id, {format_each(_SCALED_COLUMN_TEMPLATE, MEASUREMENTS)} FROM objects, (SELECT {format_each(_SCALE_STATS_TEMPLATE, MEASUREMENTS)} FROM sky_train)"""

SMOOTH_CLIP_NORMALIZE = f"""
WITH scaled AS ({ROBUST_SCALE})
SELECT split, id, feature, value / sqrt(1 + pow(value / 3, 2)) AS clipped,
    clipped / coalesce(nullif(sqrt(sum(clipped * clipped) OVER (PARTITION BY split, id)), 0), 1) AS normalized
FROM {unpivot_sql("scaled", "split, id")}"""

FOLD_FEATURE_MATRIX = f"""
WITH {_TARGET_ENCODED_CTES}, unscaled AS MATERIALIZED (SELECT *, {_COLORS_AND_RATIOS} FROM encoded)
SELECT fold, side, id, class, {format_each(_SCALED_COLUMN_TEMPLATE, _NUMERIC)}, {format_each("greatest({0}, 0) AS {0}", _CODES)}
FROM unscaled
LEFT JOIN (SELECT fold, {format_each(_SCALE_STATS_TEMPLATE, _NUMERIC)} FROM unscaled WHERE side = 'fit' GROUP BY fold) USING (fold)"""
