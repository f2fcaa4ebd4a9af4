"""The results of :mod:`foldwise.queries.profiling` in DuckDB SQL."""

from foldwise.queries.shared_sql import (
    CLASS_ROWS,
    FEATURE_ROWS,
    FOUR_COLORS,
    MEASUREMENT_COLUMNS_SQL,
    OBJECTS_CTE,
    bin_edges_cte,
    format_each,
    unpivot_sql,
    rounded_ratio_sql,
)
from foldwise.sky import CATEGORICALS, CLASSES, MEASUREMENTS

_TABLES = ("sky_train", "sky_test", "sky_external")
_UNPIVOTED_TRAIN = unpivot_sql("sky_train", "id, class")


def _percentile_sql(percent: int) -> str:
    return f"sorted[((len(sorted) - 1) * {percent} + 50) // 100 + 1]"


TABLE_PROFILE = format_each(
    """
SELECT '{0}' AS table_name, name AS column_name, (cid + 1)::INT AS column_no,
    replace(lower(type), 'varchar', 'string') AS data_type, (SELECT count(*) FROM {0}) AS n_rows, n_nulls
FROM pragma_table_info('{0}') JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {0}) ON COLUMNS(*) INTO NAME name VALUE n_nulls
) USING (name)""",
    _TABLES,
    " UNION ALL ",
)

DUPLICATE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
    (SELECT coalesce(sum(n), 0) FROM (SELECT * EXCLUDE ({key}), count(*) AS n FROM {table} GROUP BY ALL) WHERE n > 1
    )::BIGINT AS duplicate_rows,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {key}) WHERE n > 1
    )::BIGINT AS duplicate_ids""" for table, key in zip(_TABLES, ("id", "id", "obj_id"))
)

DESCRIBE_NUMERIC = f"""
SELECT feature, n_values, n_nulls, mean, std, sorted[1] AS min_value, {_percentile_sql(25)} AS p25, {_percentile_sql(50)} AS p50,
    {_percentile_sql(75)} AS p75, sorted[-1] AS max_value
FROM (
    SELECT feature, count(value) AS n_values, count(id) - count(value) AS n_nulls, avg(value) AS mean,
        stddev_samp(value) AS std, list(value ORDER BY value) FILTER (value NOTNULL) AS sorted
    FROM {FEATURE_ROWS} LEFT JOIN {_UNPIVOTED_TRAIN} USING (feature) GROUP BY feature
)"""

CLASS_DISTRIBUTION = f"""
SELECT class, count(*) AS n_rows, {rounded_ratio_sql("100 * count(*)", "sum(count(*)) OVER ()", 2)} AS percentage,
    (row_number() OVER (ORDER BY count(*) DESC, class))::INT AS place
FROM sky_train GROUP BY class"""

CORRELATION_MATRIX = f"""
WITH measured AS (SELECT * FROM {_UNPIVOTED_TRAIN} WHERE value NOTNULL)
SELECT feature_a, feature_b, count(x) AS n_rows,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM {FEATURE_ROWS} AS a, {FEATURE_ROWS} AS b)
LEFT JOIN (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM measured AS a JOIN measured AS b USING (id)
) USING (feature_a, feature_b)
GROUP BY ALL"""

CLASS_QUANTILES = f"""
SELECT class, sorted[1] AS min_value, {_percentile_sql(1)} AS p1, median, {_percentile_sql(99)} AS p99, sorted[-1] AS max_value,
    (row_number() OVER (ORDER BY median, class))::INT AS place
FROM (
    SELECT class, median(redshift) AS median, list(redshift ORDER BY redshift) AS sorted
    FROM sky_train WHERE redshift NOTNULL GROUP BY class
)"""

BOX_SUMMARY = """
SELECT class, count(*) AS n_values, q1, median, q3, min(redshift) FILTER (inside) AS whisker_low,
    max(redshift) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, redshift BETWEEN q1 - 1.5e0 * (q3 - q1) AND q3 + 1.5e0 * (q3 - q1) AS inside
    FROM sky_train JOIN (
        SELECT class, quantile_cont(redshift, 0.25) AS q1, median(redshift) AS median,
            quantile_cont(redshift, 0.75) AS q3
        FROM sky_train GROUP BY class
    ) USING (class)
    WHERE redshift NOTNULL
)
GROUP BY ALL"""

HIGH_REDSHIFT_STARS = """
SELECT count(*) AS n_stars, count(*) FILTER (redshift > 0.05e0) AS n_high,
    100 * n_high / nullif(n_stars, 0) AS percentage
FROM sky_train WHERE class = 'STAR'"""


def _class_percentage_sql(name: str) -> str:
    class_count = f"count(*) FILTER (class = '{name}')"
    percentage = rounded_ratio_sql(
        f"100 * {class_count}", f"sum({class_count}) OVER (PARTITION BY feature)", 1
    )
    return f"coalesce({percentage}, 0) AS pct_{name.lower()}"


CLASS_CROSSTAB = f"""
SELECT feature, level, {", ".join(map(_class_percentage_sql, CLASSES))}
FROM {unpivot_sql("sky_train", "class", CATEGORICALS, "level")} GROUP BY feature, level"""

COLOR_COLOR_DENSITY = """
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY g_r, r_i) AS share
FROM (
    SELECT floor((g - r) * 10) / 10 AS g_r, floor((r - i) * 10) / 10 AS r_i, class, count(*) AS n_rows
    FROM sky_train WHERE g + r + i NOTNULL GROUP BY ALL
)"""

_NUMERIC = (*MEASUREMENTS, "u_g", "g_r", "r_i", "i_z")

MUTUAL_INFORMATION = f"""
WITH colored AS (SELECT *, {FOUR_COLORS} FROM sky_train),
numeric AS {unpivot_sql("colored", "class", _NUMERIC)},
{bin_edges_cte("edges", '"numeric"', 20)},
levels AS (
    SELECT class, feature, len(list_filter(inner_edges, lambda edge: edge <= value))::VARCHAR AS level
    FROM "numeric" JOIN edges USING (feature) WHERE value NOTNULL
    UNION ALL SELECT * FROM {unpivot_sql("sky_train", "class", CATEGORICALS, "level")} WHERE level NOTNULL
),
cells AS (
    SELECT feature, count(*) AS n, sum(count(*)) OVER (PARTITION BY feature) AS total,
        sum(count(*)) OVER (PARTITION BY feature, level) AS of_level,
        sum(count(*)) OVER (PARTITION BY feature, class) AS of_class
    FROM levels GROUP BY feature, level, class
)
SELECT feature, coalesce(sum(n), 0)::BIGINT AS n_rows,
    greatest(sum(n / total * ln(n * total / (of_level * of_class))), 0) AS mutual_info,
    (row_number() OVER (ORDER BY round(mutual_info, 12) DESC, feature))::INT AS place
FROM (SELECT unnest({[*_NUMERIC, *CATEGORICALS]}) AS feature) LEFT JOIN cells USING (feature)
GROUP BY feature"""

LEVEL_COUNTS_CTES = f"""{OBJECTS_CTE},
level_counts AS (
    SELECT *, sum(n_train) OVER (PARTITION BY feature) AS all_train, sum(n_test) OVER (PARTITION BY feature) AS all_test
    FROM (
        SELECT feature, level, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
        FROM {unpivot_sql("objects", "split", CATEGORICALS, "level")} GROUP BY ALL
    )
)"""

CATEGORY_DRIFT = f"""
WITH {LEVEL_COUNTS_CTES}
SELECT feature, level, {rounded_ratio_sql("nullif(n_train, 0)", "all_train", 4)} AS train_share,
    {rounded_ratio_sql("nullif(n_test, 0)", "all_test", 4)} AS test_share
FROM level_counts"""

MEDIAN_DRIFT = f"""
WITH {OBJECTS_CTE}
SELECT split, feature, count(value) AS n_values, median(value) AS median
FROM (SELECT * FROM (VALUES ('train'), ('test')) AS splits(split), {FEATURE_ROWS})
LEFT JOIN {unpivot_sql("objects", "split")} USING (split, feature)
GROUP BY ALL"""

EXTERNAL_SHIFT = f"""
WITH cleaned AS (
    SELECT translate(trim(class, ' '), 'galxyqsotr', 'GALXYQSOTR') AS class, {MEASUREMENT_COLUMNS_SQL}
    FROM (SELECT DISTINCT * FROM sky_external)
)
SELECT class, feature, count(ours) AS n_train, count(theirs) AS n_external, median(ours) AS train_median,
    median(theirs) AS external_median
FROM (SELECT * FROM {CLASS_ROWS}, {FEATURE_ROWS}) LEFT JOIN (
    SELECT class, feature, value AS ours FROM {_UNPIVOTED_TRAIN}
    UNION ALL BY NAME SELECT class, feature, nullif(value, -9999) AS theirs FROM {unpivot_sql("cleaned", "class")}
) USING (class, feature)
GROUP BY ALL"""

EXPLORATION_REPORT = f"""
WITH {LEVEL_COUNTS_CTES}, profile AS ({TABLE_PROFILE})
SELECT 'train_rows' AS metric, count(*)::DOUBLE AS value FROM sky_train
UNION ALL SELECT 'test_rows', count(*) FROM sky_test
UNION ALL SELECT 'train_nulls', sum(n_nulls) FROM profile WHERE table_name = 'sky_train'
UNION ALL SELECT 'test_nulls', sum(n_nulls) FROM profile WHERE table_name = 'sky_test'
UNION ALL SELECT 'duplicate_rows', duplicate_rows FROM ({DUPLICATE_COUNTS}) WHERE table_name = 'sky_train'
UNION ALL SELECT 'majority_share', max(n_rows) / sum(n_rows) FROM ({CLASS_DISTRIBUTION})
UNION ALL SELECT 'max_level_drift', max(abs(n_train / greatest(all_train, 1) - n_test / greatest(all_test, 1)))
    FROM level_counts
UNION ALL SELECT 'max_abs_correlation', max(abs(correlation)) FROM ({CORRELATION_MATRIX}) WHERE feature_a != feature_b
UNION ALL SELECT 'high_redshift_star_share', percentage / 100 FROM ({HIGH_REDSHIFT_STARS})"""
