"""The results of :mod:`foldwise.queries.storage` in DuckDB SQL."""

from foldwise.queries.shared_sql import (
    CLASS_LIST,
    IS_VALID_PROBA,
    OBJECTS_CTE,
    PREDICTIONS_CTES,
    TUNED_CLASS,
    spread,
    tuning,
)
from foldwise.sky import MEASUREMENTS

_VALIDATED_PROBA_COLUMNS = spread(f"(if({IS_VALID_PROBA}, proba, NULL))")


def _parse_integer_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def _parse_double_sql(expr: str) -> str:
    is_numeric = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


_MEASUREMENT_FIELDS = list(enumerate(MEASUREMENTS, 2))

INGEST_CATALOG_CSV = f"""
WITH found AS (SELECT min(path) AS train FROM csv_lines WHERE string_split(path, '/')[-1] = 'train.csv')
SELECT split, {_parse_integer_sql("fields[1]")} AS id,
    {", ".join(f"{_parse_double_sql(f'fields[{index}]')} AS {name}" for index, name in _MEASUREMENT_FIELDS)},
    nullif(fields[10], '') AS spectral_type, nullif(fields[11], '') AS galaxy_population, fields[12] AS class
FROM (
    SELECT if(path = train, 'train', 'test') AS split, string_split(line, ',') AS fields
    FROM csv_lines, found
    WHERE path IN (train, regexp_replace(train, 'train.csv$', 'test.csv')) AND line_no > 1 AND line != ''
)
WHERE if(split = 'train', len(fields) = 12 AND class IN {CLASS_LIST}, len(fields) = 11) AND id NOTNULL
    AND {" AND ".join(f"({name} NOTNULL OR fields[{index}] = '')" for index, name in _MEASUREMENT_FIELDS)}"""

IMPORT_KEYED_CSV = f"""
WITH {OBJECTS_CTE},
parsed AS (
    SELECT path, {_parse_integer_sql("fields[list_position(names, 'id')]")} AS id,
        [{", ".join(_parse_double_sql(f"fields[list_position(names, class_columns[{k}])]") for k in (1, 2, 3))}] AS numbers
    FROM (SELECT path, piece, string_split(line, ',') AS fields FROM csv_lines WHERE line_no > 1)
    JOIN (SELECT path, piece, string_split(line, ',') AS names FROM csv_lines WHERE line_no = 1) USING (path, piece)
    JOIN base_manifest USING (path)
)
SELECT member, split, id, n_lines, {_VALIDATED_PROBA_COLUMNS}
FROM (
    SELECT member, split, id, count(numbers) AS n_lines, if(n_lines = 1, any_value(numbers), NULL) AS proba
    FROM base_manifest JOIN addressed USING (split) LEFT JOIN parsed USING (path, id)
    WHERE layout = 'keyed' GROUP BY member, split, id
)"""

_ROW_POSITION_CTES = f"""{OBJECTS_CTE},
ranked AS (SELECT split, id, row_number() OVER (PARTITION BY split ORDER BY id) - 1 AS place FROM addressed),
data_lines AS (
    SELECT path, string_split(line, ',') AS fields,
        row_number() OVER (PARTITION BY path ORDER BY piece, line_no) - 1 AS line_place
    FROM csv_lines WHERE line_no > 1 AND line != ''
)"""

IMPORT_POSITIONAL_CSV = f"""
WITH {_ROW_POSITION_CTES}
SELECT member, split, id, {_VALIDATED_PROBA_COLUMNS}
FROM base_manifest JOIN ranked USING (split) LEFT JOIN (
    SELECT path, line_place AS place, [{", ".join(_parse_double_sql(f"fields[{k}]") for k in (-3, -2, -1))}] AS proba
    FROM data_lines
) USING (path, place)
WHERE layout = 'positional'"""

IMPORT_FLAT_CSV = f"""
WITH {_ROW_POSITION_CTES}
SELECT member, split, id, {_VALIDATED_PROBA_COLUMNS}
FROM base_manifest JOIN ranked USING (split) LEFT JOIN (
    SELECT path, line_place // 3 AS place, list({_parse_double_sql("fields[1]")} ORDER BY line_place) AS proba
    FROM data_lines GROUP BY ALL
) USING (path, place)
WHERE layout = 'flat'"""

LATEST_SAVES_CTE = """
latest AS (
    SELECT DISTINCT member, split, id, save_id, proba FROM member_saves
    QUALIFY rank() OVER (PARTITION BY member, split ORDER BY saved_at DESC, save_id DESC) = 1
)"""

SAVE_MEMBERS = f"""
WITH {LATEST_SAVES_CTE}
SELECT member, split, id, save_id, {_VALIDATED_PROBA_COLUMNS}
FROM (SELECT * FROM latest UNION ALL BY NAME SELECT * FROM member_predictions ANTI JOIN latest USING (member, split))"""

LOAD_MEMBERS = f"""
WITH present AS (
    SELECT coalesce(list(member), []) AS names
    FROM (SELECT member FROM member_predictions GROUP BY ALL HAVING bool_or(split = 'oof') AND bool_or(split = 'test'))
),
served AS (
    SELECT request, NOT list_has_all(names, wanted) AS is_fallback,
        unnest(if(list_has_all(names, wanted), wanted, ['mlp_ens'])) AS member
    FROM present,
        (VALUES ('distinct', ['mlp_bs128', 'mlp_ls008']), ('screen', ['mlp_bs128', 'div_deep'])) AS r(request, wanted)
)
SELECT request, member, split, id, {_VALIDATED_PROBA_COLUMNS}, is_fallback FROM served JOIN member_predictions USING (member)"""

WRITE_SUBMISSION = f"""
WITH {PREDICTIONS_CTES}, {tuning("(SELECT * FROM scored WHERE member = 'tree_c')")}
SELECT id, {TUNED_CLASS} AS class
FROM sky_test LEFT JOIN (SELECT * FROM usable WHERE member = 'tree_c' AND split = 'test') USING (id)
LEFT JOIN tuned USING (member)"""

INGEST_INFERRED_TYPES = f"""
WITH headers AS (
    SELECT path, string_split(arg_min(line, piece), ',') AS names FROM csv_lines WHERE line_no = 1 GROUP BY path
),
data AS (
    SELECT path, piece, line_no, string_split(line, ',') AS fields, len(fields) = len(names) AS votes
    FROM csv_lines JOIN headers USING (path) WHERE line_no > 1 AND line != ''
),
fields AS (
    SELECT *, {_parse_double_sql("field")} AS number, {_parse_integer_sql("field")} AS whole
    FROM (
        SELECT path, piece, line_no, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS field
        FROM data WHERE votes
    )
),
typed AS (
    SELECT *, CASE WHEN 2 * count(number) OVER own <= count(field) OVER own THEN 'string'
        WHEN count(whole) OVER own = count(number) OVER own THEN 'bigint' ELSE 'double' END AS data_type,
        data_type != 'string' AND field NOTNULL AND number ISNULL AS dissents
    FROM fields WINDOW own AS (PARTITION BY path, column_no)
),
judged AS (SELECT *, NOT bool_or(dissents) OVER (PARTITION BY path, piece, line_no) AS good FROM typed)
SELECT path, column_no::INT AS column_no, column_name, coalesce(max(data_type), 'string') AS data_type,
    count(*) FILTER (dissents) AS n_dissents, count(*) FILTER (good AND field ISNULL) AS n_nulls,
    count(*) FILTER (good) AS n_good, coalesce(max(n_lines), 0) - n_good AS n_bad
FROM (SELECT path, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
LEFT JOIN judged USING (path, column_no) LEFT JOIN (SELECT path, count(*) AS n_lines FROM data GROUP BY 1) USING (path)
GROUP BY path, column_no, column_name"""
