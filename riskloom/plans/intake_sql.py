"""DuckDB SQL equivalents of the jobs that parse and upsert application CSV exports."""

from __future__ import annotations

from riskloom.plans.tables import TABLE_SPECS, TEST
from riskloom.plans.tables_sql import get_columns, format_and_join, nan_to_null_sql
from riskloom.sources.csv_fields import FIELD_KINDS, NULL_VALUES

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_CAST_TEMPLATES = {
    "string": "{0}",
    "bigint": "if(regexp_full_match({0}, '[+-]?[0-9]+'), try_cast({0} AS BIGINT), NULL)",
    "double": r"""if(regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast({0} AS DOUBLE)), try_cast({0} AS DOUBLE), NULL)""",
}
_APPLICATION_COLUMNS = ", ".join(get_columns(TEST))

_LINES_CTE = f"""lines AS MATERIALIZED (
  SELECT *,
         if(regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+'),
            [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)],
            NULL) AS texts,
         [if(f IN {NULL_VALUES}, NULL, f) FOR f IN texts] AS fields
  FROM application_csv_lines)"""

_TYPED_COLUMNS = ", ".join(
    f"{_CAST_TEMPLATES[data_type].format(f'fields[{position}]')} AS {name}"
    for position, (name, data_type) in enumerate(TABLE_SPECS[TEST].types.items(), 1)
)
_PARSED_CTES = f"""WITH {_LINES_CTE},
typed AS (SELECT *, {_TYPED_COLUMNS} FROM lines WHERE line_no != 1 AND line_text != ''),
parsed AS (
  SELECT *, CASE WHEN len(fields) IS DISTINCT FROM 30 THEN 'bad_shape'
                 WHEN {format_and_join("({0} IS NOT NULL)::INT", get_columns(TEST), " + ")} < list_count(fields) THEN 'bad_number'
                 WHEN sk_id_curr IS NULL THEN 'no_id'
                 ELSE 'ok' END AS verdict
  FROM typed)"""

PARSE_APPLICATION_CSV = f"""{_PARSED_CTES}
SELECT line_id, verdict, {format_and_join("if(verdict = 'ok', {0}, NULL) AS {0}", get_columns(TEST))} FROM parsed"""

DEDUPLICATED_LINES = f"""{_PARSED_CTES}
SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS n_versions FROM parsed WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY exported_at DESC, line_id DESC) = 1"""

UPSERT_APPLICATIONS = f"""
WITH winners AS MATERIALIZED ({DEDUPLICATED_LINES})
SELECT {_APPLICATION_COLUMNS}, line_id AS source_line_id,
       if(sk_id_curr IN (SELECT sk_id_curr FROM application_test), 'updated', 'inserted') AS origin
FROM winners
UNION ALL
SELECT {_APPLICATION_COLUMNS}, NULL, 'kept' FROM {nan_to_null_sql(TEST)} ANTI JOIN winners USING (sk_id_curr)"""

INFER_CSV_SCHEMA = f"""
WITH {_LINES_CTE},
header AS (SELECT texts AS names FROM lines WHERE line_no = 1 ORDER BY line_id LIMIT 1),
kinds AS (
  SELECT field_no, CASE WHEN value IS NULL THEN 'missing'
                        WHEN {_CAST_TEMPLATES["bigint"].format("value")} IS NOT NULL THEN 'integer'
                        WHEN {_CAST_TEMPLATES["double"].format("value")} IS NOT NULL THEN 'decimal'
                        ELSE 'text' END AS kind
  FROM (SELECT generate_subscripts(fields, 1) AS field_no, unnest(fields) AS value
        FROM lines WHERE line_no != 1 AND len(fields) = (SELECT len(names) FROM header))),
counts AS (
  SELECT field_no::INT AS field_no, lower(name) AS column_name, {format_and_join("count(*) FILTER (kind = '{0}') AS n_{0}", FIELD_KINDS)}
  FROM (SELECT generate_subscripts(names, 1) AS field_no, unnest(names) AS name FROM header)
  LEFT JOIN kinds USING (field_no) GROUP BY ALL)
SELECT field_no, column_name,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END
         AS inferred_type,
       {format_and_join("n_{0}", FIELD_KINDS)}
FROM counts"""
