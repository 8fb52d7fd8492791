"""DuckDB reference SQL for the ingest queries."""

from tallyhound.tables import RECORD_FIELDS, RELEASE_FIELDS

_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",]*)"""
_NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?"
_HAS_VALID_QUOTING = (
    f"regexp_full_match(line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')"
)
_UNQUOTED_FIELDS = f"""[
    CASE WHEN starts_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END
    FOR f IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)
]"""
_TYPE_PATTERNS = {
    "double": _NUMBER_PATTERN,
    "int": "-?[0-9]+",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _build_cast_expr(position: int, dtype: str) -> str:
    field = f"fields[{position}]"
    if dtype == "string":
        return field
    return f"CASE WHEN regexp_full_match({field}, '{_TYPE_PATTERNS[dtype]}') THEN try_cast({field} AS {dtype}) END"


_RECORD_VALUES = [
    (name, i, _build_cast_expr(i, dtype))
    for i, (name, dtype) in enumerate(RECORD_FIELDS.items(), 1)
]
_BAD_VALUE_COUNT = " + ".join(
    f"(fields[{i}] IS NOT NULL AND {expr} IS NULL)::int"
    for _, i, expr in _RECORD_VALUES
)

_SPLIT_RAW_LINES_CTES = f"""
split AS (
    SELECT line_id, {_UNQUOTED_FIELDS} AS parts, {_HAS_VALID_QUOTING} AND len(parts) <= 25 AS ok
    FROM raw_lines
    WHERE line != '' AND NOT starts_with(line, 'provider,name_original,')
),
texts AS (
    SELECT line_id, ok, CASE WHEN ok THEN [
        CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') THEN f END FOR f IN parts
    ] END AS fields
    FROM split
)"""

READ_RAW_CSV = f"""
WITH {_SPLIT_RAW_LINES_CTES}
SELECT line_id, ok, CASE WHEN ok THEN {_BAD_VALUE_COUNT} END AS bad_values,
    {", ".join(f"{expr} AS {name}" for name, _, expr in _RECORD_VALUES)}
FROM texts
"""

INFER_CSV_TYPES = f"""
WITH {_SPLIT_RAW_LINES_CTES},
names AS (SELECT unnest({list(RECORD_FIELDS)}) AS column_name, unnest(range(1, 26)) AS position),
cells AS (SELECT unnest(fields) AS text, generate_subscripts(fields, 1) AS position FROM texts WHERE ok),
counts AS (
    SELECT column_name, count(text) AS n_present,
        count(*) FILTER (regexp_full_match(text, '-?[0-9]+')) AS n_integer,
        count(*) FILTER (regexp_full_match(text, '-?[0-9]+[.][0-9]+')) AS n_decimal,
        count(*) FILTER (regexp_full_match(text, '-?0[0-9]+')) AS n_leading_zero
    FROM names LEFT JOIN cells USING (position)
    GROUP BY column_name
)
SELECT column_name,
    CASE WHEN n_present = 0 THEN 'empty' WHEN n_integer = n_present THEN 'integer'
        WHEN n_integer + n_decimal = n_present THEN 'double' ELSE 'string' END AS inferred_type,
    n_present, n_integer, n_decimal, n_leading_zero
FROM counts
"""

READ_RELEASE_TSV = f"""
WITH split AS (
    SELECT line_id, string_split(line, chr(9)) AS parts, len(parts) <= 10 AS ok FROM released_lines WHERE line != ''
),
texts AS (
    SELECT line_id, ok, CASE WHEN ok THEN [CASE WHEN f NOT IN ('', 'NA') THEN f END FOR f IN parts] END AS fields
    FROM split WHERE parts[1] != 'provider'
)
SELECT line_id, ok, CASE WHEN ok THEN fields[8] IS NOT NULL AND {_build_cast_expr(8, "double")} IS NULL END AS bad_age,
    {", ".join(f"{_build_cast_expr(i, dtype)} AS {name}" for i, (name, dtype) in enumerate(RELEASE_FIELDS.items(), 1))}
FROM texts
"""

READ_AREA_LOOKUPS = f"""
WITH split AS (
    SELECT line_id, file_name, {_UNQUOTED_FIELDS} AS parts, {_HAS_VALID_QUOTING} AND len(parts) <= 2 AS formed,
        line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM lookup_lines WHERE line != ''
),
headers AS (SELECT file_name, CASE WHEN formed THEN parts[2] END AS value_name FROM split WHERE is_header),
body AS (
    SELECT line_id, file_name, [CASE WHEN f NOT IN ('', 'NA') THEN f END FOR f IN parts] AS fields,
        formed AND coalesce(regexp_full_match(fields[2], '{_NUMBER_PATTERN}'), true) AS ok
    FROM split WHERE NOT is_header
)
SELECT line_id, file_name, value_name, CASE WHEN ok THEN fields[1] END AS area,
    CASE WHEN ok THEN try_cast(fields[2] AS double) END AS value, ok
FROM body JOIN headers USING (file_name)
"""

_EXPORTED = {
    "string": "nullif({0}, '') AS {0}",
    "double": "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}",
}

EXPORT_RECORDS_CSV = f"""
SELECT * EXCLUDE (name_original) FROM (
    SELECT row_id, {", ".join(_EXPORTED.get(dtype, "{0}").format(name) for name, dtype in RECORD_FIELDS.items())}
    FROM raw_records
)
"""
