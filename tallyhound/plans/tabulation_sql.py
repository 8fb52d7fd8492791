"""DuckDB reference SQL for the release and tabulation queries."""

from tallyhound.plans.deduplication_sql import phases
from tallyhound.plans.tabulation import CATEGORICAL_COLUMNS
from tallyhound.tables import COUNT_COLUMNS

AREA_OF_POSTCODE = (
    "nullif(upper(regexp_extract(postcode, '^ *([A-Za-z]{1,2})[0-9]', 1)), '')"
)
IS_LIVING = "status = 'Alive' AND age_yrs <= 18.3 AND NOT isnan(age_yrs)"
_IS_VALID_MONTH = "regexp_full_match(birth_month, '[0-9]{4}-(0[1-9]|1[0-2])')"


def build_full_grid_sql(source: str) -> str:
    """Build a subquery for the Cartesian product of the distinct non-null areas and providers in ``source``."""
    return f"""(
    SELECT area, unnest((SELECT list(DISTINCT provider) FROM {source} WHERE provider IS NOT NULL)) AS provider
    FROM (SELECT DISTINCT area FROM {source} WHERE area IS NOT NULL))"""


# Assumes at most 26 providers, with no provider name that collides with a generated code.
PUBLISH_RELEASE = f"""
WITH RECURSIVE {phases()},
codes AS (
    SELECT provider, chr(64 + row_number() OVER (ORDER BY provider)::int) AS code
    FROM raw_records WHERE provider IS NOT NULL GROUP BY provider
)
SELECT row_id AS record_id, code AS provider, {AREA_OF_POSTCODE} AS area, breed, crossbreed, sex, status,
    CASE WHEN chip IS NULL THEN 'N' ELSE 'Y' END AS microchip,
    CASE WHEN {_IS_VALID_MONTH} AND birth_month <= '2024-06'
        THEN date_diff('month', try_cast(birth_month || '-01' AS date), DATE '2024-06-01') / 12 END AS age_yrs,
    birth_month AS date_of_birth, strftime(termination_date, '%Y-%m-%d') AS termination_date
FROM phase_4 LEFT JOIN codes USING (provider)
"""

# SQL fragment that must follow the CTEs generated by ``phases``.
COUNTS_OF_SURVIVORS = f"""
living AS (
    SELECT row_id, provider, {AREA_OF_POSTCODE} AS area FROM phase_4
    WHERE status = 'Alive' AND {_IS_VALID_MONTH} AND birth_month BETWEEN '2006-03' AND '2024-06'
)
SELECT area, provider, count(row_id) AS n
FROM {build_full_grid_sql("living")} LEFT JOIN living USING (area, provider) GROUP BY ALL
"""

LIVING_ANIMAL_COUNTS = f"WITH RECURSIVE {phases()}, {COUNTS_OF_SURVIVORS}"

CATEGORY_LEVELS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS level, row_number() OVER (ORDER BY {name})::int AS code,
        count(*) AS n_rows
    FROM released_records WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in CATEGORICAL_COLUMNS
)

_CATEGORY_CODE_TEMPLATE = "CASE WHEN {0} IS NOT NULL THEN dense_rank() OVER (ORDER BY {0} NULLS LAST)::int END AS {0}_code"

ENCODE_CATEGORIES = f"SELECT record_id, {', '.join(map(_CATEGORY_CODE_TEMPLATE.format, CATEGORICAL_COLUMNS))} FROM released_records"

LIVING_COHORT = f"SELECT record_id, provider, area, breed, sex, age_yrs FROM released_records WHERE {IS_LIVING}"

AREA_PROVIDER_COUNTS = f"""
SELECT area, provider, count(record_id) AS n, count(record_id) FILTER ({IS_LIVING}) AS n_living
FROM {build_full_grid_sql("released_records")} LEFT JOIN released_records USING (area, provider) GROUP BY ALL
"""

COUNT_MATRIX_WIDE = f"""
SELECT area, row_number() OVER (ORDER BY area)::int AS area_index,
    {", ".join(f"count(*) FILTER (provider = '{provider}') AS {name}" for provider, name in COUNT_COLUMNS.items())},
    count(*) FILTER (provider NOT IN {tuple(COUNT_COLUMNS)}) AS n_other
FROM released_records WHERE area IS NOT NULL GROUP BY area
"""

COUNT_MARGINS = f"""
WITH cells AS ({AREA_PROVIDER_COUNTS}),
entries AS (
    SELECT 'area' AS margin, area AS label, n FROM cells
    UNION ALL SELECT 'provider', provider, n FROM cells
    UNION ALL SELECT 'all', 'all', n FROM cells
    UNION ALL SELECT 'area', area, 0 FROM released_records WHERE area IS NOT NULL
    UNION ALL SELECT 'provider', provider, 0 FROM released_records WHERE provider IS NOT NULL
    UNION ALL SELECT 'all', 'all', 0
)
SELECT margin, label, sum(n)::bigint AS total, max(n) AS largest_cell,
    CASE WHEN margin = 'area' THEN total + 1 END AS start_abundance
FROM entries GROUP BY margin, label
"""

LOOKUP_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS measure, count(*) AS n_areas, count(*) - count(whole) AS n_missing,
        coalesce(sum(whole), 0)::bigint AS known_total, CASE WHEN n_missing = 0 THEN known_total END AS total
    FROM (SELECT try_cast(trunc({column}) AS bigint) AS whole FROM {table})"""
    for column, table in (
        ("human_pop", "area_humans"),
        ("previous_estimate", "area_estimates"),
    )
)

Z_SCORE = """CASE WHEN human_pop IS NOT NULL
    THEN coalesce((human_pop - avg(human_pop) OVER ()) / nullif(stddev_samp(human_pop) OVER (), 0), 0) END"""

STANDARDIZE_HUMAN_POP = f"SELECT area, human_pop, {Z_SCORE} AS z FROM area_humans"

LOOKUP_ALIGNMENT_CHECK = """
WITH records AS (
    SELECT area, count(*) AS n, row_number() OVER (ORDER BY area)::int AS records_rank
    FROM released_records WHERE area IS NOT NULL GROUP BY area
),
humans AS (SELECT *, row_number() OVER (ORDER BY area)::int AS humans_rank FROM area_humans),
estimates AS (SELECT *, row_number() OVER (ORDER BY area)::int AS estimates_rank FROM area_estimates)
SELECT area, coalesce(n, 0) AS n_records, records_rank, humans_rank, estimates_rank,
    (records_rank = humans_rank AND records_rank = estimates_rank) IS TRUE AS aligned,
    CASE WHEN n IS NULL THEN 'no_records' WHEN human_pop IS NULL THEN 'no_human_pop'
        WHEN coalesce(isnan(previous_estimate), true) THEN 'no_estimate' ELSE 'none' END AS problem
FROM records FULL JOIN humans USING (area) FULL JOIN estimates USING (area)
"""

SURVIVAL_AGE_LIMIT = """
WITH dated AS (
    SELECT status,
        CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}')
            THEN try_cast(date_of_birth || '-01' AS date) END AS born,
        CASE WHEN status = 'Alive' THEN date '2024-06-30'
            WHEN status = 'Dead' AND regexp_full_match(termination_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(termination_date AS date) END AS ended
    FROM released_records
),
ages AS (
    SELECT date_diff('month', born, ended)::int AS age_months,
        sum(count(*)) OVER (ORDER BY age_months DESC)::bigint AS at_risk,
        count(*) FILTER (status = 'Dead') AS deaths, count(*) FILTER (status = 'Alive') AS censored
    FROM dated WHERE born <= ended GROUP BY age_months
),
curve AS (SELECT *, product(1 - deaths / at_risk) OVER (ORDER BY age_months) AS survival FROM ages)
SELECT *, min(age_months / 12) FILTER (round(survival, 12) <= 0.5) OVER () AS median_yrs,
    min(age_months / 12) FILTER (round(survival, 12) <= 0.05) OVER () AS age_limit_yrs
FROM curve
"""
