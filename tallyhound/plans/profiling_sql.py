"""DuckDB reference SQL for the profiling queries."""

from tallyhound.plans.deduplication_sql import (
    BLOCK,
    CORE,
    FIELDS,
    components,
    build_missingness_sql,
)
from tallyhound.plans.profiling import HEAVY_SHARE
from tallyhound.tables import RECORD_FIELDS

COLUMN_COMPLETENESS = f"""
WITH counts AS (
    SELECT CASE WHEN grouping(provider) = 1 THEN 'all' ELSE 'provider' END AS scope, provider, count(*) AS n_rows,
        [{", ".join(f"count(r.{name})" for name in RECORD_FIELDS)}] AS present
    FROM ({build_missingness_sql()}) r GROUP BY ROLLUP (provider)
),
long AS (
    SELECT scope, provider, unnest({list(RECORD_FIELDS)}) AS column_name, n_rows, 25 AS n_columns,
        unnest(present) AS n_present
    FROM counts
)
SELECT *, n_present / nullif(n_rows, 0) AS completeness FROM long
"""

ROW_MISSINGNESS = f"SELECT row_id, missing_count, is_sparse, chip IS NOT NULL AS has_chip FROM ({build_missingness_sql()})"

MISSING_THRESHOLD_SWEEP = f"""
WITH copies AS (SELECT missing_count, count(*) AS n FROM ({build_missingness_sql()}) GROUP BY missing_count, {FIELDS}),
sweep AS (
    SELECT threshold::int AS threshold,
        (SELECT coalesce(sum(n), 0)::bigint FROM copies WHERE missing_count > threshold) AS sparse_rows,
        (SELECT coalesce(sum(n - 1), 0)::bigint FROM copies WHERE missing_count <= threshold) AS removed_rows
    FROM range(25) t(threshold)
)
SELECT *, (SELECT count(*) FROM raw_records) - removed_rows AS kept_rows FROM sweep
"""

BIRTH_MONTH_CHECK = """
SELECT birth_month, count(*) AS n_rows, min(row_id) AS first_row_id,
    coalesce(regexp_full_match(birth_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS is_valid
FROM raw_records GROUP BY birth_month
"""

PREVIEW_FIRST_ROWS = f"""
SELECT row_number() OVER (ORDER BY row_id)::int AS row_rank, row_id, {CORE} FROM raw_records ORDER BY row_id LIMIT 6
"""

FLAG_REPEATED_KEYS = f"""
SELECT row_id, count(*) OVER (PARTITION BY {BLOCK}, chip) AS identity_rows,
    count(*) OVER (PARTITION BY {BLOCK}, postcode) AS locality_rows,
    identity_rows > 1 AS repeats_identity, locality_rows > 1 AS repeats_locality
FROM raw_records
"""

STATUS_CONFLICTS = f"""
SELECT {BLOCK}, chip, count(*) AS n_rows, list_sort(list_distinct(list(status))) AS statuses,
    count(DISTINCT provider) AS n_providers, min(row_id) FILTER (status = 'Dead') AS first_dead_row_id
FROM raw_records WHERE chip IS NOT NULL GROUP BY ALL HAVING count(DISTINCT status) > 1
"""

CHIP_LINK_GROUPS = f"""
WITH RECURSIVE real AS (
    SELECT [{BLOCK}] AS block, nullif(chip, '000000000') AS chip, nullif(chip2, '000000000') AS chip2 FROM raw_records
),
{components("chips", "real", "0")},
holders AS (
    SELECT root, count(*) AS n_rows, count(DISTINCT block) AS n_blocks
    FROM real JOIN chips ON node = coalesce(chip, chip2) GROUP BY root
)
SELECT node AS chip, root AS group_chip, count(*) OVER (PARTITION BY root) AS n_chips, n_rows, n_blocks
FROM chips JOIN holders USING (root)
"""

HEAVY_MATCH_KEYS = f"""
WITH keys AS (
    SELECT 'block' AS kind, {BLOCK}, NULL AS detail FROM raw_records
    UNION ALL SELECT 'identity', {BLOCK}, chip FROM raw_records
    UNION ALL SELECT 'locality', {BLOCK}, postcode FROM raw_records
),
counts AS (SELECT *, count(*) AS approx_rows FROM keys GROUP BY ALL)
FROM (SELECT *, (SELECT count(*) FROM raw_records) AS total_rows FROM counts)
WHERE approx_rows / total_rows >= {HEAVY_SHARE}
"""

# Exact counts for comparison with the approx_distinct_animals estimates.
EXACT_DISTINCT_ANIMALS = f"""
SELECT CASE WHEN grouping(provider) = 1 THEN 'all' ELSE 'provider' END AS scope, provider, count(*) AS n_rows,
    count(DISTINCT [{BLOCK}, chip]) FILTER (chip IS NOT NULL) AS identities,
    count(DISTINCT [{BLOCK}, postcode]) AS localities
FROM raw_records GROUP BY ROLLUP (provider)
"""
