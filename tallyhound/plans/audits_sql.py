"""DuckDB reference SQL for the deduplication audits."""

from string import ascii_lowercase, ascii_uppercase

from tallyhound.plans.deduplication_sql import (
    BLOCK,
    DEDUP_RECORDS,
    DEDUP_RECORDS_AS_CODED,
    phases,
)
from tallyhound.tables import BLOCK_COLUMNS

_LINEAGE_CTES = f"""{phases()},
trails AS (
    SELECT s1.row_id, s1.provider, s4.into_id AS survivor_id,
        [s1.into_id, s2.into_id, s3.into_id, s4.into_id] AS trail
    FROM step_1 s1
    JOIN step_2 s2 ON s2.row_id = s1.into_id
    JOIN step_3 s3 ON s3.row_id = s2.into_id
    JOIN step_4 s4 ON s4.row_id = s3.into_id
)"""

RECORD_LINEAGE = f"""
WITH RECURSIVE {_LINEAGE_CTES}
SELECT row_id, list_position([id != row_id FOR id IN trail], true)::int AS removed_in,
    trail[removed_in] AS merged_into, survivor_id, count(*) OVER (PARTITION BY survivor_id) AS animal_rows
FROM trails
"""

PROVIDER_OVERLAP = f"""
WITH RECURSIVE {_LINEAGE_CTES},
knows AS (
    SELECT survivor_id, provider, count(*) OVER (PARTITION BY survivor_id) AS n_providers
    FROM trails WHERE provider IS NOT NULL GROUP BY survivor_id, provider
),
providers AS (SELECT provider, count(*) AS animals FROM knows GROUP BY provider),
pairs AS (
    SELECT provider AS provider_a, animals, unnest((SELECT list(provider) FROM providers)) AS provider_b FROM providers
),
shared AS (
    SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS n,
        count(*) FILTER (a.n_providers = 1 + (a.provider != b.provider)::int) AS alone
    FROM knows a JOIN knows b USING (survivor_id) GROUP BY ALL
)
SELECT provider_a, provider_b, coalesce(n, 0) AS shared_animals, coalesce(alone, 0) AS only_these,
    shared_animals / animals AS share_of_a
FROM pairs LEFT JOIN shared USING (provider_a, provider_b)
"""

DEDUP_MODE_COMPARISON = f"""
SELECT r.provider, count(*) AS n_rows,
    count(*) FILTER (d.row_id IS NOT NULL AND c.row_id IS NOT NULL) AS kept_both,
    count(*) FILTER (d.row_id IS NOT NULL AND c.row_id IS NULL) AS kept_documented_only,
    count(*) FILTER (d.row_id IS NULL AND c.row_id IS NOT NULL) AS kept_coded_only,
    count(*) FILTER (d.row_id IS NULL AND c.row_id IS NULL) AS kept_neither,
    count(*) FILTER (d.row_id = c.row_id AND d.status IS DISTINCT FROM c.status) AS status_differs
FROM raw_records r
LEFT JOIN ({DEDUP_RECORDS}) d ON d.row_id = r.row_id
LEFT JOIN ({DEDUP_RECORDS_AS_CODED}) c ON c.row_id = r.row_id
GROUP BY r.provider
"""

_GROUPINGS = {
    "identity": f"WHERE chip IS NOT NULL GROUP BY {BLOCK}, chip",
    "chip": "WHERE chip IS NOT NULL GROUP BY chip",
    "locality": f"GROUP BY {BLOCK}, postcode",
    "chipless_locality": f"WHERE chip IS NULL GROUP BY {BLOCK}, postcode",
}

RESIDUAL_DUPLICATE_CHECK = f"WITH RECURSIVE {phases()} " + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{key}' AS match_key, count(*) AS n_groups, count(*) FILTER (n > 1) AS repeated_groups,
        coalesce(sum(n), 0)::bigint - count(*) AS surplus_rows, coalesce(max(n), 0) AS largest_group
    FROM (SELECT count(*) AS n FROM {table} {grouping})"""
    for stage, table in (("raw", "raw_records"), ("deduplicated", "phase_4"))
    for key, grouping in _GROUPINGS.items()
)

SECOND_CHIP_TRIM_AUDIT = f"""
WITH starting AS (FROM raw_records QUALIFY row_id = min(row_id) OVER (PARTITION BY {BLOCK}, chip)),
entries AS (
    SELECT false AS is_copy, row_id, {BLOCK}, chip FROM starting
    UNION ALL SELECT true, row_id, {BLOCK}, chip2 FROM starting WHERE chip2 IS NOT NULL
),
remaining AS (
    FROM entries QUALIFY row_number() OVER (PARTITION BY {BLOCK}, chip ORDER BY is_copy DESC, row_id DESC) = 1
),
placed AS (SELECT is_copy, row_id, row_number() OVER (ORDER BY is_copy DESC, row_id DESC) AS from_end FROM remaining)
SELECT row_id, chip, chip2,
    CASE WHEN from_end IS NULL THEN 'replaced'
        WHEN from_end <= (SELECT count(chip2) FROM starting) THEN 'cut' ELSE 'kept' END AS outcome
FROM starting LEFT JOIN (FROM placed WHERE NOT is_copy) USING (row_id)
"""

_NORMALIZED_COLUMNS = ", ".join(
    f"nullif(translate(nfc_normalize({name}), '{ascii_lowercase} ', '{ascii_uppercase}'), '') AS {name}"
    for name in ("postcode", *BLOCK_COLUMNS)
)
_MISMATCHED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} = b.{name} THEN NULL ELSE '{name}' END"
    for name in BLOCK_COLUMNS
)

NEAR_MATCH_REVIEW = f"""
WITH plain AS (SELECT row_id, chip, {_NORMALIZED_COLUMNS} FROM ({DEDUP_RECORDS})),
pairs AS (
    SELECT a.row_id, b.row_id AS other, list_distinct([{_MISMATCHED_COLUMNS}]) AS unlike
    FROM plain a JOIN plain b USING (postcode) WHERE a.row_id != b.row_id AND (a.chip IS NULL OR b.chip IS NULL)
)
SELECT row_id, count(*) AS n_matches, first(other ORDER BY len(unlike), other) AS best_match,
    coalesce(first(unlike[1] ORDER BY len(unlike), other), 'none') AS differs_in
FROM pairs WHERE len(unlike) <= 1 GROUP BY row_id
"""
