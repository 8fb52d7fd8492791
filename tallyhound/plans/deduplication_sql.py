"""DuckDB reference SQL for the deduplication queries, applying the rules one phase at a time."""

from tallyhound.tables import BLOCK_COLUMNS, CORE_COLUMNS, RECORD_FIELDS

BLOCK = ", ".join(BLOCK_COLUMNS)
CORE = ", ".join(CORE_COLUMNS)
_FIELDS = [name for name in RECORD_FIELDS if name != "name_original"]
FIELDS = ", ".join(_FIELDS)

_RECONCILED_STATUS = "CASE WHEN count(DISTINCT status) OVER g > 1 THEN 'Dead' ELSE max(status) OVER g END"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def build_missingness_sql(source: str = "raw_records") -> str:
    """Build a query over pooled records that converts NaN to null and adds ``missing_count`` and ``is_sparse``."""
    null_count_expr = " + ".join(f"({name} IS NULL)::int" for name in _FIELDS)
    return f"""
        SELECT *, {null_count_expr} AS missing_count, missing_count > 14 AS is_sparse
        FROM (SELECT * REPLACE (CASE WHEN NOT isnan(weight_kg) THEN weight_kg END AS weight_kg) FROM {source})"""


def components(name: str, source: str, scope_expr: str) -> str:
    """Build CTEs ending in ``name(scope_id, node, root)``, mapping each chip to its connected component's minimum."""
    return f"""
{name}_links AS (
    SELECT {scope_expr} AS scope_id, chip AS a, coalesce(chip2, chip) AS b FROM {source} WHERE chip IS NOT NULL
    UNION SELECT {scope_expr}, chip2, coalesce(chip, chip2) FROM {source} WHERE chip2 IS NOT NULL
),
{name}_reach(scope_id, node, root) AS (
    SELECT scope_id, a, a FROM {name}_links
    UNION SELECT scope_id, b, root FROM {name}_reach JOIN {name}_links USING (scope_id) WHERE a = node AND root < b
),
{name} AS (SELECT scope_id, node, min(root) AS root FROM {name}_reach GROUP BY ALL)"""


def _build_merge_ctes(phase: int, source: str, partition_by: str, order_by: str) -> str:
    """Build the CTEs ``step_N`` (each row with its merge target, ``into_id``) and ``phase_N`` (the survivors)."""
    return f"""
step_{phase} AS (
    SELECT * REPLACE ({_RECONCILED_STATUS} AS status), first_value(row_id) OVER g AS into_id, count(*) OVER g AS merged_rows
    FROM {source} WINDOW g AS (PARTITION BY {partition_by} ORDER BY {order_by} {_UNBOUNDED_FRAME})
),
phase_{phase} AS (SELECT * EXCLUDE (into_id, merged_rows) FROM step_{phase} WHERE row_id = into_id)"""


def _build_numbered_cte(records_sql: str, order_by: str) -> str:
    return f"""
phase_0 AS (
    SELECT *, dense_rank() OVER (ORDER BY {BLOCK}) AS block_id, row_number() OVER (ORDER BY {order_by}) AS turn
    FROM ({records_sql})
)"""


def _build_chip_ctes(source: str) -> str:
    return _build_merge_ctes(
        2, source, "block_id, chip, CASE WHEN chip IS NULL THEN turn END", "turn"
    )


def _build_second_chip_ctes(source: str) -> str:
    component_subquery = f"""(
        SELECT r.*, root FROM {source} r LEFT JOIN chips ON scope_id = block_id AND node = coalesce(chip, chip2))"""
    partition_by = "block_id, root, CASE WHEN root IS NULL THEN turn END"
    return (
        components("chips", source, "block_id")
        + ","
        + _build_merge_ctes(
            3, component_subquery, partition_by, "chip IS NULL, chip2 IS NULL, turn"
        )
    )


def _build_postcode_ctes(source: str) -> str:
    target_chip_subquery = f"""(
        SELECT *, coalesce(chip, arg_min(chip, turn) OVER (PARTITION BY block_id, postcode)) AS host FROM {source})"""
    return _build_merge_ctes(
        4, target_chip_subquery, "block_id, postcode, host", "chip IS NULL, turn"
    )


def phases(
    records_sql: str = build_missingness_sql(), order_by: str = "is_sparse, row_id"
) -> str:
    """Build the CTEs ``phase_0`` to ``phase_4`` and ``step_1`` to ``step_4`` for the documented rules."""
    exact_dedup_ctes = _build_merge_ctes(
        1, "phase_0", f"{FIELDS}, CASE WHEN is_sparse THEN turn END", "turn"
    )
    later_phase_ctes = [
        _build_chip_ctes("phase_1"),
        _build_second_chip_ctes("phase_2"),
        _build_postcode_ctes("phase_3"),
    ]
    return ",".join(
        [
            _build_numbered_cte(records_sql, order_by),
            exact_dedup_ctes,
            *later_phase_ctes,
        ]
    )


_FILE_ORDER_CTE = _build_numbered_cte("FROM raw_records", "row_id")

DEDUP_RECORDS = f"WITH RECURSIVE {phases()} SELECT row_id, {CORE} FROM phase_4"

_AS_CODED_STATUS = (
    "CASE WHEN count(DISTINCT [status]) OVER g > 1 THEN 'Dead' ELSE status END"
)

DEDUP_RECORDS_AS_CODED = f"""
WITH RECURSIVE {_build_numbered_cte(
    f"SELECT *, missing_count + (name_original IS NULL)::int > 14 AS thin FROM ({build_missingness_sql()})", "thin, row_id"
)},
phase_1 AS (FROM phase_0 QUALIFY thin OR row_id = min(row_id) OVER (PARTITION BY name_original, {FIELDS})),
phase_2 AS (
    SELECT * REPLACE ({_AS_CODED_STATUS} AS status) FROM phase_1
    WINDOW g AS (PARTITION BY block_id, chip) QUALIFY turn = min(turn) OVER g
),
{components("chips", "phase_2", "block_id")},
judged AS (
    SELECT r.*, root, EXISTS (
        FROM phase_2 o WHERE o.block_id = r.block_id AND o.chip2 = r.chip AND o.row_id != r.row_id
    ) AS named
    FROM phase_2 r LEFT JOIN chips ON scope_id = block_id AND node = coalesce(chip, chip2)
),
phase_3 AS (
    FROM judged WINDOW g AS (PARTITION BY block_id, root)
    QUALIFY NOT named OR (bool_and(named) OVER g AND turn = min(turn) OVER g)
),
latest AS (
    FROM phase_3 QUALIFY chip IS NULL OR turn = max(turn) OVER (PARTITION BY block_id, postcode, status, chip IS NULL)
),
phase_4 AS (
    SELECT * REPLACE ({_AS_CODED_STATUS} AS status) FROM latest WINDOW g AS (PARTITION BY block_id, postcode)
    QUALIFY row_number() OVER (PARTITION BY block_id, postcode ORDER BY chip IS NOT NULL, turn) = 1
)
SELECT row_id, {CORE} FROM phase_4
"""

DEDUP_PHASE_EXPORTS = f"""
WITH RECURSIVE {phases()},
kept AS ({" UNION ALL ".join(f"SELECT {phase} AS phase, provider, status FROM phase_{phase}" for phase in range(5))}),
wanted AS (SELECT unnest(range(5))::int AS phase, provider FROM (SELECT DISTINCT provider FROM raw_records)),
counts AS (
    SELECT w.phase, w.provider, count(k.phase) AS rows_kept, count(*) FILTER (status = 'Dead') AS dead_rows
    FROM wanted w LEFT JOIN kept k ON k.phase = w.phase AND k.provider IS NOT DISTINCT FROM w.provider
    GROUP BY ALL
)
SELECT phase, provider, rows_kept,
    coalesce(lag(rows_kept) OVER (PARTITION BY provider ORDER BY phase) - rows_kept, 0) AS rows_removed, dead_rows
FROM counts
"""

DEDUP_COMPLETE_ROWS = f"""
SELECT min(row_id) AS row_id, is_sparse, count(*) AS copies,
    row_number() OVER (ORDER BY is_sparse, min(row_id)) AS new_position
FROM ({build_missingness_sql()}) r
GROUP BY {FIELDS}, is_sparse, CASE WHEN is_sparse THEN r.row_id END
"""

DEDUP_BY_CHIP = f"""
WITH {_FILE_ORDER_CTE}, {_build_chip_ctes("phase_0")}
SELECT row_id, {CORE}, merged_rows FROM step_2 WHERE row_id = into_id
"""

DEDUP_BY_SECOND_CHIP = f"""
WITH RECURSIVE {_FILE_ORDER_CTE}, {_build_second_chip_ctes("phase_0")},
sizes AS (SELECT scope_id AS block_id, root, count(*) AS n_chips FROM chips GROUP BY ALL)
SELECT row_id, {CORE}, merged_rows, coalesce(n_chips, 0) AS n_chips
FROM step_3 LEFT JOIN sizes USING (block_id, root) WHERE row_id = into_id
"""

DEDUP_BY_POSTCODE = f"""
WITH {_FILE_ORDER_CTE}, {_build_postcode_ctes("phase_0")}
SELECT row_id, {CORE}, merged_rows FROM step_4 WHERE row_id = into_id
"""

EXPAND_SECOND_CHIPS = f"""
SELECT row_id, false AS is_alias, chip AS match_chip, {BLOCK}, status FROM raw_records
UNION ALL SELECT row_id, true, chip2, {BLOCK}, status FROM raw_records WHERE chip2 IS NOT NULL
"""

DROP_ALIASED_RECORDS = f"""
WITH {_FILE_ORDER_CTE}
SELECT row_id, {CORE} FROM phase_0 r
WHERE NOT EXISTS (FROM phase_0 o WHERE o.block_id = r.block_id AND o.chip2 = r.chip AND o.row_id != r.row_id)
"""

KEEP_LAST_PER_POSTCODE = f"""
SELECT row_id, {CORE}, count(*) OVER g AS group_rows FROM raw_records WHERE chip IS NOT NULL
WINDOW g AS (PARTITION BY {BLOCK}, postcode, status) QUALIFY row_id = max(row_id) OVER g
"""
