"""Legacy ("as coded") deduplication rules, used to produce earlier population figures.

They are retained for comparison with those figures, and differ from ``dedup`` as follows:

* a null status conflicts with a non-null status, and so resolves to Dead;
* null chips match each other in phase 2, across postcodes;
* phase 3 drops a row without propagating its status;
* phase 4 merges rows with different chips, and prefers the chipless row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tallyhound.functions.fields import DEAD
from tallyhound.operators.dedup import (
    ANCHOR,
    FIRST,
    IDENTITY,
    LOCALITY,
    find_chip_components,
    with_anchor,
)
from tallyhound.operators.merging import keep_first, keep_last
from tallyhound.operators.ranking import with_row_number
from tallyhound.storage import checkpoint

_STATUS_COUNTING_NULL = {
    "status": f"if(min(status) != max(status) OR count(status) BETWEEN 1 AND count(*) - 1, '{DEAD}', min(status))"
}


def merge_same_chip(rows: DataFrame) -> DataFrame:
    """Phase 2: merge rows with the same block and chip, including null chips. This also merges exact duplicates."""
    return keep_first(rows, IDENTITY, FIRST, _STATUS_COUNTING_NULL)


def drop_second_chips(rows: DataFrame) -> DataFrame:
    """Phase 3: drop rows whose chip is another row's second chip. The input must be unique by block and chip.

    Rows that reference each other in a cycle would all be dropped, so the first row of such a cycle is kept.
    """
    referrers = rows.filter("chip2 IS NOT NULL AND NOT chip <=> chip2")
    aliases = referrers.selectExpr(
        "chip2 AS chip", "block", "true AS is_named"
    ).distinct()
    flagged = referrers.filter("chip IS NOT NULL").join(aliases, list(IDENTITY), "left")
    flagged = flagged.unionByName(
        referrers.filter("chip IS NULL"), allowMissingColumns=True
    )
    # Any component that is not a pure cycle has a referring row that no other row references.
    cycle_survivors = (
        with_anchor(flagged)
        .join(find_chip_components(referrers), list(ANCHOR))
        .groupBy("component", "block")
        .agg(
            expr("min_by(chip, struct(is_sparse, row_id)) AS chip"),
            expr("count(is_named) = count(*) AS is_ring"),
        )
        .filter("is_ring")
    )
    keys_to_drop = aliases.join(cycle_survivors, list(IDENTITY), "left_anti")
    return rows.join(keys_to_drop, list(IDENTITY), "left_anti")


def merge_same_postcode(rows: DataFrame) -> DataFrame:
    """Phase 4: keep the last chipped row per locality and status, then merge each locality into one row."""
    # Phase 2 left one chipless row per block, so the first step cannot drop it.
    latest = keep_last(rows, [*LOCALITY, "status", "chip IS NULL"], FIRST)
    return keep_first(
        latest, LOCALITY, ["chip IS NOT NULL", *FIRST], _STATUS_COUNTING_NULL
    )


def deduplicate(rows: DataFrame) -> DataFrame:
    """Run all four phases and return the surviving rows."""
    return merge_same_postcode(drop_second_chips(checkpoint(merge_same_chip(rows))))


def audit_trailing_cut(rows: DataFrame) -> DataFrame:
    """Identify the records lost by the append-and-truncate implementation of phase 3.

    That implementation takes the first row per block and chip, appends a copy of each row keyed by its second
    chip, keeps the last entry per block and chip, and truncates as many trailing entries as it appended. When
    copies share a key, fewer remain than are truncated, so unrelated records are dropped from the end.

    Returns the initial rows with an ``outcome`` of 'replaced' (by a copy), 'cut' or 'kept'.
    """
    initial_rows = checkpoint(
        keep_first(
            rows.select("row_id", "block", "chip", "chip2"), IDENTITY, ["row_id"]
        )
    )
    copy_counts = (
        initial_rows.filter("chip2 IS NOT NULL")
        .groupBy(expr("chip2 AS chip"), "block")
        .count()
    )
    excess_count = copy_counts.selectExpr("coalesce(sum(count - 1), 0)").first()[0]
    entries = checkpoint(
        initial_rows.join(copy_counts, list(IDENTITY), "left").selectExpr(
            "row_id", "chip", "chip2", "count IS NOT NULL AS is_replaced"
        )
    )
    # Bitwise NOT reverses the sort order and cannot overflow.
    ranked_desc = with_row_number(
        entries.filter("NOT is_replaced").selectExpr("~row_id AS reversed"),
        ["reversed"],
    )
    cutoff_id = (
        ranked_desc.filter(f"position <= {excess_count}")
        .selectExpr("min(~reversed)")
        .scalar()
    )
    outcome = (
        when(col("is_replaced"), "replaced")
        .when(col("row_id") >= cutoff_id, "cut")
        .otherwise("kept")
    )
    return entries.withColumn("outcome", outcome).drop("is_replaced")
