"""Record-level deduplication lineage and overlap between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhound.operators.categories import assign_level_codes
from tallyhound.operators.dedup import (
    ANCHOR,
    CHIPPED_FIRST,
    COMPONENT,
    LOCALITY,
    find_chip_components,
    deduplicate,
    merge_components,
    merge_same_anchor,
    with_anchor,
    with_component,
)
from tallyhound.operators.joins import lookup_join, skew_join, with_group_aggregate
from tallyhound.operators.merging import ROW_COUNT_AGGREGATE, with_merged_row_count
from tallyhound.operators.tabulation import build_level_grid
from tallyhound.storage import checkpoint

_WORD_BITS = 64


def trace_record_lineage(rows: DataFrame) -> DataFrame:
    """Trace fingerprinted match rows through the four deduplication phases.

    Returns ``row_id``; ``removed_in`` and ``merged_into``, the phase that removed the row and the row it was
    merged into, both null for a survivor; ``survivor_id``, the final surviving row; and
    ``animal_rows``, the number of rows that resolve to that survivor.

    Rows with the same anchor have the same downstream lineage, so it is computed once per anchor.
    """
    rows = checkpoint(rows.drop("checksum"))
    with_first_copy = with_group_aggregate(
        rows, ["fingerprint"], "min(row_id)", "first_copy_id", spread_by=["row_id"]
    )
    lineage = _trace_anchor_lineage(rows.drop("fingerprint"))
    traced = skew_join(
        with_anchor(with_first_copy),
        lineage,
        ANCHOR,
        spread_by=["row_id"],
        key_source=with_anchor(rows),
    )
    merge_step_expr = """CASE
        WHEN row_id != first_copy_id AND NOT is_sparse THEN struct(1 AS phase, first_copy_id AS target)
        WHEN row_id != anchor_head_id AND chip IS NOT NULL THEN struct(2 AS phase, anchor_head_id AS target)
        WHEN row_id != linked_head_id AND coalesce(chip, chip2) IS NOT NULL
            THEN struct(3 AS phase, linked_head_id AS target)
        WHEN row_id != survivor_id THEN struct(4 AS phase, survivor_id AS target)
    END"""
    return traced.withColumn("step", expr(merge_step_expr)).selectExpr(
        "row_id",
        "step.phase AS removed_in",
        "step.target AS merged_into",
        "survivor_id",
        "animal_rows",
    )


def _trace_anchor_lineage(rows: DataFrame) -> DataFrame:
    """For each anchor, return the surviving row ID at the anchor, component and animal levels."""
    anchors = checkpoint(
        merge_same_anchor(with_merged_row_count(rows), ROW_COUNT_AGGREGATE)
    )
    labels = find_chip_components(anchors)
    linked = checkpoint(merge_components(anchors, labels, ROW_COUNT_AGGREGATE))
    representatives = anchors.filter("NOT is_linked").unionByName(
        linked, allowMissingColumns=True
    )

    sort_key = f"struct({', '.join(CHIPPED_FIRST)})"
    hosts = (
        representatives.groupBy(*LOCALITY)
        .agg(
            expr(f"min_by(row_id, {sort_key}) AS host_id"),
            expr(f"min_by(if(chip IS NULL, 0, merged_rows), {sort_key}) AS host_rows"),
            expr("sum(merged_rows) FILTER (WHERE chip IS NULL) AS guest_rows"),
        )
        .filter("guest_rows > 0")
    )
    lineage = skew_join(
        representatives, hosts, LOCALITY, "left", spread_by=["row_id"]
    ).selectExpr(
        *ANCHOR,
        "component",
        "row_id AS linked_head_id",
        "if(chip IS NULL, host_id, row_id) AS survivor_id",
        "if(chip IS NULL OR row_id = host_id, host_rows + guest_rows, merged_rows) AS animal_rows",
    )
    lineage = checkpoint(lineage)
    members = with_component(anchors, labels).selectExpr(
        *ANCHOR, "component", "row_id AS anchor_head_id"
    )
    component_lineage = lineage.filter("component IS NOT NULL").drop("anchor")
    linked_lineage = skew_join(
        members, component_lineage, COMPONENT, spread_by=["anchor"], key_source=labels
    )
    unlinked_lineage = lineage.filter("component IS NULL").selectExpr(
        "*", "linked_head_id AS anchor_head_id"
    )
    return unlinked_lineage.unionByName(linked_lineage).drop("component")


def provider_overlap(rows: DataFrame) -> DataFrame:
    """Count the animals that each ordered pair of providers has in common, from match rows with ``provider``.

    Returns ``provider_a``, ``provider_b``, ``shared_animals``, ``only_these`` (the shared animals that no
    other provider reports) and ``share_of_a`` (the shared animals as a fraction of the first provider's).

    Each row's provider is carried through deduplication as one bit of a bitmask. Animals are counted by bitmask, so
    provider pairs are generated once per distinct bitmask rather than per animal or record.
    """
    providers = assign_level_codes(
        checkpoint(rows.select("provider").distinct()), "provider", "code"
    )
    mask_cols = [
        f"providers_{index}" for index in range(providers.count() // _WORD_BITS + 1)
    ]
    encoded = lookup_join(
        rows, providers, ["provider"], "left", spread_by=["row_id"]
    ).selectExpr(
        "* EXCEPT (provider, code)",
        *[
            f"if(code div {_WORD_BITS} = {index}, shiftleft(1L, code % {_WORD_BITS}), 0L) AS {mask_col}"
            for index, mask_col in enumerate(mask_cols)
        ],
    )
    animals = deduplicate(
        encoded, {mask_col: f"bit_or({mask_col})" for mask_col in mask_cols}
    )
    is_member = f"getbit(array({', '.join(mask_cols)})[int(code div {_WORD_BITS})], code % {_WORD_BITS}) = 1"
    codes_expr = f"filter(sequence(1, {len(mask_cols) * _WORD_BITS - 1}), code -> {is_member}) AS codes"
    # Without the checkpoint, Spark would push a filter below the aggregation and decode every animal's bitmask.
    provider_sets = checkpoint(animals.groupBy(*mask_cols).count()).selectExpr(
        codes_expr, "count"
    )
    overlap_counts = (
        provider_sets.selectExpr("*", "explode(codes) AS code_a")
        .selectExpr("*", "explode(codes) AS code_b")
        .groupBy("code_a", "code_b")
        .agg(
            expr("sum(count) AS shared_animals"),
            expr(
                "sum(count) FILTER (WHERE size(codes) = if(code_a = code_b, 1, 2)) AS only_these"
            ),
        )
    )
    pairs = build_level_grid(
        providers.toDF("provider_a", "code_a"), providers.toDF("provider_b", "code_b")
    )
    pair_counts = pairs.join(overlap_counts, ["code_a", "code_b"], "left").fillna(
        0, ["shared_animals", "only_these"]
    )
    return pair_counts.selectExpr(
        "provider_a",
        "provider_b",
        "shared_animals",
        "only_these",
        "try_divide(shared_animals, max(shared_animals) OVER (PARTITION BY code_a)) AS share_of_a",
    )
