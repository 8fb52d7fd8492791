"""Rule-based deduplication of match rows, in four phases.

1. Drop exact duplicates of non-sparse records. Sparse records are kept because they can match by chance.
2. Merge rows with the same block and chip.
3. Transitively merge rows in a block that share a chip in either chip column.
4. Merge unchipped rows into a matching row with the same postcode. Distinct chips never merge in this phase.

A merge keeps the first row, non-sparse before sparse and then by ``row_id``, and reconciles its status.
Each phase can be run independently; ``deduplicate`` produces the result of all four in fewer passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallyhound.functions.names import format_identifier_list, quoted
from tallyhound.operators.components import connected_components
from tallyhound.operators.joins import (
    partition_groups,
    split_by_bloom_filter,
    split_hot_keys,
)
from tallyhound.operators.merging import (
    NO_AGGREGATES,
    Aggregates,
    keep_first,
    merge_records,
)
from tallyhound.storage import checkpoint

FIRST = ("is_sparse", "row_id")
CHIPPED_FIRST = ("chip IS NULL", *FIRST)
BEST_IDENTIFIED_FIRST = ("chip IS NULL", "chip2 IS NULL", *FIRST)

# Put the high-cardinality column first in each key: Spark's fast sort prefix comparison uses only that column.
IDENTITY = ("chip", "block")
LOCALITY = ("postcode", "block")
ANCHOR = ("anchor", "block")
COMPONENT = ("component", "block")
COPY_KEY = ("fingerprint", "if(is_sparse, row_id, NULL)")

# The anchor is a row's match key within its block: a chip, falling back to the postcode. A one-letter
# suffix marks the type so that chips and postcodes cannot collide.
ANCHOR_OF_ROW = (
    "coalesce(concat(coalesce(chip, chip2), 'c'), concat(postcode, 'p'), '')"
)
_HAS_IDENTIFIER = "coalesce(chip, chip2) IS NOT NULL"
_SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def drop_exact_copies(
    rows: DataFrame, tallies: Aggregates = NO_AGGREGATES
) -> DataFrame:
    """Phase 1: deduplicate non-sparse rows by ``fingerprint``, keeping the first.

    Rows with a unique ``checksum`` skip the shuffle. The input is read three times, so it should be a plain scan.
    """
    # Filtering on is_sparse would reference every field, and Spark would infer a constraint per alias combination.
    checksum_counts = rows.groupBy("checksum").agg(
        expr("count_if(is_sparse IS NOT TRUE) AS n_filled")
    )
    duplicate_checksums = checkpoint(
        checksum_counts.filter("n_filled > 1").select("checksum")
    )
    candidates, non_candidates = split_by_bloom_filter(
        rows, duplicate_checksums, ["checksum"]
    )
    deduplicated = keep_first(candidates.drop("checksum"), COPY_KEY, FIRST, tallies)
    return deduplicated.unionByName(non_candidates.drop("checksum")).drop("fingerprint")


def merge_same_chip(rows: DataFrame, tallies: Aggregates = NO_AGGREGATES) -> DataFrame:
    """Phase 2: merge rows with the same block and chip. Unchipped rows skip the shuffle."""
    merged = merge_records(rows.filter("chip IS NOT NULL"), IDENTITY, FIRST, tallies)
    return merged.unionByName(rows.filter("chip IS NULL"))


def merge_linked_chips(
    rows: DataFrame, tallies: Aggregates = NO_AGGREGATES
) -> DataFrame:
    """Phase 3: merge rows in a block that are connected through ``chip`` and ``chip2``.

    The survivor is chosen by presence of ``chip``, then presence of ``chip2``, then ``FIRST`` order. Adds
    ``n_chips``, the number of distinct chips in the merged rows.
    """
    labels = find_chip_components(rows)
    chip_counts = labels.groupBy(*COMPONENT).agg(count("*").alias("n_chips"))
    groups = checkpoint(
        merge_same_anchor(rows.filter(_HAS_IDENTIFIER), tallies, BEST_IDENTIFIED_FIRST)
    )
    linked = merge_components(groups, labels, tallies).join(
        chip_counts, list(COMPONENT)
    )
    unlinked = groups.filter("NOT is_linked").selectExpr("*", "1L AS n_chips")
    merged = linked.drop("component").unionByName(unlinked).drop("anchor", "is_linked")
    return merged.unionByName(
        rows.filter(f"NOT {_HAS_IDENTIFIER}").selectExpr("*", "0L AS n_chips")
    )


def merge_same_postcode(
    rows: DataFrame, tallies: Aggregates = NO_AGGREGATES
) -> DataFrame:
    """Phase 4: per block and postcode, merge unchipped rows into the first chipped row, or together if none exists."""
    splits = partition_groups(rows, LOCALITY)
    regular_rows, *hot_key_rows = (
        merge_records(split.rows, [*LOCALITY, "chip"], FIRST, tallies)
        for split in splits
    )
    merged = _merge_single_stage(regular_rows, tallies)
    return (
        merged.unionByName(_merge_two_stage(checkpoint(*hot_key_rows), tallies))
        if hot_key_rows
        else merged
    )


def deduplicate(rows: DataFrame, tallies: Aggregates = NO_AGGREGATES) -> DataFrame:
    """Return the surviving rows after all four phases. Only the first shuffle processes the full input."""
    return merge_anchors(checkpoint(merge_same_anchor(rows, tallies)), tallies)


def with_anchor(rows: DataFrame) -> DataFrame:
    """Add the ``anchor`` match key. Rows with the same block and anchor always resolve to the same animal."""
    return rows.selectExpr("*", f"{ANCHOR_OF_ROW} AS anchor")


def merge_same_anchor(
    rows: DataFrame,
    tallies: Aggregates = NO_AGGREGATES,
    order_by: Sequence[str] = CHIPPED_FIRST,
) -> DataFrame:
    """Add ``anchor`` and apply, in one aggregation, every merge that does not depend on other groups.

    This covers all of phase 2, phase 3 for rows with only ``chip2``, and phase 4 among rows with neither
    chip. Exact duplicates share an anchor, so phase 1 is also covered without comparing full records.

    A row with two chips also emits a placeholder (``is_mention``) keyed on ``chip2``, with null status and tallies.
    This flags groups that may be linked to another (``is_linked``), so the many others can skip the rest of phase 3.
    """
    exploded = (
        rows.selectExpr("*", "coalesce(chip != chip2, false) AS is_linked")
        .selectExpr(
            "*",
            "explode_outer(if(is_linked, array(false, true), array(false))) AS is_mention",
        )
        .selectExpr(
            "*", f"if(is_mention, concat(chip2, 'c'), {ANCHOR_OF_ROW}) AS anchor"
        )
    )
    exploded = _nullify_where(exploded, "is_mention", ["status", *tallies])
    groups = merge_records(
        exploded,
        ANCHOR,
        ["is_mention", *order_by],
        {**tallies, "is_linked": "bool_or(is_linked)"},
    )
    return groups.filter("NOT is_mention").drop("is_mention")


def merge_anchors(groups: DataFrame, tallies: Aggregates = NO_AGGREGATES) -> DataFrame:
    """Complete phases 3 and 4 on the materialised output of ``merge_same_anchor``."""
    linked = checkpoint(
        merge_components(groups, find_chip_components(groups), tallies).drop(
            "component"
        )
    )
    return _merge_into_hosts(
        groups.filter("NOT is_linked").unionByName(linked).drop("anchor", "is_linked"),
        tallies,
    )


def find_chip_components(rows: DataFrame) -> DataFrame:
    """Return ``(block, anchor, component)`` for every chip that a row links to another chip in its block."""
    links = rows.selectExpr(
        "block", "concat(chip, 'c') AS src", "concat(chip2, 'c') AS dst"
    )
    return connected_components(links, ["block"]).withColumnRenamed("node", "anchor")


def with_component(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the potentially linked groups with their ``component``, defaulting to the anchor if unlabelled."""
    labelled = groups.filter("is_linked").join(labels, list(ANCHOR), "left")
    return labelled.withColumn("component", expr("coalesce(component, anchor)"))


def merge_components(
    groups: DataFrame, labels: DataFrame, tallies: Aggregates = NO_AGGREGATES
) -> DataFrame:
    """Merge the potentially linked groups into one row per component from ``find_chip_components``."""
    return merge_records(
        with_component(groups, labels), COMPONENT, BEST_IDENTIFIED_FIRST, tallies
    )


def _nullify_where(
    rows: DataFrame, condition: str, columns: Sequence[str]
) -> DataFrame:
    return rows.withColumns(
        {name: expr(f"if({condition}, NULL, {quoted(name)})") for name in columns}
    )


def _merge_into_hosts(rows: DataFrame, tallies: Aggregates) -> DataFrame:
    """Merge each locality's unchipped rows into its first chipped row (the host), or together if none exists.

    Unless it is a hot key, a locality is shuffled once, with host selection and merging in the same task.
    """
    regular_rows, hot_key_rows = split_hot_keys(rows, LOCALITY)
    return _merge_single_stage(regular_rows, tallies).unionByName(
        _merge_two_stage(hot_key_rows, tallies)
    )


def _merge_single_stage(rows: DataFrame, tallies: Aggregates) -> DataFrame:
    host_id_expr = f"first(row_id) OVER (PARTITION BY {format_identifier_list(LOCALITY)} ORDER BY {', '.join(CHIPPED_FIRST)} {_SO_FAR})"
    rows_with_host = rows.selectExpr(
        "*", f"if(chip IS NULL, {host_id_expr}, row_id) AS host"
    )
    return merge_records(
        rows_with_host, ["host", *LOCALITY], CHIPPED_FIRST, tallies
    ).drop("host")


def _merge_two_stage(rows: DataFrame, tallies: Aggregates) -> DataFrame:
    """Implement ``_merge_into_hosts`` for localities that are too large for a single task.

    The first stage nulls the payload columns of chipped rows, so it aggregates only the unchipped rows under
    their host's ``row_id``. The second stage merges that aggregate into the host row by ``row_id``.
    """
    payload_cols = [
        name for name in rows.columns if name not in (*LOCALITY, *FIRST, "chip")
    ]
    masked = _nullify_where(
        rows.selectExpr("*", "chip IS NULL AS is_guest"), "NOT is_guest", payload_cols
    )
    aggregated = merge_records(
        masked, LOCALITY, CHIPPED_FIRST, {**tallies, "is_guest": "bool_or(is_guest)"}
    )
    chipped = rows.filter("chip IS NOT NULL").selectExpr("*", "false AS is_guest")
    combined = chipped.unionByName(aggregated.filter("is_guest"))
    return merge_records(combined, ["row_id"], ["is_guest"], tallies).drop("is_guest")
