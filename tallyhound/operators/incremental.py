"""Incremental deduplication. State is stored as keyed entries, so new records recompute only what they can affect.

Entries are looked up by ``kind``, ``place`` and block:

* 'label', keyed by chip: the component that second chips link it to, if the component ID differs from the chip's anchor.
* 'member', keyed by component: the merged rows of each of its anchors. An unlinked anchor is its own component.
* 'hosted', keyed by postcode: the chipless animals in that postcode, and the host (the record they merge into).
* 'apart', keyed by postcode: the remaining chipped animals in that postcode, which all survive.

Labels map new records to the affected components, and only those components are recomputed. This also handles
component splits, such as when an earlier record replaces the one that provided a link. Changed animals are then merged
with the 'hosted' entries of their postcodes. 'apart' entries are fetched only where a host was removed, so a large
postcode is rarely read. The same entries resolve any record to its survivor.

All rules apply within a block, so non-skewed blocks are shuffled once and then processed within their partitions. Only
hot blocks are reshuffled at each step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhound.functions.fields import DEAD
from tallyhound.functions.names import format_identifier_list
from tallyhound.operators import dedup
from tallyhound.operators.joins import (
    GroupedRows,
    partition_groups,
    lookup_join,
    lookup_join_materialized,
)
from tallyhound.operators.merging import (
    NO_AGGREGATES,
    Aggregates,
    keep_first,
    merge_records,
)
from tallyhound.sources.changelog import DELETED, ChangeLogTable
from tallyhound.storage import checkpoint

LOOKUP_KEY = ("place", "kind", "block")
ENTRY_KEY = ("anchor", *LOOKUP_KEY)
# Filtering explicitly on the kinds that can survive lets a scan skip the others.
SURVIVING_KINDS = ("hosted", "apart")
IS_SURVIVOR = f"kind IN {SURVIVING_KINDS} AND survives"
# Unless chips are linked, an entry's key can be derived from its chip or postcode and need not be stored.
DEFAULT_KEY_EXPRS = {
    "anchor": dedup.ANCHOR_OF_ROW,
    "place": f"if(kind IN {SURVIVING_KINDS}, postcode, anchor)",
}
# All survivor fields of an entry, except the block.
SURVIVOR_STRUCT = (
    "struct(row_id, provider, chip, chip2, postcode, final_status AS status)"
)
_IS_CHIP = "endswith(anchor, 'c')"


def build_initial_entries(rows: DataFrame) -> list[GroupedRows]:
    """Build the entries for match rows. Survivors are flagged by ``survives`` and carry their ``final_status``."""
    subsets = []
    for subset, members, animals in _link_components(
        partition_groups(rows, ["block"]), rows.columns
    ):
        entries = _union_by_name(
            _build_component_entries(members),
            _build_postcode_entries(animals, subset).selectExpr(
                "*", "postcode AS place"
            ),
        )
        subsets.append(
            replace(
                subset,
                rows=entries.selectExpr(
                    "*", f"if(false, {SURVIVOR_STRUCT}, NULL) AS replaced"
                ),
            )
        )
    return subsets


def compute_entry_changes(rows: DataFrame, store: ChangeLogTable) -> DataFrame:
    """Compute the entry inserts, updates and deletes for new match rows, with previous survivors in ``replaced``."""
    columns = [*rows.columns, "anchor"]
    affected = _find_affected_components(rows, store)
    fetched = _fetch_entries(store, affected, "member", "component").selectExpr(
        *columns, "place AS component"
    )
    subsets = partition_groups(_union_by_name(fetched, rows), ["block"])
    subsets = [
        replace(subset, rows=subset.store(subset.rows)) if subset.tasks else subset
        for subset in subsets
    ]

    changes, states = [], []
    for subset, members, animals in _link_components(subsets, rows.columns):
        old_members = subset.rows.filter("component IS NOT NULL")
        changes.append(
            _diff_entries(
                _build_component_entries(old_members),
                _build_component_entries(members),
                ENTRY_KEY,
            )
        )
        states.append(_diff_states(_merge_members(old_members), animals))
    return _union_by_name(
        *changes, *_compute_postcode_changes(checkpoint(_union_by_name(*states)), store)
    )


def _diff_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new states of each changed animal. ``was`` is true for the old state."""
    combined = _union_by_name(
        old.selectExpr("*", "true AS was"), new.selectExpr("*", "false AS was")
    )
    compared = combined.groupBy(new.columns).agg(
        expr("if(min(was) = max(was), min(was), NULL) AS was")
    )
    return compared.filter("was IS NOT NULL")


def _compute_postcode_changes(
    states: DataFrame, store: ChangeLogTable
) -> Iterator[DataFrame]:
    """Yield changes to 'hosted' and 'apart' entries from the old (``was``) and new states of recomputed animals."""
    columns = states.drop("was").columns
    hosted = _fetch_entries(store, states, "hosted", "postcode")
    chipped = _union_by_name(hosted.filter("survives"), states).filter(
        "chip IS NOT NULL"
    )
    host_flags = chipped.groupBy(*dedup.LOCALITY, "row_id").agg(
        expr("bool_or(survives) AND every(was) AS has_gone")
    )
    stored_entries = hosted.unionByName(
        _fetch_entries(store, host_flags.filter("has_gone"), "apart", "postcode")
    )

    # An animal without a 'hosted' entry must have an 'apart' entry, which can be inferred without reading the store.
    as_apart = states.selectExpr(
        "*", "'apart' AS kind", "true AS survives", "status AS final_status"
    )
    candidates = _union_by_name(
        stored_entries.select(*columns, "kind", "survives", "final_status"), as_apart
    )
    candidates = candidates.selectExpr(
        "* EXCEPT (was)", "was IS TRUE AS is_redone", "was IS FALSE AS is_new"
    )
    animal_key = ["anchor", *dedup.LOCALITY]
    aggregates = {"is_redone": "bool_or(is_redone)"}
    for subset in partition_groups(candidates, dedup.LOCALITY):
        deduped = subset.store(
            keep_first(
                subset.rows, [*animal_key, "is_new"], ["kind = 'apart'"], aggregates
            )
        )
        new = _build_postcode_entries(
            deduped.filter("NOT is_redone").select(columns), subset
        )
        old = deduped.filter("NOT is_new").selectExpr(
            *new.columns, f"if(survives, {SURVIVOR_STRUCT}, NULL) AS replaced"
        )
        changes = _diff_entries(
            old, new, [*animal_key, "kind"], {"replaced": "max(replaced)"}
        )
        yield changes.selectExpr("*", "postcode AS place")


def _diff_entries(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    aggregates: Aggregates = NO_AGGREGATES,
) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old entries into the new ones."""
    payload = f"struct({', '.join(name for name in new.columns if name not in keys)})"
    combined = _union_by_name(
        new.selectExpr("*", f"false AS {DELETED}"),
        old.selectExpr("*", f"true AS {DELETED}"),
    )
    aggregates = {
        "is_changed": f"count(*) = 1 OR min({payload}) != max({payload})",
        **aggregates,
    }
    compared = keep_first(
        combined.selectExpr("*", "true AS is_changed"), keys, [DELETED], aggregates
    )
    return compared.filter("is_changed").drop("is_changed")


def with_survivor(rows: DataFrame, store: ChangeLogTable) -> DataFrame:
    """Add each match row's stored ``survivor``, or null if the store has no matching animal.

    Rows are looked up by chip, falling back to second chip and then postcode. Only the required entries are read, all
    from the same table version, so a delivery can be merged concurrently.
    """
    before = store.next_version()
    join_options = {"spread_by": ["row_id"]}
    anchored = checkpoint(dedup.with_anchor(rows))
    labels = _fetch_entries(
        store, anchored.filter(_IS_CHIP), "label", "anchor", before
    ).select(*dedup.ANCHOR, "component")
    labeled = lookup_join_materialized(
        anchored, labels, dedup.ANCHOR, "left", **join_options
    )
    labeled = checkpoint(
        labeled.withColumn("component", expr("coalesce(component, anchor)"))
    )

    members = _fetch_entries(
        store, labeled.filter(_IS_CHIP), "member", "component", before
    )
    animals = merge_records(members, ["place", "block"], dedup.BEST_IDENTIFIED_FIRST)
    animals = animals.withColumn("final_status", col("status"))
    animals = animals.selectExpr(
        "place AS component", "block", f"{SURVIVOR_STRUCT} AS animal"
    )
    resolved = lookup_join(
        labeled, animals, dedup.COMPONENT, "left", **join_options
    ).selectExpr(
        "*",
        f"if({_IS_CHIP}, animal.postcode, postcode) AS home",
        f"animal IS NULL AND {_IS_CHIP} AS is_unknown",
    )
    resolved = checkpoint(resolved)

    hosted = _fetch_entries(
        store, resolved.filter("NOT is_unknown"), "hosted", "home", before
    )
    hosts = hosted.filter("survives").selectExpr(
        "place AS home", "block", f"{SURVIVOR_STRUCT} AS host"
    )
    survivor = "if(NOT is_unknown AND (animal.chip IS NULL OR animal.row_id = host.row_id), host, animal) AS survivor"
    return lookup_join_materialized(
        resolved, hosts, ["home", "block"], "left", **join_options
    ).selectExpr(*rows.columns, survivor)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _with_lookup_key(rows: DataFrame, kind: str, place_col: str) -> DataFrame:
    return rows.selectExpr("*", f"'{kind}' AS kind", f"{place_col} AS place")


def _fetch_entries(
    store: ChangeLogTable,
    rows: DataFrame,
    kind: str,
    place_col: str,
    before: int | None = None,
) -> DataFrame:
    """Fetch entries of one kind by ``place_col``. Each kind is fetched once, so no delivery reads the store twice."""
    return store.find(
        _with_lookup_key(rows, kind, place_col), before=before, group=kind
    )


def _find_affected_components(rows: DataFrame, store: ChangeLogTable) -> DataFrame:
    """Return candidate component keys for the rows. A labeled anchor is not a component ID, so matches no members."""
    anchors_expr = "explode(array_compact(array(anchor, concat(chip2, 'c')))) AS anchor"
    anchors = dedup.with_anchor(rows).selectExpr("block", anchors_expr)
    labels = _fetch_entries(store, anchors.filter(_IS_CHIP), "label", "anchor").select(
        *dedup.COMPONENT
    )
    return labels.unionByName(anchors.withColumnRenamed("anchor", "component"))


def _link_components(
    shares: Sequence[GroupedRows], columns: Sequence[str]
) -> Iterator[tuple[GroupedRows, DataFrame, DataFrame]]:
    """Run phases 1 to 3. Yield each subset, one row per anchor with its ``component``, and one row per component."""
    merged_anchors = [
        subset.store(dedup.merge_same_anchor(subset.rows.select(*columns)))
        for subset in shares
    ]
    labels = dedup.find_chip_components(_union_by_name(*merged_anchors))
    for subset, anchors in zip(shares, merged_anchors):
        linked = subset.store(
            dedup.with_component(anchors, labels.filter(subset.condition)).drop(
                "is_linked"
            )
        )
        unlinked = anchors.filter("NOT is_linked").drop("is_linked")
        members = unlinked.selectExpr("*", "anchor AS component").unionByName(linked)
        yield subset, members, unlinked.unionByName(_merge_members(linked))


def _merge_members(members: DataFrame) -> DataFrame:
    return merge_records(members, dedup.COMPONENT, dedup.BEST_IDENTIFIED_FIRST).drop(
        "component"
    )


def _build_component_entries(members: DataFrame) -> DataFrame:
    anchors_expr = "explode(array(concat(chip, 'c'), concat(chip2, 'c'))) AS anchor"
    labels = (
        members.filter("chip != chip2")
        .selectExpr("block", anchors_expr, "component")
        .filter("anchor != component")
    )
    member_entries = _with_lookup_key(members, "member", "component").drop("component")
    return _union_by_name(
        member_entries, _with_lookup_key(labels.distinct(), "label", "anchor")
    )


def _build_postcode_entries(animals: DataFrame, share: GroupedRows) -> DataFrame:
    """Run phase 4 on the animals in one subset, flagging survivors without dropping any rows."""
    return (_with_hosts_by_window if share.tasks else _with_hosts_by_join)(
        animals
    ).selectExpr(
        *animals.columns,
        "if(is_host OR chip IS NULL, 'hosted', 'apart') AS kind",
        "coalesce(is_host, chip IS NOT NULL) AS survives",
        f"if(status != of_guests, '{DEAD}', coalesce(status, of_guests)) AS final_status",
    )


def _with_hosts_by_window(animals: DataFrame) -> DataFrame:
    """Set ``is_host`` and ``of_guests`` (chipless animals' merged status) on each locality's host; null elsewhere."""
    locality_window = f"PARTITION BY {format_identifier_list(dedup.LOCALITY)} ORDER BY {', '.join(dedup.CHIPPED_FIRST)}"
    unbounded_window = (
        f"{locality_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked = animals.selectExpr(
        "*",
        f"if(row_number() OVER ({locality_window}) = 1, true, NULL) AS is_host",
        *(
            f"{agg}(nvl2(chip, NULL, status)) OVER ({unbounded_window}) AS {agg}_status"
            for agg in ("min", "max")
        ),
    )
    return ranked.selectExpr(
        "*",
        f"if(is_host, if(min_status != max_status, '{DEAD}', min_status), NULL) AS of_guests",
    )


def _with_hosts_by_join(animals: DataFrame) -> DataFrame:
    """Like ``_with_hosts_by_window``, but select the host by aggregation, so a hot postcode adds no extra cost."""
    candidates = animals.selectExpr(
        "anchor",
        *dedup.LOCALITY,
        *dedup.FIRST,
        "chip",
        "nvl2(chip, NULL, status) AS status",
    )
    hosts = merge_records(candidates, dedup.LOCALITY, dedup.CHIPPED_FIRST)
    hosts = hosts.selectExpr(*dedup.ANCHOR, "status AS of_guests", "true AS is_host")
    return animals.join(hosts.hint("merge"), list(dedup.ANCHOR), "left")
