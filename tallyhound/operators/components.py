"""Connected components of a graph of identifiers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhound.operators.joins import lookup_join, skew_join, with_group_aggregate
from tallyhound.session import get_max_rows_per_task
from tallyhound.storage import checkpoint, releasing_scratch, new_scratch_path
from tallyhound.tables import save_table

Batches = Iterator[pa.RecordBatch]


@releasing_scratch()
def connected_components(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``(*scope, node, component)`` for every node that ``links`` connects to another node.

    ``links`` is an edge list with string, binary or integer ``src`` and ``dst`` columns. Direction and duplicates
    are ignored, and each scope is a separate graph. ``component`` is the smallest node in the component.

    A scope whose links fit in one task is labelled directly. Larger scopes are first reduced by randomised
    contraction (Bögeholz, Brand and Todor 2020). Each iteration removes a constant fraction of their nodes
    regardless of graph topology, so the number of iterations is logarithmic.
    """
    folder = new_scratch_path(links.sparkSession, "components")
    return checkpoint(
        _label_components(
            checkpoint(_deduplicate_links(links, scope)), scope, folder, step=0
        )
    )


def _label_components(
    links: DataFrame, scope: Sequence[str], folder: str, step: int
) -> DataFrame:
    max_rows = get_max_rows_per_task(links.sparkSession)
    n_partitions = math.ceil(links.count() / max_rows)
    if n_partitions <= 1:
        return _label_within_partitions(links, scope, 1)
    if not scope:
        return _label_by_contraction(links, scope, folder, step)
    oversized_scopes = checkpoint(
        links.groupBy(*scope).count().filter(f"count > {max_rows}")
    )
    if oversized_scopes.isEmpty():
        return _label_within_partitions(links, scope, n_partitions)
    links_with_counts = lookup_join(
        links, oversized_scopes, scope, "left", spread_by=["src", "dst"]
    )
    small_scope_links = links_with_counts.filter("count IS NULL").drop("count")
    large_scope_links = save_table(
        links_with_counts.filter("count IS NOT NULL").drop("count"),
        folder,
        f"oversized_{step}",
    )
    return _label_within_partitions(small_scope_links, scope, n_partitions).unionByName(
        _label_by_contraction(large_scope_links, scope, folder, step)
    )


def _label_by_contraction(
    links: DataFrame, scope: Sequence[str], folder: str, step: int
) -> DataFrame:
    # Writing to tables resets Spark's size estimates, which would otherwise compound across iterations.
    parents = save_table(
        _choose_parents(links, scope, seed=step), folder, f"parents_{step}"
    )
    contracted_links = save_table(
        _contract_links(links, parents, scope), folder, f"links_{step}"
    )
    parent_labels = _label_components(
        contracted_links, scope, folder, step + 1
    ).withColumnRenamed("node", "parent")
    labels = skew_join(
        parents, parent_labels, ["parent", *scope], "left", spread_by=["node"]
    ).selectExpr(*scope, "node", "coalesce(component, parent) AS component")
    if step:
        return labels
    labels = save_table(labels, folder, "labels")
    relabelled = with_group_aggregate(
        labels, ["component", *scope], "min(node)", "smallest", spread_by=["node"]
    )
    return relabelled.selectExpr(*scope, "node", "smallest AS component")


def _deduplicate_links(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    ordered_endpoints = ["least(src, dst) AS src", "greatest(src, dst) AS dst"]
    return links.filter("src != dst").selectExpr(*scope, *ordered_endpoints).distinct()


def _choose_parents(links: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Assign each node a parent: the node with the lowest seeded hash among itself and its neighbours."""
    candidates = links.selectExpr(
        "*", f"if(xxhash64({seed}, src) <= xxhash64({seed}, dst), src, dst) AS choice"
    )
    return (
        candidates.selectExpr(*scope, "explode(array(src, dst)) AS node", "choice")
        .groupBy("node", *scope)
        .agg(
            expr(f"min_by(choice, struct(xxhash64({seed}, choice), choice)) AS parent")
        )
    )


def _contract_links(
    links: DataFrame, parents: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each endpoint with its parent, dropping the resulting self-loops and duplicates."""
    joined = links
    for endpoint in ("src", "dst"):
        endpoint_parents = parents.withColumnsRenamed(
            {"node": endpoint, "parent": f"{endpoint}_parent"}
        )
        joined = skew_join(
            joined,
            endpoint_parents,
            [endpoint, *scope],
            spread_by=["src", "dst"],
            key_source=links,
        )
    return _deduplicate_links(
        joined.selectExpr(*scope, "src_parent AS src", "dst_parent AS dst"), scope
    )


def _label_within_partitions(
    links: DataFrame, scope: Sequence[str], n_partitions: int
) -> DataFrame:
    schema = links.selectExpr(*scope, "src AS node", "src AS component").schema
    keyed_links = links.selectExpr(
        "*", f"to_json(struct({', '.join(scope)})) AS scope_name"
    )
    return keyed_links.repartition(n_partitions, "scope_name").mapInArrow(
        _make_partition_labeller(list(scope)), schema
    )


def _make_partition_labeller(scope: list[str]) -> Callable[[Batches], Batches]:
    """Return a function that runs union-find on one partition, which must hold complete, size-checked scopes."""

    def label_partition(batches: Batches) -> Batches:
        batches = list(batches)
        if not batches:
            return
        links = pa.Table.from_batches(batches)
        scope_cols = [*scope, "scope_name"]
        endpoints = pa.concat_tables(
            [
                links.select([*scope_cols, endpoint]).rename_columns(
                    [*scope_cols, "node"]
                )
                for endpoint in ("src", "dst")
            ]
        )
        scope_ranks, node_ranks = (
            pc.rank(endpoints[name], tiebreaker="dense")
            for name in ("scope_name", "node")
        )
        ranks = scope_ranks.to_numpy() * (len(endpoints) + 1) + node_ranks.to_numpy()
        _, first_indices, node_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints.take(first_indices).select([*scope, "node"])

        src, dst = np.split(node_ids, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield from nodes.append_column(
            "component", nodes["node"].take(root)
        ).to_batches()

    return label_partition
