"""Shared helpers for near-duplicate search: partitioning into bounded tiles and grouping by connected component.

A search first assigns each item to blocking buckets, called *cells*, so that every near-duplicate pair shares
at least one. A cell too large for one task is split into shards, and each pair of its shards forms a *tile*.
A task emits only a spanning forest of its tile, so large duplicate clusters never produce all pairwise edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhound.llm.documents import Batches
from tallyhound.operators.components import connected_components
from tallyhound.operators.joins import lookup_join
from tallyhound.session import get_shuffle_partitions


def deal_tiles(items: DataFrame, shard_size: int) -> DataFrame:
    """Partition and sort rows with ``cell`` and ``node`` columns by tile, for use with ``iter_tiles``.

    Each shard holds up to about ``shard_size`` rows. The input is read twice, so pass a table scan or a checkpoint.
    """
    shard_counts_df = (
        items.groupBy("cell")
        .agg(expr(f"ceil(count(*) / {shard_size}) AS shards"))
        .filter("shards > 1")
    )
    tiled_df = (
        lookup_join(items, shard_counts_df, ["cell"], "left", spread_by=["node"])
        .withColumn("shards", expr("coalesce(shards, 1L)"))
        .selectExpr(
            "*",
            "pmod(xxhash64(node), shards) AS shard",
            "explode(sequence(0L, shards - 1)) AS other",
        )
        .selectExpr(
            *items.columns,
            "least(shard, other) * shards + greatest(shard, other) AS tile",
            "tinyint(sign(shard - other)) AS side",
        )
    )
    num_partitions = get_shuffle_partitions(items.sparkSession)
    return tiled_df.repartition(num_partitions, "cell", "tile").sortWithinPartitions(
        "cell", "tile"
    )


def split_batches_by_key(
    batches: Batches, key_cols: Sequence[str]
) -> Iterator[Batches]:
    """Split a batch stream sorted by the integer columns ``key_cols`` into one stream per distinct key."""

    def iter_key_slices() -> Batches:
        for batch in filter(len, batches):
            key_values = np.stack([batch[key].to_numpy() for key in key_cols])
            boundaries = (
                np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0))
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield batch.slice(start, end - start)

    for _, group in groupby(
        iter_key_slices(),
        lambda batch_slice: [batch_slice[key][0].as_py() for key in key_cols],
    ):
        yield group


def iter_tiles(batches: Batches) -> Iterator[pa.Table]:
    """Iterate over the tiles in one partition of the ``deal_tiles`` output."""
    return map(pa.Table.from_batches, split_batches_by_key(batches, ["cell", "tile"]))


def is_pair_owned_by_tile(
    sides: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs this tile should compare. Pairs within one shard have a dedicated tile."""
    return sides[left] == -sides[right]


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. ``roots`` maps every row to its root, before and after the call."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def with_group_representative(
    df: DataFrame, edges_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and ``leader``, a struct of the ``order_cols`` values of the first row in each group.

    Rows are in the same group if their ``node`` values are equal or connected through ``edges_df``. Nulls in the
    first ordering column sort last. The input is read twice, so pass a table scan or a checkpoint.
    """
    labelled_df = lookup_join(
        df, connected_components(edges_df), ["node"], "left", spread_by=order_cols
    )
    grouped_df = labelled_df.withColumn("component", expr("coalesce(component, node)"))
    sort_key_sql = (
        f"struct({order_cols[0]} IS NULL AS unranked, {', '.join(order_cols)})"
    )
    representatives_df = grouped_df.groupBy("component").agg(
        expr(f"min({sort_key_sql}) AS leader"), expr("count(*) AS group_size")
    )
    return lookup_join(
        grouped_df,
        representatives_df.filter("group_size > 1"),
        ["component"],
        "left",
        spread_by=order_cols,
    ).selectExpr(
        *df.columns,
        f"coalesce(leader, {sort_key_sql}) AS leader",
        "coalesce(group_size, 1L) AS group_size",
    )
