"""Find near-duplicate vectors with an exact subspace pigeonhole join: no false negatives or false positives.

Unit vectors with a cosine similarity of at least t lie within squared distance 2 - 2t. When their coordinates are
split into blocks, at least one block must be within its proportional share of that distance. A random rotation
first spreads each vector evenly over the blocks. Each block is then range-joined in its own low-dimensional
subspace, where a k-d tree prunes well. A candidate pair is assigned to the first block that finds it, and is
verified there against the original vectors.

Each vector is replicated to many cells and has no neighbour in most of them. To reduce the shuffle, a prefilter
join first runs on compact sketches, which give lower bounds on distances. Full vectors are then sent only to the
cells where they are still candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_set, count, first, xxhash64

from tallyhound.llm.cell_tree import CellTree
from tallyhound.llm.documents import Batches
from tallyhound.llm.tiles import (
    deal_tiles,
    union_pairs,
    is_pair_owned_by_tile,
    iter_tiles,
    with_group_representative,
)
from tallyhound.operators.joins import lookup_join
from tallyhound.storage import checkpoint
from tallyhound.tables import require_columns

# Rotated coordinates are quantized to multiples of 1 / _GRID. This makes block distances exact in floating point,
# so all tasks agree on which block a pair belongs to.
_GRID = 1 << 20
# The prefilter join scales block coordinates down by this factor so that they fit in 16 bits.
_COARSE = 1 << 6
# A sketch quantizes a subset of coordinates to 4 bits (16 bins). This is the bin width, in standard deviations.
_SKETCH_BIN = 0.4
_LEAF_SIZE = 192
_ROWS_AT_ONCE = 2048
_USABLE = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"


@dataclass(frozen=True)
class Subspaces:
    """The decomposition of vectors into blocks, and the per-block distance bound for similar pairs."""

    threshold: float
    block_size: int

    def blocks(self, dimension: int) -> int:
        """Return the number of blocks after zero-padding the dimension to a power of two."""
        return max((1 << (dimension - 1).bit_length()) // self.block_size, 1)

    def budget(self, dimension: int) -> float:
        """Return the per-block squared distance bound in grid units, allowing for worst-case rounding error."""
        radius = math.sqrt((2 - 2 * self.threshold) / self.blocks(dimension))
        return (radius * _GRID + math.sqrt(self.block_size) + 1) ** 2

    def bin_width(self, dimension: int) -> float:
        """Return the sketch bin width in grid units."""
        return _SKETCH_BIN * _GRID / math.sqrt(self.blocks(dimension) * self.block_size)

    def sketch(self, blocks: np.ndarray, dimension: int) -> np.ndarray:
        """Quantize enough rotated coordinates to rule out unrelated vectors, packing two bin indices per byte."""
        num_blocks = max(
            math.ceil(5 * (1 - self.threshold) * len(blocks)), 64 // self.block_size, 1
        )
        coordinates = np.hstack(blocks[:num_blocks])
        bins = np.clip(coordinates // self.bin_width(dimension) + 8, 0, 15).astype(
            np.uint8
        )
        bins = np.pad(bins, ((0, 0), (0, bins.shape[1] % 2)))
        return bins[:, ::2] << 4 | bins[:, 1::2]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors, apply a randomized Hadamard transform and quantize to the grid.

        The result is indexed by block, vector and coordinate.
        """
        num_vectors, dimension = vectors.shape
        padded_dim = self.blocks(dimension) * self.block_size
        signs = np.where(np.random.default_rng(0).random(dimension) < 0.5, -1.0, 1.0)
        rotated = np.zeros((padded_dim, num_vectors))
        rotated[:dimension] = (
            vectors * signs / np.sqrt(np.cumsum(vectors**2, axis=1)[:, -1:])
        ).T
        for level in range(padded_dim.bit_length() - 1):
            halves = rotated.reshape(-1, 2, num_vectors << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
        quantized = np.rint(rotated * (_GRID / math.sqrt(padded_dim)))
        return np.ascontiguousarray(
            quantized.reshape(-1, self.block_size, num_vectors).transpose(0, 2, 1)
        )


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    block_size: int = 8,
    cell_size: int = 8192,
    sample_values: int = 2_000_000,
) -> DataFrame:
    """Group near-duplicates, returning ``(vec_id, n_links, component_id, kept)`` per ``(vec_id, embedding)`` row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. ``n_links`` is the
    number of other rows linked to a row. ``component_id`` is the smallest id in its connected component, and ``kept``
    is true if that is the row's own id. Null ids sort last. Duplicate rows link to each other. Vectors that are null,
    empty or all zeros, or that contain a null or non-finite value, have no links, and vectors of different dimensions
    are never linked. Other columns are not read, regardless of their names. Empty input gives an empty result.

    Cells of about ``cell_size`` vectors are fitted on a sample of at most ``sample_values`` scalar values.
    These two parameters and ``block_size``, which must be a power of two, affect only performance.
    """
    require_columns(embeddings, ["vec_id", "embedding"], "the embeddings")
    if not -1 <= threshold <= 1 or block_size < 1 or block_size.bit_count() != 1:
        raise ValueError(
            "the threshold must be from -1 to 1, and the block size a power of two"
        )
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors_df = embeddings.selectExpr(
        "vec_id", f"cast(embedding AS {vector_type}) AS vector"
    )
    hashed_df = checkpoint(
        vectors_df.selectExpr(
            "*", f"if({_USABLE}, unhex(md5(string(vector))), NULL) AS node"
        )
    )
    valid_df = hashed_df.filter("node IS NOT NULL")
    distinct_df = checkpoint(
        valid_df.groupBy("node").agg(
            first("vector").alias("vector"), count("*").alias("copies")
        )
    )

    links_df = checkpoint(
        _find_similarity_links(
            distinct_df, Subspaces(threshold, block_size), cell_size, sample_values
        )
    )
    duplicates_df = distinct_df.filter("copies > 1").selectExpr(
        "node", "copies - 1 AS n_links"
    )
    degrees_df = (
        links_df.drop("root")
        .unionByName(duplicates_df)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    grouped_df = with_group_representative(
        valid_df.drop("vector"),
        links_df.selectExpr("node AS src", "root AS dst"),
        ["vec_id"],
    )
    components_df = lookup_join(
        grouped_df,
        degrees_df,
        ["node"],
        "left",
        spread_by=["vec_id"],
        key_source=valid_df,
    ).selectExpr(
        "vec_id", "coalesce(n_links, 0L) AS n_links", "leader.vec_id AS component_id"
    )
    invalid_df = hashed_df.filter("node IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return components_df.unionByName(invalid_df).selectExpr(
        "*", "vec_id <=> component_id AS kept"
    )


def _find_similarity_links(
    distinct_df: DataFrame, subspaces: Subspaces, cell_size: int, sample_values: int
) -> DataFrame:
    """Return each tile's linked vectors: ``node``, its union-find ``root``, and its ``n_links`` within that tile."""
    trees = _fit_trees(distinct_df, subspaces, cell_size, sample_values)

    @arrow_udf("array<bigint>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        return _assign_cells(vectors, trees, subspaces)

    def join_tiles(batches: Batches) -> Batches:
        for tile in iter_tiles(batches):
            # Vectors whose dimensions were not in the sample share a cell, so a tile can have mixed dimensions.
            for row_indices, vectors in _group_by_dimension(
                tile["vector"].combine_chunks()
            ):
                yield from _join_tile(
                    tile.drop_columns("vector").take(row_indices), vectors, subspaces
                ).to_batches()

    @arrow_udf("struct<coarse: binary, sketch: binary>")
    def build_sketches_udf(vectors: pa.Array) -> pa.Array:
        return _build_sketches(vectors, subspaces)

    def prefilter_tiles(batches: Batches) -> Batches:
        for tile in iter_tiles(batches):
            for dimension in tile["dimension"].unique().to_pylist():
                yield from _prefilter_tile(
                    tile.filter(pc.field("dimension") == dimension),
                    dimension,
                    subspaces,
                ).to_batches()

    def partition_by_cell(
        df: DataFrame, assignments_expr: str, *columns: str
    ) -> DataFrame:
        cell_exprs = "shiftright(visit, 1) AS cell", "visit % 2 = 1 AS is_home"
        exploded_df = df.selectExpr(
            "*", f"explode({assignments_expr}) AS visit"
        ).selectExpr(*columns, *cell_exprs)
        return deal_tiles(exploded_df, 4 * cell_size)

    assigned_df = checkpoint(
        distinct_df.withColumns(
            {
                "visits": assign_cells_udf("vector"),
                "brief": build_sketches_udf("vector"),
            }
        )
    )
    assigned_df = assigned_df.withColumn("tag", xxhash64("node"))
    point_bytes = 2 * subspaces.block_size
    point_expr = f"substring(brief.coarse, int(shiftright(visit, 33)) * {point_bytes} + 1, {point_bytes})"
    sketch_exprs = (
        "tag AS node",
        "size(vector) AS dimension",
        f"concat(brief.sketch, {point_expr}) AS brief",
    )
    prefiltered_df = partition_by_cell(assigned_df, "visits", *sketch_exprs).mapInArrow(
        prefilter_tiles, "tag bigint, visit bigint"
    )
    candidate_cells_df = prefiltered_df.groupBy("tag").agg(
        collect_set("visit").alias("open_visits")
    )
    candidates_df = checkpoint(
        lookup_join(
            assigned_df.drop("brief"), candidate_cells_df, ["tag"], spread_by=["node"]
        )
    )
    tiles_df = partition_by_cell(
        candidates_df, "array_intersect(visits, open_visits)", *distinct_df.columns
    )
    return tiles_df.mapInArrow(join_tiles, "node binary, root binary, n_links bigint")


def _build_sketches(vectors: pa.Array, subspaces: Subspaces) -> pa.Array:
    """Return a struct per vector with the 16-bit ``coarse`` coordinates of all its blocks and its ``sketch``."""
    records = [None] * len(vectors)
    for row_indices, matrix in _group_by_dimension(vectors):
        blocks = subspaces.rotate(matrix)
        coarse = np.rint(np.hstack(blocks) / _COARSE).astype("<i2")
        for row_idx, points, sketch in zip(
            row_indices, coarse, subspaces.sketch(blocks, matrix.shape[1])
        ):
            records[row_idx] = points.tobytes(), sketch.tobytes()
    return pa.array(records, pa.struct({"coarse": pa.binary(), "sketch": pa.binary()}))


def _prefilter_tile(tile: pa.Table, dimension: int, subspaces: Subspaces) -> pa.Table:
    """Return the cell assignments of vectors with a neighbour in this block that the sketches cannot rule out."""
    encoded = np.frombuffer(b"".join(tile["brief"].to_numpy()), np.uint8).reshape(
        len(tile), -1
    )
    sketches, points = np.split(encoded, [-2 * subspaces.block_size], axis=1)
    bins = np.hstack([sketches >> 4, sketches & 15]).astype(np.int8)
    is_home = tile["is_home"].to_numpy()
    sides = tile["side"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    # Both bounds allow for worst-case rounding error.
    budget = (
        math.sqrt(subspaces.budget(dimension)) / _COARSE
        + math.sqrt(subspaces.block_size)
        + 1
    ) ** 2
    radius = (
        math.sqrt(2 - 2 * subspaces.threshold) * _GRID + math.sqrt(bins.shape[1]) + 1
    ) / subspaces.bin_width(dimension)
    for left, right in _range_join(
        points.copy().view("<i2").astype(np.float64), np.flatnonzero(is_home), budget
    ):
        needs_check = (
            is_pair_owned_by_tile(sides, left, right)
            & ((left < right) | ~is_home[right])
            & ~(is_candidate[left] & is_candidate[right])
        )
        left = left[needs_check]
        right = right[needs_check]
        for start in range(0, len(left), _ROWS_AT_ONCE):
            pairs = np.stack(
                [
                    left[start : start + _ROWS_AT_ONCE],
                    right[start : start + _ROWS_AT_ONCE],
                ]
            )
            bin_gaps = np.maximum(
                np.abs(bins[pairs[0]] - bins[pairs[1]]) - 1, 0
            ).astype(np.float32)
            is_candidate[
                pairs[:, np.einsum("ij,ij->i", bin_gaps, bin_gaps) <= radius**2]
            ] = True
    return pa.table(
        {"tag": tile["node"], "visit": tile["cell"].to_numpy() << 1 | is_home}
    ).filter(is_candidate)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) per dimension, scaling each vector by a power of two to keep its squares in range."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        yield row_indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
        )


def _fit_trees(
    distinct_df: DataFrame, subspaces: Subspaces, cell_size: int, sample_values: int
) -> dict[int, list[CellTree]]:
    """Fit one k-d tree per block for each vector dimension in a bounded sample."""
    num_vectors, num_values = distinct_df.selectExpr(
        "count(*)", "coalesce(sum(size(vector)), 1)"
    ).first()
    if num_vectors <= cell_size:
        return {}
    max_dimension = math.ceil(2 * num_values / num_vectors)
    sample_size = sample_values // max_dimension
    sample_df = distinct_df.filter(
        f"size(vector) <= {max_dimension} AND pmod(xxhash64(node), {num_vectors}) < {sample_size}"
    )
    vectors = (
        sample_df.orderBy("node")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    cells_per_row = num_vectors / cell_size / max(len(vectors), 1)
    return {
        matrix.shape[1]: [
            CellTree.fit(block, len(row_indices) * cells_per_row)
            for block in subspaces.rotate(matrix)
        ]
        for row_indices, matrix in _group_by_dimension(vectors)
    }


def _assign_cells(
    vectors: pa.Array, trees: dict[int, list[CellTree]], subspaces: Subspaces
) -> pa.Array:
    """Return each vector's cell assignments, bit-packed as (block, cell, is_home).

    A vector's home cell is the one that contains it. For a pair with different home cells, only the vector in the
    lower-numbered cell needs to be replicated to the other.
    """
    vector_indices = [np.zeros(0, np.int64)]
    assignments = [np.zeros(0, np.int64)]
    for row_indices, matrix in _group_by_dimension(vectors):
        dimension = matrix.shape[1]
        for block_idx, points in enumerate(subspaces.rotate(matrix)):
            tree = trees[dimension][block_idx] if dimension in trees else CellTree()
            point_indices, cells = tree.within(points, subspaces.budget(dimension))
            home_cells = tree.homes(points)[point_indices]
            vector_indices.append(row_indices[point_indices[cells >= home_cells]])
            assignments.append(
                ((block_idx << 32 | cells) << 1 | (cells == home_cells))[
                    cells >= home_cells
                ]
            )
    vector_indices = np.concatenate(vector_indices)
    assignments = np.concatenate(assignments)
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(vector_indices, minlength=len(vectors)))]
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), assignments[np.argsort(vector_indices, kind="stable")]
    )


def _join_tile(tile: pa.Table, vectors: np.ndarray, subspaces: Subspaces) -> pa.Table:
    is_home, sides, copies = (
        tile[name].to_numpy() for name in ("is_home", "side", "copies")
    )
    block_idx = tile["cell"][0].as_py() >> 32
    budget = subspaces.budget(vectors.shape[1])
    chunks = np.split(vectors, range(_ROWS_AT_ONCE, len(vectors), _ROWS_AT_ONCE))
    blocks = np.concatenate(
        [subspaces.rotate(chunk)[: block_idx + 1] for chunk in chunks], axis=1
    )
    block_sq_norms = np.einsum("bij,bij->bi", blocks, blocks)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)

    for left, right in _range_join(blocks[block_idx], np.flatnonzero(is_home), budget):
        is_canonical = is_pair_owned_by_tile(sides, left, right) & (
            (left < right) | ~is_home[right]
        )
        left = left[is_canonical]
        right = right[is_canonical]
        for points, sq_norms in zip(blocks[:block_idx], block_sq_norms):
            is_unseen = (
                sq_norms[left]
                + sq_norms[right]
                - 2 * _pairwise_dot_products(points, left, right)
                > budget
            )
            left, right = left[is_unseen], right[is_unseen]
        is_similar = (
            _pairwise_dot_products(vectors, left, right) / (norms[left] * norms[right])
            >= subspaces.threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_pairs(roots, left, right)
    return pa.table(
        {"node": tile["node"], "root": tile["node"].take(roots), "n_links": n_links}
    ).filter(n_links > 0)


def _range_join(
    points: np.ndarray, build_rows: np.ndarray, budget: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (build row, any row) index pairs within squared distance ``budget``, in bounded batches."""
    # The cell was already split along the leading axes, so reverse the axis order for the local tree.
    tree = CellTree.fit(points[build_rows, ::-1], len(build_rows) / _LEAF_SIZE)
    build_leaves = tree.homes(points[build_rows, ::-1])
    rows_by_leaf = {
        leaf: build_rows[build_leaves == leaf] for leaf in np.unique(build_leaves)
    }
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    for start in range(0, len(points), 4 * _ROWS_AT_ONCE):
        row_indices, probe_leaves = tree.within(
            points[start : start + 4 * _ROWS_AT_ONCE, ::-1], budget
        )
        order = np.argsort(probe_leaves)
        row_indices = start + row_indices[order]
        probe_leaves = probe_leaves[order]
        for low, high in pairwise(
            [*np.unique(probe_leaves, return_index=True)[1], len(row_indices)]
        ):
            probe_rows = row_indices[low:high]
            leaf_rows = rows_by_leaf.get(probe_leaves[low], build_rows[:0])
            for chunk in np.split(
                leaf_rows, range(_LEAF_SIZE, len(leaf_rows), _LEAF_SIZE)
            ):
                scores = points[chunk] @ points[probe_rows].T
                scores -= half_sq_norms[probe_rows]
                matches = np.flatnonzero(
                    scores >= (half_sq_norms[chunk] - math.floor(budget) / 2)[:, None]
                )
                yield chunk[matches // len(probe_rows)], probe_rows[
                    matches % len(probe_rows)
                ]


def _pairwise_dot_products(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each row pair. Large batches have few distinct rows, so they use one matrix product."""
    if len(left) <= _ROWS_AT_ONCE:
        return np.einsum("ij,ij->i", matrix[left], matrix[right])
    is_left = np.bincount(left) > 0
    is_right = np.bincount(right) > 0
    products = matrix[np.flatnonzero(is_left)] @ matrix[np.flatnonzero(is_right)].T
    return products[np.cumsum(is_left)[left] - 1, np.cumsum(is_right)[right] - 1]
