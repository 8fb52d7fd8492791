"""A k-d tree (Bentley 1975) that partitions a low-dimensional space into cells with similar point counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CellTree:
    """A k-d tree stored as one array of node split thresholds per level. Levels cycle through the axes."""

    cuts: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(cls, points: np.ndarray, target_cells: float) -> CellTree:
        """Split nodes at the median until there are at least ``target_cells`` cells or too few points to split."""
        splits = []
        nodes = np.zeros(len(points), np.int64)
        while (num_nodes := 1 << len(splits)) < min(target_cells, len(points) / 4):
            values = points[:, len(splits) % points.shape[1]]
            node_sizes = np.bincount(nodes, minlength=num_nodes)
            median_indices = np.minimum(
                np.cumsum(node_sizes) - (node_sizes + 1) // 2, len(points) - 1
            )
            splits.append(values[np.lexsort((values, nodes))[median_indices]])
            nodes = 2 * nodes + (values >= splits[-1][nodes])
        return cls(tuple(splits))

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf cell containing each point."""
        nodes = np.zeros(len(points), np.int64)
        for level, splits in enumerate(self.cuts):
            nodes = 2 * nodes + (points[:, level % points.shape[1]] >= splits[nodes])
        return nodes

    def within(
        self, points: np.ndarray, max_sq_dist: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cell IDs of all point-cell pairs within squared distance ``max_sq_dist``."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        sq_dists = np.zeros((len(points), min(points.shape[1], len(self.cuts))))
        for level, splits in enumerate(self.cuts):
            axis = level % points.shape[1]
            offsets = points[rows, axis] - splits[nodes]
            nodes = 2 * nodes + (offsets >= 0)
            far_indices = np.flatnonzero(
                sq_dists.sum(axis=1) - sq_dists[:, axis] + offsets**2 <= max_sq_dist
            )
            far_sq_dists = sq_dists[far_indices]
            far_sq_dists[:, axis] = offsets[far_indices] ** 2
            rows = np.concatenate([rows, rows[far_indices]])
            nodes = np.concatenate([nodes, nodes[far_indices] ^ 1])
            sq_dists = np.concatenate([sq_dists, far_sq_dists])
        return rows, nodes
