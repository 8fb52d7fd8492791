"""An inverted multi-index (Babenko and Lempitsky 2012) over one shard of whole-number vectors, for use in tasks.

Each half of a vector goes to the nearest codeword of that half's codebook, and the two codewords name its cell.
A codeword's radius covers all its halves, so a query's score on any of them is within ``|query half| * radius``
of its score on the codeword. Cells are visited in falling order of the two upper bounds' sum, and a query stops
once that sum is below everything that it could still use. The results are therefore exact.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np

_SCORE_BATCH_SIZE = 1 << 18
# Bounds are widened by this share of the largest possible score, so that rounding never hides a row.
_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Rows with their ids, their labels as codes, and their components."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(*(column[rows] for column in self))


def _split_subvectors(components: np.ndarray) -> list[np.ndarray]:
    return np.array_split(components.astype(np.float64), 2, axis=1)


def _find_nearest_codewords(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return ((codewords**2).sum(axis=1) - 2 * points @ codewords.T).argmin(axis=1)


def fit_codebooks(sample: np.ndarray, size: int, passes: int = 10) -> list[np.ndarray]:
    """``size`` codewords for each half, by k-means from seeds that are far apart, which keeps the radii small."""
    codebooks = []
    for points in _split_subvectors(sample):
        seeds = []
        distances = np.full(len(points), np.inf)
        for _ in range(size):
            seeds.append(points[distances.argmax()])
            distances = np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        codewords = np.array(seeds)
        for _ in range(passes):
            codes = _find_nearest_codewords(points, codewords)
            for code in np.unique(codes):
                codewords[code] = points[codes == code].mean(axis=0)
        codebooks.append(codewords)
    return codebooks


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Every sum ``first[i] + second[j]`` with its cell ``i * len(second) + j``, from the largest down."""
    rows = np.argsort(-first).tolist()
    columns = np.argsort(-second).tolist()
    down = (-first[rows]).tolist()
    across = (-second[columns]).tolist()
    heap = [(down[0] + across[0], 0, 0)]
    while heap:
        negated, row, column = heapq.heappop(heap)
        yield -negated, rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(heap, (down[row] + across[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (down[row + 1] + across[0], row + 1, 0))


class TopKWindows:
    """The best ``count`` rows so far in each closed range of scores, of which every query may have several.

    Once a window is full, its floor rises to the score of its last row.
    """

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, count: int) -> None:
        self.floors = np.where(floors <= ceilings, floors, np.iinfo(np.int64).max)
        self.ceilings, self.count = ceilings, count
        self._found = [np.zeros((4, 0), np.int64)]
        self._unsettled = 0

    def offer(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Take in the scores of some queries on some rows."""
        query, row = np.nonzero(
            is_eligible & (scores >= self.floors[queries].min(axis=1, keepdims=True))
        )
        queries = queries[query]
        ids = ids[row]
        scores = scores[query, row]
        hit, window = np.nonzero(
            (self.floors[queries].T <= scores).T
            & (scores <= self.ceilings[queries].T).T
        )
        self._found.append(np.stack([queries[hit], window, scores[hit], ids[hit]]))
        self._unsettled += len(hit)
        if self._unsettled > _SCORE_BATCH_SIZE:
            self.settle()

    def settle(self) -> np.ndarray:
        """Drop all but the best, and return their queries, windows, scores and ids."""
        queries, windows, scores, ids = found = np.concatenate(self._found, axis=1)
        slots = queries * self.floors.shape[1] + windows
        order = np.lexsort((ids, -scores, slots))
        places = np.arange(len(order)) - np.searchsorted(slots[order], slots[order])
        last = order[places == self.count - 1]
        self.floors[queries[last], windows[last]] = scores[last]
        self._found, self._unsettled = [found[:, order[places < self.count]]], 0
        return self._found[0]


class MultiIndex:
    """Rows sorted into cells. ``scored`` counts the pairs of query and row that searches had to score."""

    def __init__(self, rows: Vectors, codebooks: list[np.ndarray]) -> None:
        self.codebooks, self.radii, cells = [], [], 0
        for points, codewords in zip(_split_subvectors(rows.components), codebooks):
            used, codes = np.unique(
                _find_nearest_codewords(points, codewords), return_inverse=True
            )
            radii = np.zeros(len(used))
            np.maximum.at(
                radii, codes, np.linalg.norm(points - codewords[used][codes], axis=1)
            )
            self.codebooks.append(codewords[used])
            self.radii.append(
                radii + _TOLERANCE * (radii + np.linalg.norm(codewords[used], axis=1))
            )
            cells = cells * len(used) + codes
        order = np.lexsort((rows.ids, cells))
        self.rows = rows.take(order)
        self.starts = np.searchsorted(
            cells[order], np.arange(len(self.radii[0]) * len(self.radii[1]) + 1)
        ).tolist()
        self.scored = 0

    def search(
        self, queries: Vectors, windows: TopKWindows, same_label: bool
    ) -> np.ndarray:
        """Fill the windows with other rows that have the query's label, or that have not, and ``settle`` them."""
        highest, lowest = [], []
        for points, codewords, radii in zip(
            _split_subvectors(queries.components), self.codebooks, self.radii
        ):
            centre = points @ codewords.T
            reach = np.outer(np.linalg.norm(points, axis=1), radii)
            highest.append(centre + reach)
            lowest.append(centre - reach)
        walks = dict(enumerate(map(multi_sequence, *highest)))
        ceilings, stride = windows.ceilings.max(axis=1), 1
        # The queries walk in step, so that all those that reach a cell together share one matrix product.
        while walks:
            for cell, visitors in self._next_cells(
                walks, windows.floors.min(axis=1).tolist(), stride
            ).items():
                visitors, (row, column) = np.array(visitors), divmod(
                    cell, len(self.radii[1])
                )
                may_reach = (
                    lowest[0][visitors, row] + lowest[1][visitors, column]
                    <= ceilings[visitors]
                )
                self._scan(cell, queries, visitors[may_reach], windows, same_label)
            windows.settle()
            stride *= 2
        return windows.settle()

    def _next_cells(
        self, walks: dict[int, Iterator], floors: list[int], stride: int
    ) -> dict[int, list[int]]:
        """Move each walk on, end those whose windows are certain, and return the queries at each filled cell."""
        visitors = defaultdict(list)
        for query, walk in list(walks.items()):
            steps = list(
                takewhile(lambda step: step[0] >= floors[query], islice(walk, stride))
            )
            if len(steps) < stride:
                del walks[query]
            for _, cell in steps:
                visitors[cell].append(query)
        return {
            cell: queries
            for cell, queries in visitors.items()
            if self.starts[cell] < self.starts[cell + 1]
        }

    def _scan(
        self,
        cell: int,
        queries: Vectors,
        visitors: np.ndarray,
        windows: TopKWindows,
        same_label: bool,
    ) -> None:
        asking = queries.take(visitors)
        end = self.starts[cell + 1]
        step = _SCORE_BATCH_SIZE // (len(visitors) + 1) + 1
        for start in range(self.starts[cell], end, step):
            rows = self.rows.take(slice(start, min(start + step, end)))
            is_eligible = ((asking.labels[:, None] == rows.labels) == same_label) & (
                asking.ids[:, None] != rows.ids
            )
            windows.offer(
                visitors,
                rows.ids,
                _inner_products(asking.components, rows.components),
                is_eligible,
            )
            self.scored += is_eligible.size


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Doubles multiply much faster than integers, and are exact as long as no sum can reach 2^53."""
    fast_left = left.astype(np.float64)
    fast_right = right.astype(np.float64)
    if (
        np.abs(fast_left).max(initial=0)
        * np.abs(fast_right).max(initial=0)
        * left.shape[1]
        < 2**53
    ):
        return (fast_left @ fast_right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T
