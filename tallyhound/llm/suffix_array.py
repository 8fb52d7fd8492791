"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007), for the text of one shard.

Suffixes whose positions fall in a difference cover modulo v are ranked first. For any two positions,
some shift below v moves both into that sample. Two suffixes with the same first v bytes can therefore be
ordered by comparing two ranks, regardless of the length of their common prefix. The remaining suffixes are
then sorted one bucket at a time, so the full suffix array is never held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PERIOD = 31
# A perfect difference set: every non-zero residue modulo 31 is the difference of exactly one pair of elements.
DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])

_SHIFT_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def build_prefix_keys(text: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian integer sort key, zero-padding the end of the text."""
    padded = np.concatenate([text, np.zeros(PERIOD + 16, np.uint8)])
    return np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))


def iter_sorted_buckets(
    text: np.ndarray, starts: np.ndarray, bucket_size: int
) -> Iterator[np.ndarray]:
    """Yield the suffix positions in ``starts`` in lexicographic suffix order, one bucket at a time.

    Bucket boundaries are sampled so that each holds about ``bucket_size`` suffixes. Suffixes with the same
    first eight bytes always fall in the same bucket.
    """
    prefix_keys = build_prefix_keys(text)
    ranks = _rank_sample_suffixes(prefix_keys, len(text))
    start_keys = prefix_keys[starts].astype(np.uint64)
    sample_stride = max(bucket_size // 64, 1)
    splitters = np.unique(
        np.sort(start_keys[::sample_stride])[:: bucket_size // sample_stride]
    )
    bucket_ids = np.searchsorted(splitters, start_keys, "right").astype(np.int32)
    for bucket_id in range(len(splitters) + 1):
        suffixes = starts[bucket_ids == bucket_id]
        if len(suffixes):
            _break_ties(
                suffixes, *_sort_by_prefix(prefix_keys, suffixes), ranks, len(text)
            )
            yield suffixes


def _refine_groups(
    suffixes: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``suffixes[indices]`` in place by key. Return each entry's group start index and whether it is tied."""
    if (keys[1:] < keys[:-1]).any():
        key_order = np.argsort(keys)
        keys, suffixes[indices] = keys[key_order], suffixes[indices[key_order]]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(indices * is_boundary[:-1]), ~(
        is_boundary[:-1] & is_boundary[1:]
    )


def _sort_by_prefix(
    prefix_keys: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes in place by at least their first ``PERIOD`` bytes. Return the tied indices and their groups."""
    indices = np.arange(len(suffixes))
    groups = np.zeros(len(suffixes), np.int64)
    depth, step = 0, 8
    while depth < PERIOD and len(indices):
        keys = prefix_keys[suffixes[indices] + depth].astype(np.uint64)
        if depth:
            keys = groups.astype(np.uint64) << np.uint64(8 * step) | keys >> np.uint64(
                64 - 8 * step
            )
        groups, is_tied = _refine_groups(suffixes, indices, keys)
        indices = indices[is_tied]
        groups = groups[is_tied]
        depth = depth + step
        step = (64 - len(suffixes).bit_length()) // 8
    return indices, groups


def _to_sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]


def _lookup_ranks(
    ranks: np.ndarray, positions: np.ndarray, text_length: int
) -> np.ndarray:
    """Return the ranks of sample positions. Positions past the end of the text get increasingly negative ranks."""
    return np.where(
        positions < text_length,
        ranks.take(_to_sample_index(positions), mode="clip"),
        text_length - 1 - positions,
    )


def _rank_sample_suffixes(prefix_keys: np.ndarray, text_length: int) -> np.ndarray:
    """Rank each sample suffix within the sample using prefix doubling (Manber and Myers 1993)."""
    suffixes = np.add.outer(np.arange(0, text_length, PERIOD), DIFFERENCE_COVER).ravel()
    suffixes = suffixes[suffixes < text_length]
    indices, groups = _sort_by_prefix(prefix_keys, suffixes)
    ranks = np.empty(len(suffixes), np.int32)
    ranks[_to_sample_index(suffixes)] = np.arange(len(suffixes))
    ranks[_to_sample_index(suffixes[indices])] = groups
    depth = PERIOD
    while len(indices):
        groups, is_tied = _refine_groups(
            suffixes,
            indices,
            (groups << 32)
            + _lookup_ranks(ranks, suffixes[indices] + depth, text_length),
        )
        ranks[_to_sample_index(suffixes[indices])] = groups
        indices = indices[is_tied]
        groups = groups[is_tied]
        depth = 2 * depth
    return ranks


def _break_ties(
    suffixes: np.ndarray,
    indices: np.ndarray,
    groups: np.ndarray,
    ranks: np.ndarray,
    text_length: int,
) -> None:
    """Quicksort all groups of tied suffixes at once, comparing sample ranks instead of text."""
    rng = np.random.default_rng(0)
    while len(indices):
        positions = suffixes[indices]
        pivots = suffixes[
            groups + (np.bincount(groups)[groups] * rng.random()).astype(np.int64)
        ]
        shifts = _SHIFTS[positions % PERIOD, pivots % PERIOD]
        comparisons = np.sign(
            _lookup_ranks(ranks, positions + shifts, text_length)
            - _lookup_ranks(ranks, pivots + shifts, text_length)
        )
        groups, is_tied = _refine_groups(suffixes, indices, 3 * groups + comparisons)
        indices = indices[is_tied]
        groups = groups[is_tied]
