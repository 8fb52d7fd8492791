"""Minimizer-based splitting of text into pieces, the unit in which suffixes are shuffled to shards for sorting.

Only the first ``length`` bytes of a suffix, its *window*, determine whether it is a duplicate. A window's
*anchor* is its minimizer, the substring with the lowest hash (Roberts et al. 2004), so equal windows have equal
anchors. Consecutive windows usually share an anchor and are shuffled together as one *piece* of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tallyhound.llm.words import GOLDEN_RATIO_64, concat_ranges, sliding_minima

_BATCH_BYTES = 1 << 16
_POSITION_BITS = np.uint64(20)
_POSITION_MASK = np.uint64((1 << 20) - 1)
_COLUMN_TYPES = (np.int16, np.int16, np.int64, np.int32, np.int32)


class PieceBatch(NamedTuple):
    """A columnar batch of parallel arrays with one row per piece.

    ``text`` is aligned so the anchor is in fixed columns, with zero padding outside the piece. The piece's
    windows start in columns ``first`` through ``last``. Column 0 maps to byte offset ``origin`` in the document.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc_id: np.ndarray
    edition: np.ndarray
    origin: np.ndarray

    @property
    def size(self) -> int:
        """The number of pieces."""
        return len(self.first)

    def take(self, indices: np.ndarray) -> PieceBatch:
        """Return the pieces at the given row indices."""
        return PieceBatch(*(column.take(indices, axis=0) for column in self))

    def to_bytes(self, compressor: zstandard.ZstdCompressor) -> bytes:
        """Serialize the batch to a compressed payload."""
        return compressor.compress(b"".join(column.tobytes() for column in self))


def concat_pieces(batches: Iterable[PieceBatch]) -> PieceBatch:
    """Concatenate batches of pieces into a single batch."""
    return PieceBatch(*map(np.concatenate, zip(*batches)))


def hash_rows(text: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
    """Hash each row's bytes in columns ``[start, end)``. The range must be at least eight columns wide."""
    end = text.shape[1] if end is None else end
    hashes = np.zeros(len(text), np.uint64)
    for column in [*range(start, end - 8, 8), end - 8]:
        hashes += text[:, column : column + 8].view("<u8")[:, 0]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    return hashes


def find_earlier_duplicates(pieces: PieceBatch) -> np.ndarray:
    """Map each piece to the row index of an identical piece with an equal or smaller ``doc_id``.

    This is usually the one with the smallest ``doc_id``, but on a hash collision a piece may map to itself.
    """
    hashes = hash_rows(pieces.text)
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    group_sizes = np.diff(group_starts, append=len(order))
    doc_ids = pieces.doc_id[order]
    is_earliest = doc_ids == np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )
    canonical_rows = np.empty(len(order), np.int64)
    canonical_rows[order] = np.repeat(
        np.maximum.reduceat(order * is_earliest, group_starts), group_sizes
    )

    candidate_rows = np.flatnonzero(canonical_rows != np.arange(len(canonical_rows)))
    candidates = pieces.take(candidate_rows)
    canonical = pieces.take(canonical_rows[candidate_rows])
    text_differs = (
        candidates.text.view(np.uint64) != canonical.text.view(np.uint64)
    ).any(axis=1)
    collision_rows = candidate_rows[
        text_differs
        | (candidates.first != canonical.first)
        | (candidates.last != canonical.last)
    ]
    canonical_rows[collision_rows] = collision_rows
    return canonical_rows


@dataclass(frozen=True)
class PieceSplitter:
    """Splits texts into pieces using windows of ``length`` bytes and anchors of ``anchor`` bytes."""

    length: int
    anchor: int

    @property
    def reach(self) -> int:
        """The maximum number of bytes a window extends on either side of its anchor; also the anchor's start column."""
        return self.length - self.anchor

    @property
    def width(self) -> int:
        """The number of columns in a piece's text, rounded up to whole 64-bit words."""
        return -(-(self.reach + self.length) // 8) * 8

    def anchors(self, pieces: PieceBatch) -> np.ndarray:
        """Return the hash of each piece's anchor."""
        return hash_rows(pieces.text, self.reach, self.length)

    def filled(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return a mask of the columns covered by the windows starting at ``first`` through ``last``."""
        columns = np.arange(self.width)
        starts = np.arange(self.reach + 1)[:, None]
        return (columns >= starts).take(first, axis=0) & (
            columns < starts + self.length
        ).take(last, axis=0)

    def cut(
        self,
        documents: Iterable[tuple[int, int, bytes]],
        share: int = 0,
        shares: int = 1,
    ) -> Iterator[PieceBatch]:
        """Split ``(doc_id, edition, body)`` rows into batches of pieces.

        Anchors are hashed into ``shares`` equal partitions, and only pieces in partition ``share`` are yielded.
        """
        segments, buffered_bytes = [], 0
        for doc_id, edition, body in documents:
            for offset in range(0, len(body) - self.length + 1, _BATCH_BYTES):
                segments.append(
                    (
                        doc_id,
                        edition,
                        offset,
                        body[offset : offset + _BATCH_BYTES + self.length - 1],
                    )
                )
                buffered_bytes += len(segments[-1][-1])
                if buffered_bytes >= _BATCH_BYTES:
                    yield self._cut_segments(segments, share, shares)
                    segments, buffered_bytes = [], 0
        if segments:
            yield self._cut_segments(segments, share, shares)

    def _cut_segments(
        self, segments: list[tuple], share: int, shares: int
    ) -> PieceBatch:
        doc_ids, editions, offsets, texts = zip(*segments)
        data = np.frombuffer(
            b"".join([bytes(self.reach), *texts, bytes(self.width)]), np.uint8
        )
        segment_ends = self.reach + np.cumsum(list(map(len, texts)))
        segment_starts = np.concatenate([[self.reach], segment_ends[:-1]])

        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        keys = np.zeros(len(data) - self.anchor + 1, np.uint64)
        for column in [*range(0, self.anchor - 8, 8), self.anchor - 8]:
            keys += words[column : column + len(keys)]
            keys *= GOLDEN_RATIO_64
        # Pack the position into the low bits to recover the anchor's offset and break ties in favour of the leftmost.
        keys &= ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        minimizers = sliding_minima(keys, self.reach + 1)

        is_boundary = np.concatenate([[False], minimizers[1:] != minimizers[:-1]])
        is_boundary[: self.reach] = False
        is_boundary[segment_starts] = is_boundary[segment_ends - self.length + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        run_starts = boundaries[:-1]
        run_ends = boundaries[1:]
        anchor_keys = minimizers[boundaries[:-1]]
        segment_ids = np.searchsorted(segment_starts, run_starts, "right") - 1
        is_selected = (run_starts + self.length <= segment_ends[segment_ids]) & (
            (anchor_keys >> _POSITION_BITS) % 65521 % shares == share
        )
        run_starts = run_starts[is_selected]
        run_ends = run_ends[is_selected]
        segment_ids = segment_ids[is_selected]
        row_offsets = (anchor_keys[is_selected] & _POSITION_MASK).astype(
            np.int64
        ) - self.reach
        first = run_starts - row_offsets
        last = run_ends - 1 - row_offsets
        origin = row_offsets + (np.array(offsets) - segment_starts)[segment_ids]
        columns = (
            first,
            last,
            np.array(doc_ids)[segment_ids],
            np.array(editions)[segment_ids],
            origin,
        )
        text = sliding_window_view(data, self.width)[row_offsets] * self.filled(
            first, last
        ).view(np.uint8)
        return PieceBatch(
            text,
            *(column.astype(dtype) for column, dtype in zip(columns, _COLUMN_TYPES)),
        )

    def single_windows(self, pieces: PieceBatch) -> PieceBatch:
        """Explode the batch into one piece per window."""
        window_counts = pieces.last - pieces.first + 1
        window_starts = concat_ranges(pieces.first, window_counts).astype(np.int16)
        exploded = pieces.take(np.repeat(np.arange(pieces.size), window_counts))
        return exploded._replace(
            text=exploded.text * self.filled(window_starts, window_starts),
            first=window_starts,
            last=window_starts,
        )

    def from_bytes(
        self, payload: bytes, decompressor: zstandard.ZstdDecompressor
    ) -> PieceBatch:
        """Deserialize a payload produced by ``PieceBatch.to_bytes``."""
        data = np.frombuffer(decompressor.decompress(payload), np.uint8)
        cumulative_widths = np.cumsum(
            [self.width, *(np.dtype(dtype).itemsize for dtype in _COLUMN_TYPES)]
        )
        text, *columns = np.split(
            data, cumulative_widths[:-1] * (len(data) // cumulative_widths[-1])
        )
        return PieceBatch(
            text.reshape(-1, self.width), *map(np.ndarray.view, columns, _COLUMN_TYPES)
        )
