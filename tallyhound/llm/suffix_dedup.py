"""Exact substring deduplication across documents using a suffix array (Lee et al. 2022).

The array is built blockwise at two levels. Spark partitions the corpus's suffixes into shards of bounded size,
co-locating those that start with the same window (``suffix_pieces``). A task then sorts a shard one bucket at
a time, using a difference cover to break ties on long prefixes (``suffix_array``). Suffixes that share a window
are adjacent in sorted order, which identifies the earliest document containing that window.

Two optimizations reduce the work without changing the result. Pieces are deduplicated within each task before
shuffling and sorting, which limits skew from frequent texts. Pieces that cannot share a window with another
document are filtered out before sorting.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhound.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Batches,
    bodies,
    iter_rows,
)
from tallyhound.llm.spans import remove_spans
from tallyhound.llm.suffix_array import build_prefix_keys, iter_sorted_buckets
from tallyhound.llm.suffix_pieces import (
    PieceSplitter,
    PieceBatch,
    find_earlier_duplicates,
    concat_pieces,
    hash_rows,
)
from tallyhound.llm.tiles import split_batches_by_key
from tallyhound.llm.words import concat_ranges
from tallyhound.session import get_shuffle_partitions
from tallyhound.tables import checkpoint_to_parquet

_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("edition", "<i4"), ("start", "<i4"), ("end", "<i4")]
)
_ANCHOR_SLOTS = 1 << 22
# Sample count at which an anchor is a hot key. The sampling rate makes this equivalent to a quarter of a shard.
_HOT_ANCHOR_THRESHOLD = 32
_SAMPLE_SPAN_BYTES = 256
_PIECE_BATCH_SIZE = 8192
_SHARDS_PER_TASK = 4


def find_repeated_substrings(
    documents: DataFrame,
    *,
    length: int = 50,
    anchor: int = 16,
    shard_pieces: int = 200_000,
    bucket_size: int = 1 << 16,
    passes: int = 2,
) -> DataFrame:
    """Find every ``length``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Returns ``(doc_id, edition, start, end)`` spans covering the matches. Matches are computed on the original
    input, never cross document boundaries, and may overlap. The other settings affect only speed and memory.
    A task holds about ``shard_pieces`` pieces. Shards are sorted in ``passes`` passes, each scanning the corpus
    once, and only one pass's shards are on disk at a time. Longer anchors produce more pieces but fewer hot keys.
    """
    anchor = min(anchor, length)
    if not 8 <= anchor <= length <= 4096 or min(shard_pieces, bucket_size, passes) < 1:
        raise ValueError(
            "length and anchor must be from 8 to 4096, and the other settings positive"
        )
    spark = documents.sparkSession
    splitter = PieceSplitter(length, anchor)
    texts_df = bodies(documents).filter("doc_id IS NOT NULL")
    total_bytes = texts_df.selectExpr("coalesce(sum(length(body)), 0)").first()[0]
    num_shards = max(
        math.ceil(2 * total_bytes / (splitter.reach + 2) / shard_pieces / passes), 1
    )
    hot_bitmap = (
        _detect_hot_anchors(texts_df, splitter, shard_pieces)
        if num_shards > 1
        else np.zeros(_ANCHOR_SLOTS // 64, np.uint64)
    )
    sorter = _ShardSorter(splitter, num_shards, shard_pieces, bucket_size, hot_bitmap)
    num_partitions = max(
        min(get_shuffle_partitions(spark), 2 * num_shards),
        num_shards // _SHARDS_PER_TASK,
    )

    span_dfs = []
    for pass_index in range(passes):
        payloads_df = texts_df.mapInArrow(
            partial(sorter.deal, share=pass_index, shares=passes),
            "shard bigint, parcel binary",
        )
        sharded_df = payloads_df.repartition(
            num_partitions, "shard"
        ).sortWithinPartitions("shard")
        span_dfs.append(
            checkpoint_to_parquet(
                sharded_df.mapInArrow(
                    sorter.sort, f"{DOCUMENT_KEY_SCHEMA}, start int, end int"
                ),
                "spans",
            )
        )
    return reduce(DataFrame.unionByName, span_dfs)


def remove_repeated_substrings(documents: DataFrame, **settings: int) -> DataFrame:
    """Apply ``remove_spans`` to the spans from ``find_repeated_substrings``, returning one row per input row.

    Null texts are treated as empty. Repeats within a document, or between rows with the same id, do not count as
    duplicates. Rows with a null id cannot be ordered, so they are left intact and excluded from matching. Very
    long texts are searched in full, with their pieces spread across tasks. Empty input gives empty output.
    """
    return remove_spans(documents, find_repeated_substrings(documents, **settings))


def _detect_hot_anchors(
    texts_df: DataFrame, splitter: PieceSplitter, shard_pieces: int
) -> np.ndarray:
    """Build a fixed-size bitmap of the anchors that would skew a shard. It affects partitioning, not results.

    Short spans are sampled from all texts, so a hot anchor is detected even if it comes from one huge document.
    """

    def extract_anchor_slots(batches: Batches) -> Batches:
        for pieces in splitter.cut(iter_rows(batches)):
            yield pa.record_batch(
                {"slot": (splitter.anchors(pieces) % _ANCHOR_SLOTS).astype(np.int32)}
            )

    is_sampled_sql = f"pmod(xxhash64(doc_id, start), {max(shard_pieces // 4 // _HOT_ANCHOR_THRESHOLD, 1)}) = 0"
    starts_sql = f"filter(sequence(1, greatest(length(body), 1), {_SAMPLE_SPAN_BYTES}), start -> {is_sampled_sql})"
    substring_sql = (
        f"substring(body, start, {_SAMPLE_SPAN_BYTES + splitter.length - 1})"
    )
    sample_df = texts_df.selectExpr(
        *DOCUMENT_KEY,
        f"explode(transform({starts_sql}, start -> {substring_sql})) AS body",
    )
    hot_slots_df = (
        sample_df.mapInArrow(extract_anchor_slots, "slot int")
        .groupBy("slot")
        .count()
        .filter(f"count >= {_HOT_ANCHOR_THRESHOLD}")
    )
    bitmap = np.zeros(_ANCHOR_SLOTS // 64, np.int64)
    for word_index, bits in (
        hot_slots_df.groupBy(expr("slot div 64"))
        .agg(expr("bit_or(shiftleft(1L, slot % 64))"))
        .collect()
    ):
        bitmap[word_index] = bits
    return bitmap.view(np.uint64)


@dataclass(frozen=True)
class _ShardSorter:
    """The map side (``deal``) and reduce side (``sort``) of the shuffle.

    Payloads contain serialized pieces or, when the shard id is negative, duplicate spans found on the map side.
    """

    cutter: PieceSplitter
    shards: int
    shard_pieces: int
    bucket_size: int
    is_hot: np.ndarray

    def deal(self, batches: Batches, share: int, shares: int) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for piece_batch in _rebatch_pieces(
            self.cutter.cut(iter_rows(batches), share, shares), self.shard_pieces
        ):
            pieces, duplicate_spans = self._settle_copies(piece_batch)
            anchor_hashes = self.cutter.anchors(pieces)
            slots = anchor_hashes % _ANCHOR_SLOTS
            is_hot = self.is_hot[slots // 64] >> slots % 64 & 1 == 1
            yield self._parcels(
                pieces,
                np.flatnonzero(~is_hot),
                anchor_hashes,
                duplicate_spans,
                compressor,
            )
            # To avoid skew, split pieces with hot anchors into windows and partition by each window's full hash.
            hot_rows = np.flatnonzero(is_hot)
            for start in range(0, len(hot_rows), _PIECE_BATCH_SIZE):
                windows = self.cutter.single_windows(
                    pieces.take(hot_rows[start : start + _PIECE_BATCH_SIZE])
                )
                windows, duplicate_spans = self._settle_copies(windows)
                yield self._parcels(
                    windows,
                    np.arange(windows.size),
                    hash_rows(windows.text),
                    duplicate_spans,
                    compressor,
                )

    def _parcels(
        self,
        pieces: PieceBatch,
        rows: np.ndarray,
        shard_keys: np.ndarray,
        spans: np.ndarray,
        compressor: zstandard.ZstdCompressor,
    ) -> pa.RecordBatch:
        shard_ids = (shard_keys[rows] % self.shards).astype(np.int64)
        payloads = {
            shard: pieces.take(rows[indices]).to_bytes(compressor)
            for shard, indices in _group_indices_by_value(shard_ids)
        }
        if len(spans):
            payloads[-1 - int(spans["doc_id"][0]) % self.shards] = compressor.compress(
                spans.tobytes()
            )
        columns = [
            pa.array(list(payloads), pa.int64()),
            pa.array(list(payloads.values()), pa.binary()),
        ]
        return pa.record_batch(columns, ["shard", "parcel"])

    def sort(self, batches: Batches) -> Batches:
        decompressor = zstandard.ZstdDecompressor()
        for shard_batches in split_batches_by_key(batches, ["shard"]):
            for spans in filter(
                len,
                self._shard_spans(iter_rows(shard_batches, at_once=16), decompressor),
            ):
                yield pa.record_batch(
                    {
                        name: np.ascontiguousarray(spans[name])
                        for name in _SPAN_DTYPE.names
                    }
                )

    def _shard_spans(
        self, payloads: Iterable[tuple], decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[np.ndarray]:
        buffer = []
        num_buffered = 0
        limit = 2 * self.shard_pieces
        for shard, payload in payloads:
            if shard < 0:
                yield np.frombuffer(decompressor.decompress(payload), _SPAN_DTYPE)
                continue
            buffer.append(self.cutter.from_bytes(payload, decompressor))
            num_buffered += buffer[-1].size
            if num_buffered > limit:
                pieces, duplicate_spans = self._settle_copies(concat_pieces(buffer))
                buffer = [pieces]
                num_buffered = pieces.size
                limit = max(limit, 2 * pieces.size)
                yield duplicate_spans
        if buffer:
            pieces = self._shared_pieces(concat_pieces(buffer))
            buffer.clear()
            if pieces.size:
                yield from self._later_windows(pieces)

    def _settle_copies(self, pieces: PieceBatch) -> tuple[PieceBatch, np.ndarray]:
        """Drop pieces duplicated from an earlier document. Return the remaining pieces and the dropped spans."""
        is_duplicate = pieces.doc_id[find_earlier_duplicates(pieces)] < pieces.doc_id
        duplicate_rows = np.flatnonzero(is_duplicate)
        spans = self._spans(
            pieces,
            duplicate_rows,
            pieces.first[duplicate_rows],
            pieces.last[duplicate_rows],
        )
        return pieces.take(np.flatnonzero(~is_duplicate)), spans

    def _shared_pieces(self, pieces: PieceBatch) -> PieceBatch:
        """Return the candidate pieces that may share a window with another document.

        At least half of a window's non-anchor bytes lie on one side of the anchor. Pieces that share a window
        must therefore match on the anchor plus that many bytes either before or after it.
        """
        reach = self.cutter.reach
        length = self.cutter.length
        half_reach = (reach + 1) // 2
        is_candidate = np.zeros(pieces.size, bool)
        sides = (
            (pieces.first <= reach - half_reach, reach - half_reach, length),
            (pieces.last >= half_reach, reach, length + half_reach),
        )
        for covers_side, start, end in sides:
            rows = np.flatnonzero(covers_side)
            hashes = hash_rows(pieces.text, start, end)
            rows = rows[np.argsort(hashes[rows])]
            is_same_hash = np.diff(hashes[rows]) == 0
            groups = np.cumsum(np.concatenate([[0], ~is_same_hash]))[: len(rows)]
            has_multiple_docs = np.zeros(len(rows), bool)
            has_multiple_docs[
                groups[1:][is_same_hash & (np.diff(pieces.doc_id[rows]) != 0)]
            ] = True
            is_candidate[rows[has_multiple_docs[groups]]] = True
        return pieces.take(np.flatnonzero(is_candidate))

    def _later_windows(self, pieces: PieceBatch) -> Iterator[np.ndarray]:
        """Yield spans of consecutive windows that also occur in an earlier document, using the suffix array."""
        unique_rows, inverse = np.unique(
            find_earlier_duplicates(pieces), return_inverse=True
        )
        min_doc_ids = self._earliest_documents(pieces.take(unique_rows))
        for start in range(0, pieces.size, _PIECE_BATCH_SIZE):
            batch_slice = slice(start, start + _PIECE_BATCH_SIZE)
            is_duplicate = (
                min_doc_ids[inverse[batch_slice]] < pieces.doc_id[batch_slice, None]
            )
            is_boundary = np.diff(is_duplicate, axis=1, prepend=False, append=False)
            rows, columns = np.divmod(np.flatnonzero(is_boundary), is_boundary.shape[1])
            yield self._spans(
                pieces, start + rows[::2], columns[::2], columns[1::2] - 1
            )

    def _earliest_documents(self, pieces: PieceBatch) -> np.ndarray:
        """Return the smallest ``doc_id`` containing each window, indexed by piece and start column."""
        length = self.cutter.length
        text = pieces.text[self.cutter.filled(pieces.first, pieces.last)]
        window_counts = (pieces.last - pieces.first + 1).astype(np.int64)
        piece_lengths = window_counts + length - 1
        offsets = np.cumsum(piece_lengths) - piece_lengths
        row_by_position = np.repeat(
            np.arange(pieces.size, dtype=np.int32), piece_lengths
        )
        prefix_keys = build_prefix_keys(text).view(np.uint64)
        min_doc_ids = np.full(
            (pieces.size, self.cutter.reach + 1), np.iinfo(np.int64).max
        )

        for suffixes in iter_sorted_buckets(
            text, concat_ranges(offsets, window_counts), self.bucket_size
        ):
            matches = np.arange(1, len(suffixes))
            for column in [length - 8, *range(0, length - 8, 8)]:
                matches = matches[
                    prefix_keys[suffixes[matches] + column]
                    == prefix_keys[suffixes[matches - 1] + column]
                ]
            group_starts = np.delete(np.arange(len(suffixes)), matches)
            rows = row_by_position[suffixes]
            group_min_ids = np.minimum.reduceat(pieces.doc_id[rows], group_starts)
            columns = suffixes - offsets[rows] + pieces.first[rows]
            min_doc_ids[rows, columns] = np.repeat(
                group_min_ids, np.diff(group_starts, append=len(suffixes))
            )
        return min_doc_ids

    def _spans(
        self, pieces: PieceBatch, rows: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        spans = np.empty(len(rows), _SPAN_DTYPE)
        for name in DOCUMENT_KEY:
            spans[name] = getattr(pieces, name)[rows]
        spans["start"], spans["end"] = (
            pieces.origin[rows] + first,
            pieces.origin[rows] + last + self.cutter.length,
        )
        return spans


def _rebatch_pieces(
    batches: Iterable[PieceBatch], target_size: int
) -> Iterator[PieceBatch]:
    buffer, num_buffered = [], 0
    for pieces in batches:
        buffer.append(pieces)
        num_buffered += pieces.size
        if num_buffered >= target_size:
            merged_batch = concat_pieces(buffer)
            buffer = []
            num_buffered = 0
            yield merged_batch
    if num_buffered:
        yield concat_pieces(buffer)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    group_starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return zip(values[order[group_starts]].tolist(), np.split(order, group_starts[1:]))
