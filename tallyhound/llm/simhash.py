"""Near-duplicate detection with SimHash (Charikar 2002) and pivot distance tables (Micó, Oncina and Vidal 1994).

Each fingerprint is indexed by its Hamming distances to a fixed set of pivot fingerprints. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their distance
to each other. Pairs are pruned by the largest such bound, and the few remaining candidates are verified exactly.

A single table over the corpus would still check a quadratic number of pairs, so each task builds one over
a tile of a few thousand fingerprints. Tiles use blocks of fingerprint bits as blocking keys. Every
near-duplicate pair shares at least one key, so tiling loses no matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from xxhash import xxh64_intdigest

from tallyhound.llm.documents import DOCUMENT_KEY, Batches, join_findings, bodies
from tallyhound.llm.tiles import (
    deal_tiles,
    union_pairs,
    is_pair_owned_by_tile,
    iter_tiles,
    with_group_representative,
)
from tallyhound.llm.words import iter_shingles
from tallyhound.storage import checkpoint

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PROBE_BATCH_SIZE = 256


def fingerprint(body: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with no words hashes to zero.
    """
    hash_iter = map(
        xxh64_intdigest,
        iter_shingles(body.lower().split(), shingle_words),
        repeat(_HASH_SEED),
    )
    hashes = np.fromiter(hash_iter, "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def group_by_simhash(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    shard_size: int = 4096,
) -> DataFrame:
    """Return ``(doc_id, edition, fingerprint, component_id, group_size, is_first)`` for each input row.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest ``doc_id``, and ``is_first`` flags that document. Null ids
    sort last, and ties on id are broken by edition. Null and empty texts have fingerprint zero and are
    matched like any other. Duplicate rows get the same result. ``pivots`` and ``shard_size`` affect only speed.
    Other columns are not read, and empty input gives empty output. Each text is hashed in full, using memory
    proportional to its length.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints_df = checkpoint(
        bodies(documents).select(*DOCUMENT_KEY, simhash("body").alias("node"))
    )
    edges_df = link_fingerprints(fingerprints_df, max_distance, pivots, shard_size)
    return with_group_representative(
        fingerprints_df, edges_df, DOCUMENT_KEY
    ).selectExpr(
        *DOCUMENT_KEY,
        "node AS fingerprint",
        "leader.doc_id AS component_id",
        "group_size",
        "doc_id <=> leader.doc_id AND edition = leader.edition AS is_first",
    )


def drop_near_duplicates(documents: DataFrame, **settings: int) -> DataFrame:
    """Return exactly one unmodified row per ``group_by_simhash`` group, taken from its first document."""
    duplicates_df = (
        group_by_simhash(documents, **settings)
        .filter("group_size > 1")
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    flags_df = checkpoint(
        duplicates_df.filter("NOT is_first OR count > 1").drop("count")
    )
    flagged_df = join_findings(documents, flags_df)
    deduped_df = flagged_df.filter("is_first IS NULL")
    if not flags_df.filter("is_first").isEmpty():
        first_row = expr("min_by(document, to_json(document)) AS document")
        deduped_df = deduped_df.select(*DOCUMENT_KEY, "document").unionByName(
            flagged_df.filter("is_first").groupBy(*DOCUMENT_KEY).agg(first_row)
        )
    return deduped_df.select("document.*")


def link_fingerprints(
    df: DataFrame, max_distance: int, pivots: int = 32, shard_size: int = 4096
) -> DataFrame:
    """Return ``(src, dst)`` edges spanning each connected component of near-duplicate fingerprints in ``node``."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    nodes_df = checkpoint(df.select("node").distinct())
    num_cells = max(math.ceil(2 * nodes_df.count() / shard_size), 1)
    masks = _build_blocking_masks(max_distance, num_cells)
    cell_exprs = [
        f"{mask_index * num_cells}L + pmod(xxhash64(node & {mask}L), {num_cells})"
        for mask_index, mask in enumerate(masks)
    ]
    cells_df = nodes_df.selectExpr(
        "node", f"explode(array({', '.join(cell_exprs)})) AS cell"
    )
    pivot_fingerprints = np.random.default_rng(0).integers(
        0, 1 << _FINGERPRINT_BITS, pivots, np.uint64
    )

    def find_edges(batches: Batches) -> Batches:
        for tile in iter_tiles(batches):
            fingerprints = tile["node"].to_numpy()
            sides = tile["side"].to_numpy()
            unsigned = fingerprints.view(np.uint64)
            roots = np.arange(len(fingerprints))
            for left, right in find_pivot_candidates(
                unsigned, pivot_fingerprints, max_distance
            ):
                is_match = (
                    np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
                )
                is_match &= is_pair_owned_by_tile(sides, left, right)
                union_pairs(roots, left[is_match], right[is_match])
            is_non_root = fingerprints != fingerprints[roots]
            if is_non_root.any():
                yield pa.record_batch(
                    {
                        "src": fingerprints[is_non_root],
                        "dst": fingerprints[roots][is_non_root],
                    }
                )

    return deal_tiles(cells_df, shard_size).mapInArrow(
        find_edges, "src bigint, dst bigint"
    )


def _build_blocking_masks(max_distance: int, num_cells: int) -> list[int]:
    """Build signed bitmasks such that every near-duplicate pair matches under at least one.

    Each mask has enough bits to distribute fingerprints evenly across ``num_cells`` cells.
    """
    target_bits = min(num_cells.bit_length() + 2, _FINGERPRINT_BITS // 2)
    num_blocks = min(
        max(
            max_distance + 1,
            math.ceil(
                max_distance * _FINGERPRINT_BITS / (_FINGERPRINT_BITS - target_bits)
            ),
        ),
        _FINGERPRINT_BITS,
    )
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = (
        [sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)]
        if num_cells > 1
        else [0]
    )
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_pivot_candidates(
    fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of the fingerprints whose distances to every pivot differ by at most ``max_distance``.

    For each pivot and distance, a bitmap marks the rows whose pivot distance is within ``max_distance`` of that
    value. A row's candidates are the intersection of its bitmaps, so each machine word filters 64 pairs.
    """
    distance_table = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    distances = np.arange(_FINGERPRINT_BITS + 1, dtype=np.int8)[:, None]
    bitmaps = [
        np.packbits(np.abs(pivot_distances - distances) <= max_distance, axis=1)
        for pivot_distances in distance_table
    ]
    for start in range(0, len(fingerprints), _PROBE_BATCH_SIZE):
        probes = distance_table[:, start : start + _PROBE_BATCH_SIZE]
        candidates = bitmaps[0][probes[0]]
        for pivot_bitmaps, pivot_distances in zip(bitmaps[1:], probes[1:]):
            candidates &= pivot_bitmaps[pivot_distances]
        probe, byte = np.divmod(np.flatnonzero(candidates != 0), candidates.shape[1])
        hit, bit = np.nonzero(np.unpackbits(candidates[probe, byte][:, None], axis=1))
        left = start + probe[hit]
        right = 8 * byte[hit] + bit
        yield left[left < right], right[left < right]
