"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles that occur in the document.
MinHash estimates Jaccard similarity instead, which is tiny for a short item in a long text. So, as in LSH Ensemble
(Zhu et al. 2016), items are partitioned by size, and each partition gets its own number of hash functions. For
each partition, documents long enough to contain one of its items are split into windows whose size is the
partition's upper bound.

Suppose a document contains a fraction t of an item's q shingles, and each window has w shingles. Regardless of
where the shared shingles occur, a hash function gives the item the same MinHash value as some window with
probability at least t q / (q + w - 1). Items that match on several hash functions become candidates, which are
then verified against the actual words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhound.llm.documents import (
    TEXT_BYTES_SQL,
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Batches,
    join_findings,
    bodies,
    iter_rows,
)
from tallyhound.llm.words import (
    hashes_of,
    split_words,
    concat_ranges,
    rolling_hashes,
    iter_shingles,
)
from tallyhound.operators.joins import lookup_join
from tallyhound.operators.ranking import with_exclusive_prefix_sum
from tallyhound.storage import checkpoint
from tallyhound.tables import require_columns

_MIN_HASH_MATCHES = 3
_PREFILTER_MASK = (1 << 20) - 1
_SHINGLE_BATCH_SIZE = 1 << 16
_DOCUMENT_BATCH_SIZE = 256
# Estimated index overhead per item, excluding its text.
_SIGNATURE_BYTES = 768
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPTS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# Ideographic and full-width punctuation used with those scripts.
WIDE_PUNCTUATION = "\u3000-\u303f\uff01-\uff0f\uff1a-\uff20"
_UNSPACED_RUN_PATTERN = re.compile(f"([{UNSPACED_SCRIPTS}]+)|[{WIDE_PUNCTUATION}]")
_BELOW_THREE_BYTE_LEADS = bytes(range(0xE0))


def search_words(body: bytes) -> list[bytes]:
    """Tokenize like ``split_words``, but treat each character of an unspaced script as a separate word."""
    if body.translate(None, _BELOW_THREE_BYTE_LEADS):
        body = _UNSPACED_RUN_PATTERN.sub(
            lambda match: f" {' '.join(match[1] or '')} ", body.decode(errors="replace")
        ).encode()
    return split_words(body)


@dataclass(frozen=True)
class SizePartition:
    """A MinHash index of items whose shingle count is in ``(window / 2, window]``.

    ``keys`` holds sorted, bit-packed (hash function index, MinHash value) pairs, and ``items`` holds the item index
    for each key. ``sieve`` is a prefilter on the low bits of the MinHash values that avoids most key lookups. A
    document with fewer than ``shortest`` shingles cannot contain any of the items.
    """

    window: int
    shortest: int
    multipliers: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    sieve: np.ndarray

    @classmethod
    def build(
        cls,
        window: int,
        item_hashes: dict[int, np.ndarray],
        threshold: float,
        max_miss_rate: float,
    ) -> SizePartition:
        """Index shingle hashes with enough hash functions to keep the false negative rate within ``max_miss_rate``."""
        min_shingles = min(map(len, item_hashes.values()))
        num_hashes = _required_hash_count(
            threshold * min_shingles / (min_shingles + window - 1), max_miss_rate
        )
        multipliers = np.random.default_rng(window).integers(
            0, 1 << 32, num_hashes, np.uint32
        ) | np.uint32(1)
        signatures = np.stack(
            [
                _compute_minhash_signature(hashes, multipliers)
                for hashes in item_hashes.values()
            ]
        )
        keys = (np.arange(num_hashes) << 32 | signatures).ravel()
        order = np.argsort(keys)
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[signatures & _PREFILTER_MASK] = True
        items = np.fromiter(item_hashes, np.int32)[order // num_hashes]
        return cls(
            window,
            math.floor(threshold * min_shingles),
            multipliers,
            keys[order],
            items,
            prefilter,
        )

    def candidates(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Return candidate (document index, item index) pairs from the documents' concatenated shingle hashes."""
        ends = np.cumsum(lengths)
        window_counts = np.where(lengths < self.shortest, 0, -(-lengths // self.window))
        doc_indices = np.repeat(np.arange(len(lengths)), window_counts)
        starts = (ends - lengths)[doc_indices] + self.window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        window_hashes = hashes[
            np.minimum(starts + np.arange(self.window)[:, None], ends[doc_indices] - 1)
        ]
        buffer = np.empty_like(window_hashes)
        signatures = np.stack(
            [
                np.multiply(window_hashes, factor, out=buffer).min(axis=0)
                for factor in self.multipliers
            ]
        )

        hash_idx, window_idx = np.divmod(
            np.flatnonzero(self.sieve.take(signatures & _PREFILTER_MASK)),
            max(len(doc_indices), 1),
        )
        keys = hash_idx << 32 | signatures[hash_idx, window_idx]
        # Count each hash function's match once per document, even if several windows share the MinHash value.
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, "right")
        hits, first_idx = np.unique(
            (doc_indices[window_idx] << 32 | low)[low < high], return_index=True
        )
        bucket_sizes = (high - low)[low < high][first_idx]
        pairs = (
            np.repeat(hits >> 32, bucket_sizes) << 32
            | self.items[concat_ranges(hits & 0xFFFFFFFF, bucket_sizes)]
        )
        pairs, match_counts = np.unique(pairs, return_counts=True)
        return (
            divmod(pair, 1 << 32)
            for pair in pairs[match_counts >= _MIN_HASH_MATCHES].tolist()
        )


def _compute_minhash_signature(
    hashes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    chunks = np.split(
        hashes, range(_SHINGLE_BATCH_SIZE, len(hashes), _SHINGLE_BATCH_SIZE)
    )
    return reduce(
        np.minimum, ((multipliers[:, None] * chunk).min(axis=1) for chunk in chunks)
    )


def _required_hash_count(match_prob: float, max_miss_rate: float) -> int:
    def miss_probability(num_hashes: int) -> float:
        return sum(
            math.comb(num_hashes, n)
            * match_prob**n
            * (1 - match_prob) ** (num_hashes - n)
            for n in range(_MIN_HASH_MATCHES)
        )

    return next(
        num_hashes
        for num_hashes in count(_MIN_HASH_MATCHES)
        if miss_probability(num_hashes) <= max_miss_rate
    )


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    return (rolling_hashes(word_hashes, shingle_size) >> np.uint64(32)).astype(
        np.uint32
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """The texts and MinHash signatures of one block of items, partitioned by shingle size and shingle count."""

    texts: list[bytes]
    partitions: dict[int, list[SizePartition]]
    threshold: float

    @classmethod
    def build(
        cls,
        texts: list[bytes],
        shingle_words: int,
        threshold: float,
        max_miss_rate: float,
    ) -> BenchmarkIndex:
        """Partition items by distinct shingle count, rounded up to a power of two.

        An item with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        hashes_by_size = defaultdict(dict)
        partitions = defaultdict(list)
        for item_idx, words in enumerate(map(search_words, texts)):
            if shingle_size := min(len(words), shingle_words):
                hashes = np.unique(_hash_shingles(hashes_of(words), shingle_size))
                hashes_by_size[shingle_size, 1 << (len(hashes) - 1).bit_length()][
                    item_idx
                ] = hashes
        for (shingle_size, window), item_hashes in hashes_by_size.items():
            partitions[shingle_size].append(
                SizePartition.build(window, item_hashes, threshold, max_miss_rate)
            )
        return cls(texts, partitions, threshold)

    def matches(self, documents: list[list[bytes]]) -> Iterator[tuple[int, int, float]]:
        """Yield (document index, item index, exact containment) for each candidate that meets the threshold."""
        word_hashes = list(map(hashes_of, documents))
        for shingle_size, partitions in self.partitions.items():
            hashes = [
                _hash_shingles(doc_hashes, shingle_size) for doc_hashes in word_hashes
            ]
            flat_hashes = np.concatenate(hashes)
            lengths = np.fromiter(map(len, hashes), np.int64)
            candidates_by_doc = defaultdict(list)
            for partition in partitions:
                for doc_idx, item_idx in partition.candidates(flat_hashes, lengths):
                    candidates_by_doc[doc_idx].append(item_idx)
            for doc_idx, item_indices in candidates_by_doc.items():
                shingle_sets = [
                    set(iter_shingles(search_words(self.texts[item_idx]), shingle_size))
                    for item_idx in item_indices
                ]
                shared_shingles = (
                    set()
                    .union(*shingle_sets)
                    .intersection(iter_shingles(documents[doc_idx], shingle_size))
                )
                for item_idx, item_shingles in zip(item_indices, shingle_sets):
                    if (
                        containment := len(item_shingles & shared_shingles)
                        / len(item_shingles)
                    ) >= self.threshold:
                        yield doc_idx, item_idx, containment


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-6,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``(doc_id, edition, item_id, containment)`` for pairs with a containment of at least ``threshold``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and ASCII punctuation. ``miss``
    bounds the false negative rate for a match exactly at the threshold, and there are no false positives. An item
    with fewer words than a shingle (see ``search_words``) matches wherever those words appear consecutively, so
    filter out trivial items first. Null and empty texts never match. Duplicate documents and duplicate items each
    produce their own row. Other columns are not read, and the result is empty if either input is empty.

    Items are indexed in blocks of about ``block_bytes``, based on their measured sizes, and each block requires one
    scan of the corpus. Each text is searched in full, using memory proportional to its word count.
    """
    require_columns(benchmark, ["item_id", "text"], "the benchmark items")
    if not (0 < threshold <= 1 and 0 < miss < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and miss must be shares above 0, and shingle_words positive"
        )
    schema = f"{DOCUMENT_KEY_SCHEMA}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, containment double"
    block_matches = []
    for items in _iter_item_blocks(
        benchmark.selectExpr("item_id", f"{TEXT_BYTES_SQL} AS body"), block_bytes
    ):
        index = BenchmarkIndex.build(
            items["body"].to_pylist(), shingle_words, threshold, miss
        )
        block_matches.append(
            checkpoint(
                _scan(
                    bodies(documents), index, items["item_id"].combine_chunks(), schema
                )
            )
        )
    return reduce(DataFrame.unionByName, block_matches)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    sized_df = items.selectExpr(
        "*",
        "0 AS whole",
        "xxhash64(body) AS lot",
        f"length(body) + {_SIGNATURE_BYTES}L AS bytes",
    )
    total_bytes = sized_df.selectExpr("coalesce(sum(bytes), 0)").first()[0]
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    offsets_df = checkpoint(
        with_exclusive_prefix_sum(sized_df, "whole", ["lot"], "bytes", "before")
    )
    for block_idx in range(math.ceil(total_bytes / block_bytes)):
        if len(
            block := offsets_df.filter(f"before div {block_bytes} = {block_idx}")
            .select(*items.columns)
            .toArrow()
        ):
            yield block


def _scan(
    texts: DataFrame, index: BenchmarkIndex, item_ids: pa.Array, schema: str
) -> DataFrame:
    def iter_tokenized_chunks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, list[list[bytes]]]]:
        chunk, word_count = [], 0
        for rows_read, (body,) in enumerate(iter_rows([batch.select(["body"])]), 1):
            chunk.append(search_words(body))
            word_count += len(chunk[-1])
            if (
                word_count >= _SHINGLE_BATCH_SIZE
                or len(chunk) == _DOCUMENT_BATCH_SIZE
                or rows_read == len(batch)
            ):
                yield rows_read - len(chunk), chunk
                chunk, word_count = [], 0

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            matches = [
                (offset + row, *match)
                for offset, chunk in iter_tokenized_chunks(batch)
                for row, *match in index.matches(chunk)
            ]
            if matches:
                row_indices, item_indices, containments = map(pa.array, zip(*matches))
                columns = [
                    *batch.select(DOCUMENT_KEY).take(row_indices).columns,
                    item_ids.take(item_indices),
                    containments,
                ]
                yield pa.record_batch(
                    columns, [*DOCUMENT_KEY, "item_id", "containment"]
                )

    return texts.mapInArrow(search_batches, schema)


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, containment)`` per row, with its match count and maximum containment."""
    matches = find_contamination(documents, benchmark, **settings).distinct()
    findings = matches.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return join_findings(documents, findings).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0L) AS n_items",
        "coalesce(containment, 0D) AS containment",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    originals: DataFrame | None = None,
    **settings: float,
) -> DataFrame:
    """Drop the rows matched by ``find_contamination`` and return the rest unchanged.

    Removing part of an item from a text can make the remainder undetectable. If the documents have been edited,
    pass their ``originals`` too: a row is then also dropped if an original with the same id is contaminated.
    """
    findings = (
        find_contamination(documents, benchmark, **settings)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    clean_df = join_findings(documents, findings, "left_anti")
    if originals is not None:
        contaminated_ids = (
            find_contamination(originals, benchmark, **settings)
            .select("doc_id")
            .dropna()
            .distinct()
        )
        clean_df = lookup_join(
            clean_df,
            contaminated_ids,
            ["doc_id"],
            "left_anti",
            spread_by=DOCUMENT_KEY,
            key_source=bodies(documents),
        )
    return clean_df.select("document.*")
