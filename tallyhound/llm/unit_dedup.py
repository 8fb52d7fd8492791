"""Deduplicate lines, paragraphs and passages by hashing their normalised words.

Every unit gets a 128-bit digest. Units are grouped by digest across the corpus, and the first in rank order
is kept. Normalisation is used only for comparison, so the output retains the original text.

Line-level deduplication misses a passage pasted into the middle of a line, so overlapping runs of words
(shingles) are also treated as units. They are selected by winnowing (Schleimer, Wilkerson and Aiken 2003), which
picks the same runs from a passage regardless of its position. When a duplicate run is near text that would be
kept, the match is extended word by word at all of its occurrences to find the passage's exact boundaries.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from xxhash import xxh3_128_digest

from tallyhound.llm.documents import (
    TEXT_BYTES_SQL,
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Batches,
    join_list_findings,
    bodies,
    iter_rows,
)
from tallyhound.llm.spans import remove_spans, assign_run_ids
from tallyhound.llm.words import PUNCTUATION, hashes_of, rolling_hashes, sliding_minima
from tallyhound.operators.joins import skew_join, with_group_aggregate
from tallyhound.tables import checkpoint_to_parquet

# The separator that terminates each unit type.
_SEPARATOR_PATTERNS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n\s*\n")}
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_DOCUMENT_COLUMNS = [*DOCUMENT_KEY, "rank"]
_UNIT_COLUMNS = (
    *_DOCUMENT_COLUMNS,
    "start",
    "end",
    "before",
    "after",
    "is_passage",
    *_DIGEST_COLUMNS,
)
_UNIT_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, rank double, start int, end int, before int, after int, is_passage boolean,"
    " digest_high bigint, digest_low bigint"
)
_DOCUMENT_BATCH_SIZE = 1024
_LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)


def extract_normalised_words(body: bytes) -> tuple[list[bytes], np.ndarray]:
    """Return case-folded, NFC-normalised words without ASCII punctuation, and their original start and end offsets."""
    data = np.frombuffer(b" %b " % body, np.uint8)
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    bounds = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)
    text = b" ".join(body.split()).decode(errors="replace")
    words = (
        unicodedata.normalize("NFC", text.casefold())
        .encode()
        .translate(None, PUNCTUATION)
        .split(b" ")
    )
    if all(words):
        return words, bounds
    is_nonempty = np.fromiter(map(bool, words), bool)[: len(bounds)]
    return list(compress(words, is_nonempty)), bounds[is_nonempty]


def _get_run_length_and_radius(passage_words: int) -> tuple[int, int]:
    # Runs are just over half the passage length, so runs selected from the same passage overlap.
    run_length = passage_words // 2 + 1
    return run_length, passage_words - run_length


def units_of(
    body: bytes, unit: str, min_bytes: int, passage_words: int | None
) -> tuple[np.ndarray, list[bytes]]:
    """Return a text's units as ``(start, end, before, after, is_passage)`` rows, and their normalised texts.

    ``before`` and ``after`` are how many bytes a passage can extend past a run without containing another selected run.
    """
    words, bounds = extract_normalised_words(body)
    unit_offsets = [
        0,
        *(match.end() for match in _SEPARATOR_PATTERNS[unit].finditer(body)),
        len(body),
    ]
    word_indices = np.searchsorted(bounds[:, 0], unit_offsets).tolist()
    spans, texts = [], []
    for start, end, word_start, word_end in zip(
        unit_offsets, unit_offsets[1:], word_indices, word_indices[1:]
    ):
        if len(text := b" ".join(words[word_start:word_end])) >= max(min_bytes, 1):
            spans.append((start, end, 0, 0, 0))
            texts.append(text)
    spans = np.array(spans, np.int64).reshape(-1, 5)
    if passage_words is None or len(words) < passage_words:
        return spans, texts

    run_length, radius = _get_run_length_and_radius(passage_words)
    prefix_hashes = rolling_hashes(hashes_of(words), min(run_length, 4))[
        : len(words) - run_length + 1
    ]
    keys = prefix_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    selected = (sliding_minima(keys, radius + 1) & _LOW_32_BITS_MASK).astype(np.int64)
    selected = selected[np.diff(selected, prepend=-1) > 0]
    starts = bounds[selected, 0]
    ends = bounds[selected + run_length - 1, 1]
    before = starts - bounds[:, 0].take(selected - radius, mode="clip")
    after = bounds[:, 1].take(selected + run_length - 1 + radius, mode="clip") - ends
    runs = np.stack([starts, ends, before, after, np.ones_like(selected)], axis=1)
    return np.concatenate([spans, runs]), texts + [
        b" ".join(words[i : i + run_length]) for i in selected.tolist()
    ]


def _find_runs_near_seeds(
    body: bytes, seeds: list[dict], passage_words: int
) -> tuple[np.ndarray, Iterable[bytes]]:
    """Return every run within the search radius on a seed's open sides, in the same format as ``units_of``."""
    words, bounds = extract_normalised_words(body)
    run_length, radius = _get_run_length_and_radius(passage_words)
    is_selected = np.zeros(len(words) - run_length + 1, bool)
    for seed, i in zip(
        seeds, np.searchsorted(bounds[:, 0], [seed["start"] for seed in seeds]).tolist()
    ):
        is_selected[max(i - radius, 0) : i] |= seed["open_before"]
        is_selected[i + 1 : i + 1 + radius] |= seed["open_after"]
    selected = np.flatnonzero(is_selected)
    runs = np.stack(
        np.broadcast_arrays(
            bounds[selected, 0], bounds[selected + run_length - 1, 1], 0, 0, 1
        ),
        axis=1,
    )
    return runs, (b" ".join(words[i : i + run_length]) for i in selected.tolist())


def _materialise_unit_digests(
    texts: DataFrame,
    extract_units: Callable[..., tuple[np.ndarray, Iterable[bytes]]],
    *settings,
) -> DataFrame:
    """Extract and hash each row's units, and checkpoint them to Parquet.

    ``extract_units`` receives the row's columns other than ``_DOCUMENT_COLUMNS``, followed by ``settings``.
    """

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, digests = [], []
        for row in iter_rows([batch.drop_columns(_DOCUMENT_COLUMNS)]):
            row_spans, normalised_texts = extract_units(*row, *settings)
            spans.append(row_spans)
            digests.append(b"".join(map(xxh3_128_digest, normalised_texts)))
        doc_metadata = batch.select(_DOCUMENT_COLUMNS).take(
            np.repeat(np.arange(len(batch)), list(map(len, spans)))
        )
        *offsets, passage_flags = np.concatenate(spans).astype(np.int32).T
        digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return pa.record_batch(
            [*doc_metadata.columns, *offsets, passage_flags > 0, *digest_halves],
            _UNIT_COLUMNS,
        )

    def hash_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                yield hash_batch(batch.slice(start, _DOCUMENT_BATCH_SIZE))

    return checkpoint_to_parquet(
        texts.mapInArrow(hash_partition, _UNIT_SCHEMA), "text-units"
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return units that share a digest with an earlier unit, along with the location of the first occurrence."""
    first_occurrence_sql = "min(struct(rank, doc_id, edition, start))"
    units_with_first = with_group_aggregate(
        units,
        _DIGEST_COLUMNS,
        first_occurrence_sql,
        "first",
        spread_by=["doc_id", "start"],
    )
    # Runs overlap, so removing a later run from the same document could also remove part of the first occurrence.
    is_duplicate = "doc_id != first.doc_id OR edition != first.edition OR NOT is_passage AND start > first.start"
    first_location_columns = [
        "first.doc_id AS first_doc_id",
        "first.start AS first_start",
    ]
    return units_with_first.filter(is_duplicate).selectExpr(
        *_UNIT_COLUMNS, *first_location_columns
    )


def _find_extension_seeds(units: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect each document's occurrences of runs whose matches may extend further.

    A run qualifies if any of its duplicates has text within the search radius that is not yet marked for removal.
    All occurrences are needed, since the first may share less of a passage than a later one does.
    """
    merged_span_window = "OVER (PARTITION BY doc_id, edition, run)"
    open_sides = assign_run_ids(duplicates).selectExpr(
        *_DIGEST_COLUMNS,
        f"start - before < min(start) {merged_span_window} AS open_before",
        f"end + after > max(end) {merged_span_window} AS open_after",
    )
    side_aggregates = [
        F.max(side).alias(side) for side in ("open_before", "open_after")
    ]
    extendable_runs = (
        open_sides.filter("open_before OR open_after")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(*side_aggregates)
    )
    occurrences = skew_join(
        units.filter("is_passage"),
        extendable_runs.hint("merge"),
        _DIGEST_COLUMNS,
        spread_by=["doc_id", "start"],
    )
    seeds = expr("collect_set(struct(start, open_before, open_after)) AS seeds")
    return occurrences.groupBy(*DOCUMENT_KEY).agg(F.min("rank").alias("rank"), seeds)


def repeated_units(
    documents: DataFrame,
    *,
    unit: str = "line",
    min_bytes: int = 1,
    passage_words: int | None = 50,
    rank: str = "0",
) -> DataFrame:
    """Return ``(doc_id, edition, start, end, first_doc_id, first_start)`` for every duplicate of an earlier unit.

    Offsets are byte offsets into the original texts. A ``unit`` is a line or a paragraph, including its trailing
    separator. Units are compared if they contain a word and their normalised text is at least ``min_bytes`` long.
    Occurrences are ordered by the numeric SQL expression ``rank`` (ascending, nulls last), then by
    ``doc_id``, edition and offset.

    A passage of ``passage_words`` words that appears in an earlier document is always detected in full. Passages
    shorter than half that length are never detected. Set it to None to disable passage matching.
    """
    if unit not in _SEPARATOR_PATTERNS or (
        passage_words is not None and passage_words < 2
    ):
        raise ValueError(
            f"unit must be one of {sorted(_SEPARATOR_PATTERNS)}, and passage_words at least 2"
        )

    columns = [*DOCUMENT_KEY, "start", "end", "first_doc_id", "first_start"]
    ranked = bodies(
        documents, f"coalesce(double({rank}), double('nan')) AS rank"
    ).filter("doc_id IS NOT NULL")
    units = _materialise_unit_digests(ranked, units_of, unit, min_bytes, passage_words)
    if passage_words is None:
        return _find_duplicate_units(units).select(*columns)

    duplicates = checkpoint_to_parquet(_find_duplicate_units(units), "repeated-units")
    texts_with_seeds = join_list_findings(
        documents, _find_extension_seeds(units, duplicates), "inner"
    ).select(*_DOCUMENT_COLUMNS, "document.text", "seeds")
    extensions = _find_duplicate_units(
        _materialise_unit_digests(
            texts_with_seeds.selectExpr(
                *_DOCUMENT_COLUMNS, f"{TEXT_BYTES_SQL} AS body", "seeds"
            ),
            _find_runs_near_seeds,
            passage_words,
        )
    )
    return duplicates.select(*columns).unionByName(extensions.select(*columns))


def remove_repeated_units(
    documents: DataFrame, **settings: str | int | None
) -> DataFrame:
    """Remove the spans found by ``repeated_units``, returning the ``remove_spans`` output: one row per input row.

    Null and empty texts have no units. Duplicate rows count as one document and have the same spans removed. Rows
    with a null id cannot be ranked, so they are left unchanged and cause no removals from other rows. Texts of any
    length are hashed in full, using memory proportional to their word count. Empty input gives empty output.
    """
    return remove_spans(documents, repeated_units(documents, **settings))
