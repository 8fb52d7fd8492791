"""Remove duplicate blocks of lines across a corpus using content-defined chunking.

A chunk ends where the rolling hash of the last few line hashes falls below a threshold. Boundaries depend only on
those lines, so a block is chunked the same way at any position, and inserting a line affects only adjacent chunks.
Boilerplate is often just two lines long, so boundaries are dense and each text is chunked with several seeds.
Digests only identify candidate duplicates: their bytes are fetched and compared before anything is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhound.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Batches,
    join_list_findings,
    bodies,
    iter_rows,
)
from tallyhound.llm.spans import remove_spans
from tallyhound.llm.words import hashes_of, rolling_hashes
from tallyhound.operators.joins import with_group_aggregate
from tallyhound.storage import checkpoint
from tallyhound.tables import checkpoint_to_parquet

_DEFAULT_SEED_COUNT = 8
# The outer transform only binds the bytes to a variable, so the text is converted once rather than once per chunk.
_CANDIDATE_BYTES_SQL = """
    inline(transform(array(binary(document.text)), body -> transform(nominees, chunk -> struct(
        chunk.digest AS digest, chunk.start AS start, chunk.size AS size,
        substring(body, chunk.start + 1, chunk.size) AS content)))[0])"""


def _split_nonblank_lines(body: bytes) -> tuple[list[bytes], list[int]]:
    """Return the non-blank lines and their byte offsets."""
    lines, starts, offset = [], [], 0
    for line in body.split(b"\n"):
        if line and not line.isspace():
            lines.append(line)
            starts.append(offset)
        offset += len(line) + 1
    return lines, starts


def iter_chunk_spans(
    body: bytes, hash_lines: int, cut_chance: float, seeds: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for every seed's chunks, excluding the trailing newline. Spans may be duplicated.

    Lines are split on line feeds, and blank lines are ignored. Each seed reads one byte of the rolling hash over
    ``hash_lines`` lines and adds a boundary after them if that byte is below ``256 * cut_chance``. The hash is
    constant within a run of identical lines, so such runs are split at every line. A single-line chunk is extended
    to include the previous line.
    """
    lines, starts = _split_nonblank_lines(body)
    if len(lines) < 2:
        return
    hashes = hashes_of(lines)
    all_seeds_mask = (1 << seeds) - 1
    below_threshold = (
        rolling_hashes(hashes, hash_lines).astype("<u8").view(np.uint8)
        < 256 * cut_chance
    )
    # One bitmask per position before, between and after the lines, with a bit set for each seed that splits there.
    boundaries = np.zeros(len(lines) + 1, np.uint8)
    boundaries[hash_lines:] = (
        np.packbits(below_threshold, bitorder="little") & all_seeds_mask
    )
    is_repeat = hashes[1:] == hashes[:-1]
    boundaries[0] = boundaries[-1] = boundaries[1:-1][is_repeat] = boundaries[2:][
        is_repeat
    ] = all_seeds_mask
    boundaries = boundaries.tolist()
    for end_line in range(2, len(boundaries)):
        start_line = end_line
        pending_seeds = boundaries[end_line]
        while pending_seeds:
            start_line -= 1
            if pending_seeds & boundaries[start_line]:
                yield starts[min(start_line, end_line - 2)], starts[end_line - 1] + len(
                    lines[end_line - 1]
                )
                pending_seeds &= ~boundaries[start_line]


def _locate_chunks(
    body: bytes, chunks: Iterator[tuple[int, int]]
) -> Iterator[tuple[int, int, int]]:
    """Yield each distinct chunk's start and end, and the offset to remove from if it is a duplicate.

    Identical chunks overlap in a run of identical lines. Removal starts where the previous occurrence ends, which
    keeps the first occurrence intact.
    """
    last_end_by_content = {}
    for start, end in sorted(set(chunks)):
        content = memoryview(body)[start:end]
        yield start, end, max(start, last_end_by_content.get(content, 0))
        last_end_by_content[content] = end + 1


def find_repeated_chunks(
    documents: DataFrame,
    *,
    hash_lines: int = 2,
    cut_chance: float = 0.75,
    seeds: int = _DEFAULT_SEED_COUNT,
    digest_bits: int = 64,
) -> DataFrame:
    """Return ``(doc_id, edition, start, end)`` for every chunk that is an exact duplicate of an earlier chunk.

    Spans may overlap. With the defaults, a duplicate two-line block, or the edge of a longer one, is missed
    about once in 5,000 times. A lower ``cut_chance`` and fewer ``seeds`` produce fewer, longer chunks.
    Chunks are ordered by ``doc_id``, then edition, then offset. Each span includes its trailing newline.
    Reducing ``digest_bits`` produces more candidates but does not change the result.
    """
    if not (
        hash_lines > 0
        and 0 < cut_chance <= 1
        and 1 <= seeds <= _DEFAULT_SEED_COUNT
        and 1 <= digest_bits <= 64
    ):
        raise ValueError(
            f"settings must be positive, with cut_chance up to 1, seeds to {_DEFAULT_SEED_COUNT} and digest_bits to 64"
        )

    def extract_chunks(batches: Batches) -> Batches:
        for batch in batches:
            locations, digests = [], []
            for doc_id, edition, body in iter_rows([batch]):
                spans = list(
                    _locate_chunks(
                        body, iter_chunk_spans(body, hash_lines, cut_chance, seeds)
                    )
                )
                for start, end, cut_from in spans:
                    locations.append(
                        (
                            doc_id,
                            edition,
                            start,
                            cut_from,
                            min(end + 1, len(body)),
                            end - start,
                        )
                    )
                digests.append(hashes_of(body[start:end] for start, end, _ in spans))
            if locations:
                doc_ids, *int_columns = np.array(locations, np.int64).T
                truncated_digests = (
                    np.concatenate(digests) >> np.uint64(64 - digest_bits)
                ).view(np.int64)
                columns = [
                    doc_ids,
                    *(values.astype(np.int32) for values in int_columns),
                    truncated_digests,
                ]
                yield pa.record_batch(
                    columns,
                    [*DOCUMENT_KEY, "start", "cut_from", "end", "size", "digest"],
                )

    schema = f"{DOCUMENT_KEY_SCHEMA}, start int, cut_from int, end int, size int, digest bigint"
    chunks = checkpoint_to_parquet(
        bodies(documents)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(extract_chunks, schema),
        "line-chunks",
    )
    with_counts = with_group_aggregate(
        chunks, ["digest"], "count(*)", "copies", spread_by=["doc_id", "start"]
    )
    candidates = checkpoint(with_counts.filter("copies > 1").drop("copies"))

    candidates_by_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
        expr("collect_set(struct(digest, start, size)) AS nominees")
    )
    contents = join_list_findings(documents, candidates_by_doc, "inner").selectExpr(
        *DOCUMENT_KEY, _CANDIDATE_BYTES_SQL
    )
    first_occurrences = contents.groupBy("digest", "content").agg(
        expr("min(struct(doc_id, edition, start, size)) AS place")
    )
    duplicates = candidates.join(
        first_occurrences.select("place.*").hint("merge"),
        [*DOCUMENT_KEY, "start", "size"],
        "left_anti",
    )
    return duplicates.selectExpr(*DOCUMENT_KEY, "cut_from AS start", "end")


def remove_repeated_chunks(documents: DataFrame, **settings: int) -> DataFrame:
    """Apply ``remove_spans`` to the output of ``find_repeated_chunks``, returning one row per input row.

    Texts with fewer than two lines have no chunks, so null and empty texts are unchanged. A later duplicate of a
    longer text becomes empty. Duplicate rows count as one document and have the same spans removed. Rows with a
    null id cannot be ordered, so they are unchanged and cause no removals elsewhere. A run of identical lines keeps
    its first two. Texts are chunked in full, using memory proportional to their length. Empty input returns no rows.
    """
    return remove_spans(documents, find_repeated_chunks(documents, **settings))
