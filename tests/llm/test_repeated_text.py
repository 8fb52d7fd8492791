"""Tests for chunk, unit and substring deduplication against single-process reference implementations."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhound.llm.documents import bodies
from tallyhound.llm.line_chunks import iter_chunk_spans, remove_repeated_chunks
from tallyhound.llm.spans import rebuild_documents
from tallyhound.llm.suffix_array import iter_sorted_buckets
from tallyhound.llm.suffix_dedup import _detect_hot_anchors, remove_repeated_substrings
from tallyhound.llm.suffix_pieces import PieceSplitter
from tallyhound.llm.unit_dedup import (
    extract_normalised_words,
    remove_repeated_units,
    repeated_units,
)
from tests.helpers import to_sorted_rows, assert_same_rows
from tests.llm.corpus import documents, random_lines, prose, remove_spans

REMOVERS = [remove_repeated_chunks, remove_repeated_units, remove_repeated_substrings]
REPEATING_UNITS = st.sampled_from([b"a", b"ab", b"\0", b"\xffab", b"abcdefg"])


def make_overlapping_corpus() -> list[tuple]:
    rng = random.Random(0)
    blocks = [random_lines(rng, size) for size in (2, 5, 12, 30)]
    footer = prose(rng, 12)
    texts = []
    for _ in range(50):
        lines = (
            random_lines(rng, rng.randint(0, 6))
            + rng.choice(blocks)
            + random_lines(rng, rng.randint(0, 6))
        )
        texts.append(
            "\n".join(lines + [footer] * rng.randint(0, 1))
            + rng.choice(["", "\n", "\n\n"])
        )
    long_text = "\n".join(random_lines(rng, 1500))
    texts += [texts[0]] * 30 + [
        long_text,
        f"{long_text[70_000:]}\n{footer}",
        "\n".join(blocks[3] * 3),
        "\r\n".join(blocks[2]),
    ]
    texts += [
        None,
        "",
        "\n\n\n",
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab" * 900,
        "ba" * 40,
        "\0" * 80,
        "x" + "\0" * 60,
    ]
    texts += ["é" * 30 + "a", "ĩ" + "é" * 25]
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    extra_text = "\n".join(random_lines(rng, 8))
    return [
        *rows,
        (None, texts[1]),
        (None, extra_text),
        (1000, extra_text),
        (1000, extra_text),
        rows[5],
        (1001, texts[2]),
        (1001, texts[3]),
    ]


def collect_cleaned_rows(deduped_df) -> list[tuple]:
    rows = deduped_df.collect()
    for row in rows:
        assert row.kept == remove_spans(row.document.text, row.spans)
        assert row.n_removed == len((row.document.text or "").encode()) - len(row.kept)
        assert all(
            left.end < right.start for left, right in zip(row.spans, row.spans[1:])
        )
    return [(row.doc_id, bytes(row.kept)) for row in rows]


def find_duplicate_spans(
    rows: list[tuple], extract_units, within_document: bool
) -> dict[tuple, list]:
    """Map each distinct row to the spans of its ``(start, end, key)`` units whose key has already been seen."""
    first_doc_ids, spans = {}, dict.fromkeys(rows, ())
    for doc_id, text in sorted({row for row in rows if None not in row}):
        spans[doc_id, text] = []
        for start, end, key in extract_units(text.encode()):
            if key in first_doc_ids and (
                within_document or first_doc_ids[key] < doc_id
            ):
                spans[doc_id, text].append((start, end))
            first_doc_ids.setdefault(key, doc_id)
    return spans


def expected_rows(
    rows: list[tuple], extract_units, within_document: bool = True
) -> list[tuple]:
    spans = find_duplicate_spans(rows, extract_units, within_document)
    return [(doc_id, remove_spans(text, spans[doc_id, text])) for doc_id, text in rows]


def sliding_windows(length: int):
    return lambda body: (
        (i, i + length, body[i : i + length]) for i in range(len(body) - length + 1)
    )


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.tuples(REPEATING_UNITS, st.integers(0, 90)), max_size=8))
def test_sorted_buckets_form_suffix_array(runs):
    text = b"".join(unit * count for unit, count in runs)
    buckets = iter_sorted_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_size=40
    )
    assert [i for bucket in buckets for i in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_bucket_sizes_stay_near_target():
    text = np.frombuffer(prose(random.Random(1), 20_000).encode(), np.uint8)
    assert (
        max(map(len, iter_sorted_buckets(text, np.arange(len(text)), bucket_size=4096)))
        < 8192
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_pieces": 700, "bucket_size": 500, "passes": 3},
        {"length": 21, "anchor": 10, "passes": 1},
    ],
    ids=str,
)
def test_suffix_dedup_matches_brute_force(spark, options):
    rows = make_overlapping_corpus()
    expected = expected_rows(
        rows, sliding_windows(options.get("length", 50)), within_document=False
    )
    assert_same_rows(
        collect_cleaned_rows(
            remove_repeated_substrings(documents(spark, rows), **options)
        ),
        expected,
    )


@pytest.mark.parametrize("doc_id", [1, 2, 3])
def test_detects_hot_anchors_in_single_large_document(spark, doc_id):
    def has_hot_anchor(text: str) -> bool:
        bodies_df = bodies(documents(spark, [(doc_id, text), (8, None), (9, "")]))
        return _detect_hot_anchors(
            bodies_df, PieceSplitter(50, 16), shard_pieces=12_800
        ).any()

    rng = random.Random(doc_id)
    repeated_phrase = prose(rng, 10)
    assert has_hot_anchor("".join(f"{repeated_phrase} {i}\n" for i in range(12_800)))
    assert not has_hot_anchor(prose(rng, 100_000))


def line_chunks(body: bytes):
    return (
        (start, end + 1, body[start:end])
        for start, end in iter_chunk_spans(body, 2, 1 / 3, 1)
    )


def line_pairs(body: bytes):
    non_blank_lines = [
        line for line in re.finditer(rb"[^\n]+", body) if line[0].strip()
    ]
    previous_pair = None
    for first, second in pairwise(non_blank_lines):
        pair = body[first.start() : second.end()]
        yield (
            first.end() + 1 if pair == previous_pair else first.start()
        ), second.end() + 1, pair
        previous_pair = pair


@pytest.mark.usefixtures("either_route")
def test_chunk_dedup_matches_brute_force(spark):
    rows = make_overlapping_corpus()
    assert_same_rows(
        collect_cleaned_rows(remove_repeated_chunks(documents(spark, rows))),
        expected_rows(rows, line_pairs),
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    rows = make_overlapping_corpus()
    deduped_df = remove_repeated_chunks(documents(spark, rows), digest_bits=3)
    assert_same_rows(collect_cleaned_rows(deduped_df), expected_rows(rows, line_pairs))


def test_removes_short_multiline_duplicates_regardless_of_context(spark):
    rng = random.Random(5)
    blocks = [random_lines(rng, size) for size in (1, 2, 3, 4, 5)]
    rows, expected = [], []
    for doc_id, block in enumerate(blocks * 8):
        prefix = random_lines(rng, rng.randint(0, 4))
        suffix = random_lines(rng, rng.randint(1, 4))
        retained_lines = block if doc_id < len(blocks) or len(block) == 1 else []
        rows.append((doc_id, "\n".join(prefix + block + suffix)))
        expected.append((doc_id, "\n".join(prefix + retained_lines + suffix).encode()))
    assert_same_rows(
        collect_cleaned_rows(remove_repeated_chunks(documents(spark, rows))), expected
    )


def test_chunk_dedup_with_sparse_boundaries_matches_brute_force(spark):
    rows = make_overlapping_corpus()
    deduped_df = remove_repeated_chunks(
        documents(spark, rows), cut_chance=1 / 3, seeds=1
    )
    assert_same_rows(collect_cleaned_rows(deduped_df), expected_rows(rows, line_chunks))
    assert expected_rows(rows, line_chunks) != expected_rows(rows, line_pairs)


@pytest.mark.parametrize("size", [2, 3, 4, 5])
def test_shared_chunks_cover_nearly_all_duplicate_blocks(size):
    rng, n_covered = random.Random(size), 0

    def chunk_with_context(block: list[str]) -> set[bytes]:
        body = "\n".join(random_lines(rng, 3) + block + random_lines(rng, 2)).encode()
        return {body[start:end] for start, end in iter_chunk_spans(body, 2, 0.75, 8)}

    for block in (random_lines(rng, size) for _ in range(500)):
        n_covered += set(
            b"\n".join(chunk_with_context(block) & chunk_with_context(block))
            .decode()
            .split("\n")
        ) == set(block)
    assert n_covered >= 498


def test_run_of_identical_lines_keeps_only_first_pair(spark):
    def make_text(doc_id: int, line: str, count: int) -> str:
        return f"head {doc_id}\n" + f"{line}\n" * count + f"foot {doc_id}"

    runs = [
        (1, "again", 100, 2),
        (2, "again", 3, 0),
        (3, "odd", 7, 2),
        (4, "thrice", 3, 2),
        (5, "twice", 2, 2),
    ]
    docs_df = documents(
        spark,
        [(doc_id, make_text(doc_id, line, count)) for doc_id, line, count, _ in runs],
    )
    expected = [
        (doc_id, make_text(doc_id, line, n_retained).encode())
        for doc_id, line, _, n_retained in runs
    ]
    assert_same_rows(collect_cleaned_rows(remove_repeated_chunks(docs_df)), expected)


def test_chunks_cover_all_lines_and_are_shift_resistant():
    rng = random.Random(2)
    block = random_lines(rng, 300)

    def get_chunks(lines: list[str]) -> list[bytes]:
        return [chunk for _, _, chunk in line_chunks("\n".join(lines).encode())]

    assert (
        list(dict.fromkeys(b"\n".join(get_chunks(block)).decode().split("\n"))) == block
    )
    assert all(b"\n" in chunk for chunk in get_chunks(block))
    shifted_chunks = get_chunks(
        random_lines(rng, 1) + block[:150] + random_lines(rng, 1) + block[150:]
    )
    assert (
        len(shifted_chunks) > 80
        and len(set(get_chunks(block)) - set(shifted_chunks)) <= 5
    )


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("options", [{}, {"min_bytes": 50}], ids=str)
def test_line_dedup_matches_brute_force(spark, options):
    def iter_eligible_lines(body: bytes):
        start = 0
        for line in body.split(b"\n"):
            if len(key := b" ".join(line.split())) >= options.get("min_bytes", 1):
                yield start, start + len(line) + 1, key
            start += len(line) + 1

    rows = make_overlapping_corpus()
    deduped_df = remove_repeated_units(
        documents(spark, rows), passage_words=None, **options
    )
    assert_same_rows(
        collect_cleaned_rows(deduped_df), expected_rows(rows, iter_eligible_lines)
    )


def test_combined_line_and_passage_dedup_matches_brute_force(spark):
    def normalise(text: bytes) -> str:
        return " ".join(re.sub(r"[,.!]", "", text.decode().lower()).split())

    def iter_lines(body: bytes):
        return (
            (*line.span(), normalise(line[0]))
            for line in re.finditer(rb".*\n?", body)
            if normalise(line[0])
        )

    def iter_passages(body: bytes):
        words = list(re.finditer(rb"\S+", body))
        return (
            (a.start(), b.end(), normalise(body[a.start() : b.end()]))
            for a, b in zip(words, words[49:])
        )

    rng = random.Random(7)
    shared_passages = [prose(rng, size) for size in (8, 25, 50, 51, 75, 200)]
    footers = random_lines(rng, 4)
    formatters = [str, str.upper, lambda text: text.replace(" ", ",  ") + "!"]
    rows = [(100, None), (101, ""), (None, shared_passages[5])]
    for doc_id in range(60):
        passage, footer = (
            rng.choice(formatters)(rng.choice(texts))
            for texts in (shared_passages, footers)
        )
        rows.append(
            (
                doc_id,
                f"{prose(rng, 30)} a{doc_id} {passage} z{doc_id}\n{footer}\nend{doc_id}",
            )
        )
    line_spans = find_duplicate_spans(rows, iter_lines, True)
    passage_spans = find_duplicate_spans(rows, iter_passages, False)
    expected = [
        (row[0], remove_spans(row[1], [*line_spans[row], *passage_spans[row]]))
        for row in rows
    ]
    assert_same_rows(
        collect_cleaned_rows(remove_repeated_units(documents(spark, rows))), expected
    )


def test_removes_duplicate_lines_regardless_of_length(spark):
    docs_df = documents(
        spark,
        [
            (1, "Read more.\none\nA\n"),
            (2, "two\n\nread MORE\na\n"),
            (3, "three\n\nthree"),
        ],
    )
    expected = [(1, b"Read more.\none\nA\n"), (2, b"two\n\n"), (3, b"three\n\n")]
    assert_same_rows(collect_cleaned_rows(remove_repeated_units(docs_df)), expected)


@settings(deadline=None, database=None)
@given(
    st.one_of(
        st.binary(), st.text().map(str.encode), st.text(" \n.aß́ ").map(str.encode)
    )
)
def test_normalised_words_preserve_original_offsets(body):
    words, offsets = extract_normalised_words(body)
    assert [extract_normalised_words(body[start:end])[0] for start, end in offsets] == [
        [word] for word in words
    ]


def test_repeated_units_normalises_text_and_reports_first_occurrence_by_rank(spark):
    docs_df = documents(
        spark, [(1, "é first\nSTRASSE,  Café!\nlast"), (2, "straße café\nown")]
    )
    location_cols = ["doc_id", "start", "end", "first_doc_id", "first_start"]
    assert to_sorted_rows(
        repeated_units(docs_df, min_bytes=5).select(*location_cols)
    ) == [(2, 0, 15, 1, 9)]
    assert to_sorted_rows(
        repeated_units(docs_df, min_bytes=5, rank="-doc_id").select(*location_cols)
    ) == [(1, 9, 26, 2, 0)]
    assert to_sorted_rows(
        repeated_units(docs_df, passage_words=None, rank="nullif(doc_id, 1)").select(
            "doc_id"
        )
    ) == [(1,)]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    docs_df = documents(
        spark,
        [(1, "one two\nthree\n\nfour"), (2, "five\n \none\ntwo three\n\nsix\nfour")],
    )
    deduped_df = remove_repeated_units(docs_df, unit="paragraph", min_bytes=1)
    assert dict(collect_cleaned_rows(deduped_df))[2] == b"five\n \nsix\nfour"


def test_removes_only_duplicate_passages_within_lines(spark):
    rng = random.Random(3)
    passages = [prose(rng, 50) for _ in range(40)]
    rows = [
        (i, f"{prose(rng, 1 + i)} {passages[i % 40]} {prose(rng, 30)}")
        for i in range(120)
    ]
    for row in remove_repeated_units(
        documents(spark, [*rows, (-1, "again " * 300)])
    ).collect():
        assert len(row.spans) == (row.doc_id >= 40)
        for start, end in row.spans:
            removed_text = row.document.text.encode()[start:end].decode()
            assert (
                removed_text in passages[row.doc_id % 40]
                and len(removed_text.split()) > 25
            )


@pytest.mark.usefixtures("either_route")
def test_removes_duplicate_passages_in_full(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for i in range(30):
        passage = prose(rng, 50 + 3 * i)
        # The first document truncates the passage at both ends, so the third fully matches only the second.
        rows.append(
            (i, f"{prose(rng, 30)} {' '.join(passage.split()[3:-3])} {prose(rng, 30)}")
        )
        rows.append((100 + i, f"{prose(rng, i)} one {passage} two {prose(rng, 30)}"))
        prefix = f"{prose(rng, 30)} three "
        suffix = f" four {prose(rng, i)}"
        rows.append((200 + i, prefix + passage.upper() + suffix))
        expected[200 + i] = (prefix + suffix).encode()
    cleaned_by_id = dict(
        collect_cleaned_rows(remove_repeated_units(documents(spark, rows)))
    )
    assert {doc_id: cleaned_by_id[doc_id] for doc_id in expected} == expected
    assert all(
        cleaned_by_id[doc_id] == text.encode() for doc_id, text in rows if doc_id < 100
    )


@pytest.mark.parametrize("remove", REMOVERS)
def test_rebuild_documents_preserves_schema(spark, remove):
    text = "\n".join(random_lines(random.Random(4), 4))
    docs_df = documents(spark, [(1, text), (2, text), (3, None)]).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    result_df = rebuild_documents(remove(docs_df))
    assert result_df.dtypes == docs_df.dtypes
    expected = [(1, text, len(text), "a.b"), (2, "", 0, "a.b"), (3, None, None, "a.b")]
    assert (
        to_sorted_rows(result_df.select("doc_id", "text", "n_chars", "`a.b`"))
        == expected
    )
    assert rebuild_documents(remove(documents(spark, []))).count() == 0
