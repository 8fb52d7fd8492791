"""Tests for benchmark decontamination, checked against exact containment for every document-item pair."""

import random
import re
import tracemalloc

import pytest

from tallyhound.llm.decontamination import (
    BenchmarkIndex,
    build_contamination_report,
    decontaminate,
    find_contamination,
)
from tallyhound.llm.line_chunks import remove_repeated_chunks
from tallyhound.llm.spans import rebuild_documents
from tests.helpers import to_sorted_rows, assert_same_rows, make_df
from tests.llm.corpus import documents, random_lines, prose, with_clashing_columns


def normalize_text(text: str | None) -> str:
    return " ".join(re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower(), re.ASCII))


def word_five_grams(text: str) -> set[tuple]:
    words = text.split(" ")
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_matches(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return matches with word 5-gram containment >= 0.8; items under five words are matched as whole phrases."""
    item_entries = [
        (item_id, normalize_text(text), word_five_grams(normalize_text(text)))
        for item_id, text in items
        if normalize_text(text)
    ]
    doc_entries = [
        (doc_id, normalize_text(text), word_five_grams(normalize_text(text)))
        for doc_id, text in rows
    ]
    containments = [
        (
            doc_id,
            item_id,
            (
                len(ngrams & doc_ngrams) / len(ngrams)
                if ngrams
                else float(f" {item} " in f" {text} ")
            ),
        )
        for doc_id, text, doc_ngrams in doc_entries
        for item_id, item, ngrams in item_entries
    ]
    return [match for match in containments if match[2] >= 0.8]


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    items = [
        prose(rng, size) for size in (2, 5, 6, 8, 9, 13, 14, 21, 37, 60, 69, 300, 1500)
    ]
    texts = [prose(rng, 200) for _ in range(20)] + [
        None,
        "",
        items[0],
        f"{prose(rng, 60_000)} {items[3]}",
    ]
    for item in items:
        words = item.split()
        mid = len(words) // 2
        split_item = " ".join([*words[mid - 4 :], prose(rng, 3000), *words[:mid]])
        variants = [
            item,
            ",\n".join(words).upper(),
            split_item,
            " ".join([*words[:mid], "changed", *words[mid + 1 :]]),
        ]
        variants += [
            " ".join(words[: round(len(words) * fraction)])
            for fraction in (0.5, 0.78, 0.82, 0.86, 0.9)
        ]
        texts += [
            f"{prose(rng, rng.randrange(400))} {variant} {prose(rng, 50)}"
            for variant in variants
        ]
    rows = [
        *enumerate(texts),
        (None, items[6]),
        (900, " ".join(items)),
        (900, " ".join(items)),
        (900, "clean"),
    ]
    return rows, [
        *enumerate(items),
        (50, None),
        (51, ""),
        (None, items[7]),
        (8, items[8]),
    ]


def benchmark(spark, items: list[tuple]):
    return with_clashing_columns(make_df(spark, items, "item_id bigint, text string"))


@pytest.mark.parametrize("options", [{}, {"block_bytes": 8000}], ids=str)
def test_matches_equal_brute_force(spark, options):
    rows, items = make_contaminated_corpus()
    matches = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    assert_same_rows(matches.drop("edition"), brute_force_matches(rows, items))


@pytest.mark.usefixtures("either_route")
def test_drops_only_contaminated_rows(spark):
    rows, items = make_contaminated_corpus()
    clean_docs = decontaminate(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(
        clean_docs,
        documents(
            spark, [row for row in rows if not brute_force_matches([row], items)]
        ),
    )


def test_short_and_unspaced_items_are_found_inside_long_texts(spark):
    rng = random.Random(2)
    items = [
        (1, "Who wrote Moby Dick?"),
        (2, "世界上最高的山峰是哪一座？"),
        (3, "长江"),
    ]
    snippets = [
        "WHO wrote, moby dick",
        "who wrote moby",
        "请问：世界上最高的山峰是哪一座呢。",
        "最高的山",
        "我爱长江啊",
    ]
    rows = [
        (doc_id, f"{prose(rng, 3000)} {text} {prose(rng, 3000)}")
        for doc_id, text in enumerate(snippets)
    ]
    matches = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert to_sorted_rows(matches.drop("edition")) == [
        (0, 1, 1.0),
        (2, 2, 1.0),
        (4, 3, 1.0),
    ]


def test_partially_removed_item_is_detected_in_original_document(spark):
    rng = random.Random(3)
    shared_prefix = random_lines(rng, 2)
    items = [
        (item_id, "\n".join(shared_prefix + random_lines(rng, 3))) for item_id in (1, 2)
    ]
    clean_rows = [(3, prose(rng, 50)), (None, "no id")]
    originals = documents(spark, [*items, *clean_rows, (None, items[0][1])])
    edited = rebuild_documents(remove_repeated_chunks(originals))
    assert {
        row.doc_id for row in decontaminate(edited, benchmark(spark, items)).collect()
    } == {2, 3, None}
    assert_same_rows(
        decontaminate(edited, benchmark(spark, items), originals),
        documents(spark, clean_rows),
    )


def test_long_item_does_not_inflate_memory_for_short_documents():
    rng = random.Random(1)
    item = prose(rng, 70_000).encode()
    tokenized_docs = [prose(rng, 100).encode().split() for _ in range(255)] + [
        item.split()
    ]
    tracemalloc.start()
    try:
        matches = list(
            BenchmarkIndex.build([item], 5, 0.8, 1e-6).matches(tokenized_docs)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert matches == [(255, 0, 1.0)] and peak_bytes < 64 << 20


@pytest.mark.parametrize("threshold, needed", [(0.8, 80), (0.07, 7), (1.0, 100)])
def test_matches_shortest_document_that_can_meet_threshold(threshold, needed):
    words = [b"w%d" % i for i in range(104)]
    index = BenchmarkIndex.build([b" ".join(words)], 5, threshold, 1e-6)
    assert list(index.matches([words[: needed + 3], [], words[: needed + 4]])) == [
        (2, 0, threshold)
    ]
    assert list(index.matches([words[: needed + 3]])) == []


def test_empty_tables(spark):
    assert to_sorted_rows(
        build_contamination_report(
            documents(spark, [(1, "a text")]), benchmark(spark, [])
        )
    ) == [(1, False, 0, 0)]
    assert (
        decontaminate(
            documents(spark, [(1, None), (2, "")]), benchmark(spark, [(1, "an item")])
        ).count()
        == 2
    )
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "an item")])).count()
        == 0
    )
