"""Tests for hard-negative mining and its index, checked against brute-force scoring of all anchor-row pairs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tallyhound.llm.__main__ import main
from tallyhound.llm.hard_negatives import mine_hard_negatives
from tallyhound.llm.multi_index import (
    MultiIndex,
    Vectors,
    TopKWindows,
    fit_codebooks,
    multi_sequence,
)
from tallyhound.tables import load_table
from tests.helpers import to_sorted_rows, assert_same_rows, make_df
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triples(
    rows, every, positives=5, negatives=5, window_percent=(80, 100)
):
    valid = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    }
    low, high = window_percent
    for anchor, (label, vector) in valid.items():
        if anchor % every:
            continue
        scores = {
            other: sum(a * b for a, b in zip(vector, valid[other][1]))
            for other in valid
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if valid[other][0] == label][
            :positives
        ]:
            in_band = [
                row
                for row in ranked
                if low * scores[positive]
                <= 100 * scores[row]
                <= high * scores[positive]
            ]
            for rank, negative in enumerate(
                [other for other in in_band if valid[other][0] != label][:negatives], 1
            ):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_edge_case_vectors():
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(6, 9))[rng.integers(6, size=450)]
        + rng.normal(0, 0.3, (450, 9))
    ).tolist()
    vectors[::3] = [vectors[0]] * 150
    rows = [
        (vec_id - 20, vector, int(rng.integers(4)))
        for vec_id, vector in enumerate(vectors)
    ]
    invalid = [None, [None] * 9, [math.nan] * 9, [1.0] * 8 + [math.inf], [1e30] * 9]
    edge_cases = [
        [0.0] * 9,
        [],
        [1.0, -2.0],
        [3e6 + 0.3] * 9,
        [3e6 + 0.1] * 9,
        [2.9e6] * 9,
        [2.8e6] * 9,
    ]
    rows += [
        (500 + 10 * i, vector, i % 2) for i, vector in enumerate(invalid + edge_cases)
    ]
    antiparallel = [(700, [1.0] * 9, 7), (701, [-1.0] * 9, 7), (710, [0.5] * 9, 8)]
    return [
        *rows,
        *rows[:30],
        *antiparallel,
        (800, vectors[1], None),
        (None, vectors[1], 1),
    ]


@pytest.mark.parametrize(
    ("sizes", "wanted"),
    [
        ({}, {}),
        (
            {"shard_bytes": 2000, "sample_bytes": 200},
            {"positives": 2, "window_percent": (33, 95)},
        ),
    ],
    ids=["one shard", "many tiles"],
)
def test_triples_equal_brute_force(spark, sizes, wanted):
    rows = make_edge_case_vectors()
    embeddings = with_clashing_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS vector", "2 AS is_anchor"
    )
    triples = mine_hard_negatives(
        embeddings.repartition(3), expr("vec_id % 10 = 0"), **sizes, **wanted
    )
    expected = list(brute_force_triples(rows, 10, **wanted))
    assert len(expected) > 100 and max(triple[-1] for triple in expected) > 2**53
    assert_same_rows(triples, expected)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, None, 1)]],
    ids=["empty", "few", "null"],
)
def test_returns_no_triples_without_anchors(spark, rows):
    triples = mine_hard_negatives(make_df(spark, rows, SCHEMA), expr("vec_id % 10 = 0"))
    assert triples.collect() == [] and dict(triples.dtypes)["rank"] == "int"


def test_multi_sequence_visits_all_cells_in_descending_bound_order():
    first = np.array([1.0, 7, 7, -2])
    second = np.array([0.5, 3, -9])
    bounds, cells = zip(*multi_sequence(first, second))
    assert sorted(cells) == list(range(12)) and list(bounds) == sorted(
        bounds, reverse=True
    )
    assert list(bounds) == np.add.outer(first, second).ravel()[list(cells)].tolist()


def test_search_prunes_most_clustered_rows_at_full_recall():
    rng = np.random.default_rng(4)
    centroids = rng.normal(0, 100, (24, 32))
    components = (
        centroids[rng.integers(24, size=20_000)] + rng.normal(0, 10, (20_000, 32))
    ).astype(np.int64)
    rows = Vectors(np.arange(20_000), rng.integers(5, size=20_000), components)
    index = MultiIndex(rows, fit_codebooks(components[:2000], 32))
    queries = rows.take(slice(100))
    limits = np.full((100, 1), 10**12)
    results = index.search(queries, TopKWindows(-limits, limits, 5), same_label=False)

    scores = np.where(
        queries.labels[:, None] != rows.labels,
        queries.components @ components.T,
        -(10**12),
    )
    assert (
        results[3].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert index.scored < 0.1 * scores.size


@given(
    st.integers(0, 2**32),
    st.integers(2, 5),
    st.sampled_from([1, 3, 10**8]),
    st.integers(1, 30),
    st.booleans(),
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_window_results_are_complete_when_scores_equal_bounds(
    seed, dimensions, step, codewords, same_label
):
    # With few distinct subvectors the radii are zero, so bounds equal scores and many rows tie across cells.
    rng = np.random.default_rng(seed)
    components = step * rng.integers(-2, 3, (40, dimensions))
    rows = Vectors(rng.permutation(40), rng.integers(2, size=40), components)
    scores = components[:6] @ components.T
    floors, ceilings = (
        np.take_along_axis(scores, rng.integers(40, size=(6, 3)), axis=1)
        for _ in range(2)
    )
    index = MultiIndex(rows, fit_codebooks(components[:20], codewords, passes=2))
    results = index.search(
        rows.take(slice(6)), TopKWindows(floors, ceilings, 2), same_label
    )

    expected = []
    for query, window in np.ndindex(floors.shape):
        mask = (floors[query, window] <= scores[query]) & (
            scores[query] <= ceilings[query, window]
        )
        mask &= ((rows.labels == rows.labels[query]) == same_label) & (
            rows.ids != rows.ids[query]
        )
        top_k = sorted(zip(-scores[query, mask], rows.ids[mask]))[:2]
        expected += [
            [query, window, -negated_score, vec_id] for negated_score, vec_id in top_k
        ]
    assert results.T.tolist() == expected


def test_cli_mines_triples_from_sample_vectors(spark, sample_dir, tmp_path):
    main(["training_triples", "--tables", sample_dir, "--output", str(tmp_path)])
    rows = to_sorted_rows(
        load_table(spark, sample_dir, "embeddings").select(
            "vec_id", "embedding", "label"
        )
    )
    expected = list(brute_force_triples(rows, 100))
    assert expected
    assert_same_rows(spark.read.parquet(str(tmp_path / "training_triples")), expected)
