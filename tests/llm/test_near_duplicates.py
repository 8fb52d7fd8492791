"""Tests for SimHash and embedding deduplication against brute-force pairwise comparisons."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhound.llm import queries
from tallyhound.llm import embedding_dedup
from tallyhound.llm.cell_tree import CellTree
from tallyhound.llm.embedding_dedup import Subspaces, group_similar_embeddings
from tallyhound.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_pivot_candidates,
    group_by_simhash,
)
from tallyhound.llm.tiles import deal_tiles
from tallyhound.tables import load_table
from tests.helpers import to_sorted_rows, assert_same_rows, make_df
from tests.llm.corpus import (
    documents,
    flood_fill_components,
    prose,
    with_clashing_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = np.array(
        [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def near_duplicate_groups(
    fingerprints: list[int], max_distance: int = 4
) -> list[set[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return flood_fill_components(len(fingerprints), edges)


def smallest_id(ids: list, group: set[int]):
    return min((ids[i] for i in group if ids[i] is not None), default=None)


def make_near_duplicates() -> list[tuple]:
    rng = random.Random(0)
    texts = [prose(rng, size) for size in (1, 2, 3, 4, 5, 40_000)]
    for _ in range(6):
        words = prose(rng, 600).split()
        for _ in range(12):
            words[rng.randrange(600)] = prose(rng, 1)
            texts.append(" ".join(words))
    texts += [texts[-1]] * 40 + [
        None,
        "",
        " \t\n",
        "ÉA b c\x1fd",
        "éa B c\x1fd",
        "One\x0bTWO\r\n",
        "one two",
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    edge_cases = [
        (None, texts[8]),
        (None, "alone"),
        (900, "twice"),
        (900, "twice"),
        (901, "same id"),
        (901, "other text"),
    ]
    return [*zip(ids, texts), *edge_cases]


@pytest.mark.usefixtures("either_route")
def test_simhash_groups_match_brute_force(spark):
    ids, texts = zip(*make_near_duplicates())
    fingerprints = list(map(plain_fingerprint, texts))
    groups = near_duplicate_groups(fingerprints)
    assert any(len({fingerprints[i] for i in group}) > 5 for group in groups)
    actual = group_by_simhash(
        documents(spark, make_near_duplicates()), shard_size=8
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id, row.group_size)
            for row in actual
        ],
        [
            (doc_id, value, smallest_id(ids, group), len(group))
            for doc_id, value, group in zip(ids, fingerprints, groups)
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    ids, texts = zip(*make_near_duplicates())
    groups = set(
        map(frozenset, near_duplicate_groups(list(map(plain_fingerprint, texts))))
    )
    docs_df = documents(spark, make_near_duplicates())
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        smallest_id(ids, group) for group in groups
    )
    assert set(deduped_rows) <= set(docs_df.collect())
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_simhash_query_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *to_sorted_rows(
            load_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = [
        smallest_id(ids, group) for group in near_duplicate_groups(fingerprints)
    ]
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), component_ids)
    assert_same_rows(queries.simhash_near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(("distance", "shard_size"), [(4, 16), (7, 100), (0, 100)])
def test_dense_fingerprint_components_match_brute_force(spark, distance, shard_size):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(63) for _ in range(300)]
    for centre in [fingerprints[0]] * 300 + fingerprints[:200]:
        fingerprints.append(
            centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        )
    fingerprints = sorted(set(fingerprints))
    edges = to_sorted_rows(
        link_fingerprints(
            make_df(spark, zip(fingerprints), "node bigint"),
            distance,
            shard_size=shard_size,
        )
    )
    indexed_edges = [
        (fingerprints.index(src), fingerprints.index(dst)) for src, dst in edges
    ]
    assert flood_fill_components(
        len(fingerprints), indexed_edges
    ) == near_duplicate_groups(fingerprints, distance)


def test_pivot_filter_prunes_by_chebyshev_distance():
    rng = np.random.default_rng(2)
    fingerprints = rng.integers(0, 2**64, 700, np.uint64)
    pivots = rng.integers(0, 2**64, 32, np.uint64)
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots[:8]).astype(int)
    expected = np.argwhere(
        np.triu(np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2) <= 4, 1)
    )
    assert np.array_equal(
        np.concatenate(
            list(find_pivot_candidates(fingerprints, pivots[:8], 4)), axis=1
        ).T,
        expected,
    )
    assert (
        sum(len(left) for left, _ in find_pivot_candidates(fingerprints, pivots, 4))
        < 10
    )


def test_skewed_cell_is_split_into_bounded_tiles(spark):
    nodes_df = spark.range(3000).selectExpr(
        "id AS node", "if(id < 1000, -1, id % 50) AS cell"
    )
    assert (
        deal_tiles(nodes_df, 100)
        .groupBy("cell", "tile")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 260
    )


def test_cell_tree_finds_all_cells_within_radius():
    points = np.random.default_rng(3).normal(size=(600, 3)).round(1)
    tree = CellTree.fit(points, 64)
    assigned_cells = tree.homes(points)
    probes = set(zip(*tree.within(points, 0.3)))
    neighbour_pairs = np.argwhere(
        ((points[:, None] - points) ** 2).sum(axis=2) < 0.2999
    )
    assert {
        (left, assigned_cells[right]) for left, right in neighbour_pairs
    } <= probes and len(probes) < 600 * 16


@pytest.mark.parametrize("dimension", [1, 5, 64, 100])
def test_rotation_preserves_cosine_similarity(dimension):
    vectors = np.random.default_rng(4).normal(size=(20, dimension))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rotated = np.hstack(list(Subspaces(0.95, 8).rotate(vectors))) / 2**20
    assert rotated @ rotated.T == pytest.approx(unit_vectors @ unit_vectors.T, abs=1e-5)


def make_vectors_with_edge_cases() -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 64))
    cluster = centres[0] + rng.normal(size=(250, 64)) * 0.2
    borderline = np.repeat(centres, 6, axis=0) + rng.normal(size=(240, 64)) * 0.23
    chain = [[np.cos(angle), np.sin(angle), 0] for angle in np.arange(0, 3, 0.3)]
    vectors = [
        *cluster.tolist(),
        *borderline.tolist(),
        *chain,
        *[cluster[0].tolist()] * 30,
        (cluster[1] * 1e30).tolist(),
    ]
    vectors += [
        None,
        [],
        [0.0] * 64,
        [0.0] * 64,
        [1.0, None],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 0.0],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [
        *rows,
        (None, chain[0]),
        (None, None),
        (2000, [3.0]),
        (2000, [3.0]),
        (2001, [-3.0]),
    ]


def brute_force_embedding_groups(rows: list[tuple]) -> list[tuple]:
    ids, unit_vectors = [row[0] for row in rows], {}
    for i, (_, vector) in enumerate(rows):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            unit_vectors[i] = np.array(vector) / np.linalg.norm(vector)
    same_dim_pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [
        (a, b) for a, b in same_dim_pairs if unit_vectors[a] @ unit_vectors[b] >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = [
        smallest_id(ids, group) for group in flood_fill_components(len(rows), edges)
    ]
    return [
        (ids[i], degrees[i], component_id, ids[i] == component_id)
        for i, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"cell_size": 30}, {"cell_size": 20, "block_size": 4, "sample_values": 0}],
    ids=str,
)
def test_embedding_groups_match_brute_force(spark, settings):
    embeddings_df = make_df(
        spark, make_vectors_with_edge_cases(), "vec_id bigint, embedding array<float>"
    )
    expected = brute_force_embedding_groups(
        [tuple(row) for row in embeddings_df.collect()]
    )
    assert_same_rows(
        group_similar_embeddings(
            with_clashing_columns(embeddings_df.repartition(3)), **settings
        ),
        expected,
    )


def test_embedding_groups_handle_values_outside_float32_range_and_empty_input(spark):
    schema = "vec_id bigint, embedding array<double>"
    extremes_df = make_df(
        spark, [(1, [1e300, 2e300]), (2, [1e-300, 2e-300]), (3, [2.0, -1.0])], schema
    )
    assert to_sorted_rows(group_similar_embeddings(extremes_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert group_similar_embeddings(make_df(spark, [], schema)).count() == 0


@pytest.mark.parametrize("dimension", [64, 768])
def test_full_vectors_are_shuffled_only_for_candidate_pairs(
    spark, monkeypatch, dimension
):
    rng = np.random.default_rng(dimension)
    full_vector_counts = []
    original_deal_tiles = embedding_dedup.deal_tiles
    vectors = rng.standard_normal((600, dimension))
    for i, cosine in zip(range(0, 40, 2), [0.950001, 0.949999] * 10):
        base, orthogonal = np.linalg.qr(vectors[i : i + 2].T)[0].T
        vectors[i : i + 2] = base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal

    def deal_tiles_spy(df, size):
        if "vector" in df.columns:
            full_vector_counts.append(df.select("node").distinct().count())
        return original_deal_tiles(df, size)

    monkeypatch.setattr(embedding_dedup, "deal_tiles", deal_tiles_spy)
    embeddings_df = make_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )
    linked_df = group_similar_embeddings(embeddings_df, cell_size=200).filter(
        "n_links > 0"
    )
    assert sorted(row.vec_id for row in linked_df.collect()) == [
        i for i in range(40) if i % 4 < 2
    ]
    assert full_vector_counts == [40]
