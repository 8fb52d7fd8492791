"""Test skew-aware joins, ranking and connected components for correctness and hot-key splitting."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhound.operators import components
from tallyhound.operators.components import connected_components
from tallyhound.operators.dedup import merge_same_postcode
from tallyhound.operators.joins import (
    fits_broadcast,
    lookup_join,
    null_safe_join,
    skew_join,
    with_group_aggregate,
)
from tallyhound.operators.merging import ROW_COUNT_AGGREGATE, with_merged_row_count
from tallyhound.operators.ranking import (
    with_row_number,
    with_rank,
    with_exclusive_prefix_sum,
)
from tallyhound.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, session_settings
from tests.helpers import FORCE_SPLIT_CONF, to_sorted_rows, assert_same_rows, make_df

FIXED_PARTITIONS_CONF = FORCE_SPLIT_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key and the same value."""
    return spark.range(0, 4000, 1, 4).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, string(id % 601)) AS key",
        "if(id % 2 = 0, 0, id % 7) AS value",
    )


def max_partition_fraction(df) -> float:
    sizes = Counter(
        row.part for row in df.select("*", spark_partition_id().alias("part")).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_null_safe_join(spark, skewed, how):
    names = make_df(
        spark,
        [(None, "none"), (None, "again"), ("5", "five"), ("x", "unused")],
        "key string, name string",
    )
    expected = null_safe_join(skewed, names, ["key"], how)
    assert_same_rows(skew_join(skewed, names, ["key"], how, spread_by=["id"]), expected)


def test_skew_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(
            spark.range(3), make_df(spark, [(1,)], "id int"), ["id"], spread_by=["id"]
        )


def test_hot_key_is_spread_across_partitions(spark, skewed):
    key_counts = skewed.groupBy("key").count()
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        assert (
            max_partition_fraction(null_safe_join(skewed, key_counts, ["key"])) >= 0.5
        )
        assert (
            max_partition_fraction(
                lookup_join(skewed, key_counts, ["key"], spread_by=["id"])
            )
            < 0.2
        )
        assert (
            max_partition_fraction(
                with_group_aggregate(skewed, ["key"], "count(*)", "n", spread_by=["id"])
            )
            < 0.2
        )
        assert (
            max_partition_fraction(with_row_number(skewed, ["key", "value", "id"]))
            < 0.2
        )


def test_fits_broadcast_accounts_for_string_length(spark):
    with session_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert fits_broadcast(make_df(spark, [("x",), (None,)], "text string"))
        assert not fits_broadcast(make_df(spark, [("x" * 1000,)], "text string"))


@pytest.mark.usefixtures("either_route")
def test_group_aggregate_matches_window_function(skewed):
    expected = skewed.selectExpr("*", "sum(id) OVER (PARTITION BY key) AS total")
    assert_same_rows(
        with_group_aggregate(skewed, ["key"], "sum(id)", "total", spread_by=["id"]),
        expected,
    )


@pytest.mark.usefixtures("either_route")
def test_row_number_matches_window_function(skewed):
    expected = skewed.selectExpr("*", "row_number() OVER (ORDER BY key, id)")
    assert_same_rows(with_row_number(skewed, ["key", "id"]), expected)


@pytest.mark.usefixtures("either_route")
def test_rank_matches_window_function(skewed):
    ranked_df = with_rank(skewed, ["key"], ["value"], ["id"]).select(
        "key", "value", "rank", "group_size"
    )
    window_exprs = [
        "row_number() OVER (PARTITION BY key ORDER BY value)",
        "count(*) OVER (PARTITION BY key)",
    ]
    assert_same_rows(ranked_df, skewed.selectExpr("key", "value", *window_exprs))


def test_exclusive_prefix_sum_matches_window_function(spark, skewed):
    expected = skewed.selectExpr(
        "*", "sum(id) OVER (PARTITION BY key ORDER BY id) - id"
    )
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        prefix_sums = with_exclusive_prefix_sum(skewed, "key", ["id"], "id", "before")
        assert_same_rows(prefix_sums, expected)
        assert max_partition_fraction(prefix_sums) < 0.3


def test_skewed_postcode_merge_is_spread_across_partitions(spark, skewed):
    df = skewed.selectExpr(
        "id AS row_id",
        "id % 5 = 0 AS is_sparse",
        "'one' AS block",
        "if(id % 3 = 0 OR id % 601 < 20, NULL, string(id)) AS chip",
        "key AS postcode",
        "if(id % 9 = 0, 'Dead', 'Alive') AS status",
    )
    target_ids, statuses = {}, defaultdict(list)
    for row in sorted(
        df.collect(), key=lambda row: (row.chip is None, row.is_sparse, row.row_id)
    ):
        target_id = target_ids.setdefault(row.postcode, row.row_id)
        statuses[target_id if row.chip is None else row.row_id].append(row.status)
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        merged_df = merge_same_postcode(
            with_merged_row_count(df), ROW_COUNT_AGGREGATE
        ).select("row_id", "status", "merged_rows")
        assert_same_rows(
            merged_df,
            [
                (target_id, max(values), len(values))
                for target_id, values in statuses.items()
            ],
        )
        assert max_partition_fraction(merged_df) < 0.2


def brute_force_components(edges):
    components = []
    for scope, src, dst in edges:
        if None not in (src, dst) and src != dst:
            nodes = {(scope, src), (scope, dst)}
            overlapping = [component for component in components if component & nodes]
            components = [
                component for component in components if not component & nodes
            ] + [nodes.union(*overlapping)]
    return set(map(frozenset, components))


@pytest.mark.usefixtures("either_route")
def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    edges = [("chain", f"{i:04}", f"{i + 1:04}") for i in range(200)]
    edges += [("star", "hub", str(i)) for i in range(100)] + [
        ("star", str(i), "hub") for i in range(50)
    ]
    edges += [(None, str(i), str((i + 1) % 9)) for i in range(9)]
    edges += [
        (rng.choice(["", "a"]), str(rng.randrange(90)), str(rng.randrange(90)))
        for _ in range(100)
    ]
    edges += [("odd", "self", "self"), ("odd", "half", None), ("odd", "", "0")]

    labels = connected_components(
        make_df(spark, edges, "scope string, src string, dst string"), ["scope"]
    )
    actual = defaultdict(list)
    for scope, node, component in to_sorted_rows(labels):
        actual[scope, component].append((scope, node))
    assert set(map(frozenset, actual.values())) == brute_force_components(edges)
    assert all(
        members.count(label) == 1 and min(members) == label
        for label, members in actual.items()
    )


@pytest.mark.usefixtures("either_route")
def test_numeric_components_are_labeled_by_min_node(spark):
    edges = (
        spark.range(-20, 40).filter("id != 9").selectExpr("id + 1 AS src", "id AS dst")
    )
    assert_same_rows(
        connected_components(edges),
        [(node, -20 if node < 10 else 10) for node in range(-20, 41)],
    )


def test_only_oversized_scopes_are_contracted(spark, monkeypatch):
    contracted_scopes = set()
    choose_parents = components._choose_parents

    def spy_choose_parents(edges, scope, seed):
        contracted_scopes.update(row.scope for row in edges.collect())
        return choose_parents(edges, scope, seed)

    monkeypatch.setattr(components, "_choose_parents", spy_choose_parents)
    sizes = {"large": 60} | {f"small {i}": 3 for i in range(40)}
    edges = [
        (scope, node, node + 1) for scope, size in sizes.items() for node in range(size)
    ]
    with session_settings(spark, {ROWS_PER_TASK_KEY: "20"}):
        labels = connected_components(
            make_df(spark, edges, "scope string, src int, dst int"), ["scope"]
        )
    assert contracted_scopes == {"large"}
    assert_same_rows(
        labels,
        [(scope, node, 0) for scope, size in sizes.items() for node in range(size + 1)],
    )
