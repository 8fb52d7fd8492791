"""Tests for source mixing: targets checked against exact arithmetic, and systematic sampling properties."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tallyhound.llm import queries
from tallyhound.llm.mixing import mix_sources, plan_mix
from tallyhound.operators.ranking import with_exclusive_prefix_sum
from tallyhound.session import session_settings
from tallyhound.tables import load_table
from tests.helpers import to_sorted_rows, assert_same_rows, make_df
from tests.llm.corpus import with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string"
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["hot"] * 600
        + ["Zebra"] * 150
        + ["￿"] * 200
        + ["😀"] * 30
        + [""] * 5
        + [None] * 300
    )
    rows = [
        (i, "w w\t" * int(rng.lognormvariate(3, 1)), source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "hot"),
        (-2, "", "wordless"),
        (None, "no id", "hot"),
        (-3, "long " * 30_000, "Zebra"),
    ]
    return [*rows, *edge_cases, *rows[:5], (0, rows[0][1], None)]


def exact_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    pending, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while pending:
        scale = (Fraction(3, 2) * sizes.total() - sum(targets.values())) / sum(
            pending.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in pending.items()
            if weight * scale > 2 * sizes[source]
        }
        targets |= capped or {
            source: weight * scale for source, weight in pending.items()
        }
        pending = {
            source: weight
            for source, weight in pending.items()
            if source not in targets
        }
    return sizes, targets


def assert_follows_targets(plan: list, rows: list[tuple]) -> None:
    sizes, targets = exact_targets(rows)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        rate = Fraction(targets[row.source]) / (sizes[row.source] or 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 2
    assert len(plan) == len(rows)
    for source, group in by_source.items():
        assert abs(
            sum(row.copies * row.size for row in group) - targets[source]
        ) <= max(row.size for row in group)
        assert (
            abs(
                sum(row.copies for row in group)
                - len(group) * targets[source] / (sizes[source] or 1)
            )
            < 1
        )


@pytest.mark.usefixtures("either_route")
def test_plan_follows_targets_regardless_of_partitioning(spark):
    docs = with_clashing_columns(make_df(spark, make_skewed_corpus(), SCHEMA))
    plan = plan_mix(docs, (3, 1, 2), budget=1.5).collect()
    assert_follows_targets(plan, make_skewed_corpus())
    with session_settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(plan_mix(docs.repartition(5), (3, 1, 2), budget=1.5), plan)


def test_query_follows_targets(spark, larger_dir):
    rows = to_sorted_rows(
        load_table(spark, larger_dir, "documents").select("doc_id", "text", "source")
    )
    plan = queries.source_mix(spark, larger_dir).collect()
    assert_follows_targets(plan, rows)
    assert all(row.taken == row.copies * row.size for row in plan)


def test_mix_contains_planned_copies(spark):
    docs = with_clashing_columns(make_df(spark, make_skewed_corpus(), SCHEMA))
    weights = {"hot": 3, None: 1, "absent": 9}
    planned_copies = Counter()
    for row in plan_mix(docs, weights, budget=0.5, seed=1).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed = mix_sources(docs, weights, budget=0.5, seed=1).collect()
    assert Counter((row.doc_id, row.source) for row in mixed) == +planned_copies
    assert set(mixed) <= set(docs.collect()) and {row.source for row in mixed} == {
        "hot",
        None,
    }
    assert Counter(mix_sources(docs, weights, budget=0.5, seed=2).collect()) != Counter(
        mixed
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(make_df(spark, [], SCHEMA), (1,)).count() == 0
    assert mix_sources(make_df(spark, [(1, None, None)], SCHEMA), (1,)).count() == 0
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_df(spark, [], SCHEMA), {"a": -1})


def test_exclusive_prefix_sum_matches_window_function(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 40) AS key", "id % 7 AS value"
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        actual = to_sorted_rows(
            with_exclusive_prefix_sum(df, "key", ["id"], "value", "before")
        )
    assert actual == to_sorted_rows(
        df.selectExpr("*", "sum(value) OVER (PARTITION BY key ORDER BY id) - value")
    )


def test_copy_counts_match_sequential_sampler(spark):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        plan = plan_mix(
            make_df(spark, make_skewed_corpus(), SCHEMA), (3, 1, 2), budget=1.5, seed=9
        )
        rows = plan.selectExpr(
            "*", "xxhash64(9, doc_id, edition) AS lot", "xxhash64(9, source) AS offset"
        ).collect()
    cumulative = {row.source: Fraction(row.offset % 10**12, 10**12) for row in rows}
    expected = []
    for row in sorted(rows, key=lambda row: (row.size, row.lot)):
        start = cumulative[row.source]
        cumulative[row.source] += Fraction(row.target) / (row.source_size or 1)
        expected.append(
            (
                row.doc_id,
                row.source,
                math.floor(cumulative[row.source]) - math.floor(start),
            )
        )
    assert_same_rows([(row.doc_id, row.source, row.copies) for row in rows], expected)
