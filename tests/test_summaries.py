"""Tests for summaries with no SQL equivalent, worked examples, and code paths for groups too large for one task."""

import math

import numpy as np
import pytest
from tallyhound.operators.draws import collect_chain_traces
from tallyhound.operators.quantiles import compute_shortest_intervals
from tallyhound.plans import profiling, profiling_sql, reporting, reporting_sql
from tallyhound.session import ROWS_PER_TASK_KEY, session_settings
from tests.helpers import (
    to_sorted_rows,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    write_tables,
)


def make_draws_df(spark, *chains):
    rows = [
        (chain, draw, "x", float(x))
        for chain, values in enumerate(chains)
        for draw, x in enumerate(values)
    ]
    return make_df(spark, rows, "posterior_draws")


@pytest.mark.parametrize(
    ("values", "mass", "expected"),
    [
        ([*range(1, 10), 100], 0.8, (1, 9)),
        (range(1, 31), 0.95, (1, 29)),
        ([-90, *range(9)], 0.8, (0, 8)),
    ],
)
def test_shortest_interval(spark, values, mass, expected):
    assert to_sorted_rows(
        compute_shortest_intervals(make_draws_df(spark, values), [], mass).select(
            "lower", "upper"
        )
    ) == [expected]


def test_approximate_quantiles_stay_within_rank_error(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = {
        "skewed": rng.lognormal(0, 2, 60_000),
        "tied": rng.poisson(2, 9_000),
        "single": np.array([4]),
    }
    rows = [
        (1, draw, name, float(value))
        for name, samples in values.items()
        for draw, value in enumerate(samples)
    ]
    estimates = reporting.approx_draw_quantiles(
        spark, write_tables(tmp_path, posterior_draws=rows)
    ).collect()
    assert len(estimates) == 15
    for name, per_mille, n_draws, estimate in estimates:
        assert n_draws == len(values[name])
        assert (values[name] < estimate).sum() <= (
            per_mille / 1000 + 0.002
        ) * n_draws + 1
        assert (values[name] <= estimate).sum() >= (
            per_mille / 1000 - 0.002
        ) * n_draws - 1


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir", "empty_dir"])
def test_approximate_distinct_counts_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    approx_rows = to_sorted_rows(profiling.approx_distinct_animals(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows,
        to_sorted_rows(run_sql(profiling_sql.EXACT_DISTINCT_ANIMALS, data_dir)),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.02)


def test_long_chain_traces_are_split_across_rows(spark):
    draws_df = make_df(
        spark, [(1, draw, "x", -draw) for draw in range(5, 0, -1)], "posterior_draws"
    )
    expected = [
        ("x", 1, 1, 2, [-1, -2]),
        ("x", 1, 3, 2, [-3, -4]),
        ("x", 1, 5, 1, [-5]),
    ]
    assert_same_rows(
        collect_chain_traces(draws_df, ["parameter"], max_length=2), expected
    )


def test_breed_intervals_are_exact_when_draws_span_many_chunks(spark, tmp_path):
    rng = np.random.default_rng(0)
    area_breed_pairs = [
        ("A", "smooth"),
        ("A", "mixed"),
        ("A", "mixed"),
        ("B", "mixed"),
        ("B", "tied"),
        ("C", "absent"),
    ]
    alive_fields = {"status": "Alive", "age_yrs": 1.0}
    records = [
        {"record_id": i, "area": area, "breed": breed, **alive_fields}
        for i, (area, breed) in enumerate(area_breed_pairs)
    ]
    data_dir = write_tables(
        tmp_path,
        posterior_draws=[
            (draw % 2, draw, f"N_i[{area}]", value)
            for draw in range(1234)
            for area, value in ((1, rng.lognormal()), (2, rng.poisson(9)))
        ],
        released_records=records,
        area_humans=[("A", 1), ("B", 1), ("C", 1)],
    )
    with session_settings(spark, {ROWS_PER_TASK_KEY: "40"}):
        estimates_df = reporting.breed_population_estimates(spark, data_dir)
        assert_matches_sql(
            estimates_df, reporting_sql.BREED_POPULATION_ESTIMATES, data_dir
        )
