"""Test effective sample sizes against a closed-form result and a NumPy reference implementation."""

import numpy as np
import pytest

from tallyhound.operators.autocorrelation import effective_sizes
from tallyhound.session import ROWS_PER_TASK_KEY, session_settings
from tests.helpers import assert_same_rows, make_df


def simulate_autoregression(phi, size, seed):
    values = np.random.default_rng(seed).standard_normal(size)
    for step in range(1, size):
        values[step] += phi * values[step - 1]
    return values


def make_draws_df(spark, chains):
    rows = [
        (chain, 3 * i, name, x)
        for (name, chain), values in chains.items()
        for i, x in enumerate(values)
    ]
    return make_df(spark, rows[::-1], "posterior_draws")


def reference_effective_size(values):
    size = len(values)
    centred = values - values.mean()
    if values.min() == values.max():
        return None, None, None
    correlations = np.append(
        np.correlate(centred, centred, "full")[size - 1 :], [0] * (size % 2)
    ) / (centred @ centred)
    total = np.maximum(
        np.minimum.accumulate(correlations[::2] + correlations[1::2]), 0
    ).sum()
    ess = size / max(1, 2 * total - 1)
    return float(correlations[1]), float(ess), float(values.std(ddof=1) / ess**0.5)


def test_effective_size_of_autoregressive_chains_matches_closed_form(spark):
    size = 100_000
    coefficients = {"free": 0.0, "brisk": 0.5, "slow": 0.9}
    chains = {
        (name, 1): simulate_autoregression(phi, size, seed=1)
        for name, phi in coefficients.items()
    }
    for row in effective_sizes(make_draws_df(spark, chains)).collect():
        phi = coefficients[row.parameter]
        assert (
            row.ess
            == row.total_ess
            == pytest.approx(size * (1 - phi) / (1 + phi), rel=0.1)
        )
        assert row.lag1 == pytest.approx(phi, abs=0.01)
        assert row.mcse == pytest.approx(1 / (1 - phi) / size**0.5, rel=0.1)


@pytest.mark.parametrize("block", [17, 1000])
def test_effective_sizes_are_independent_of_block_size(spark, block):
    chains = {
        ("drift", 1): 1e6 + np.arange(161.0),
        ("drift", 2): simulate_autoregression(0.97, 200, seed=2),
        ("drift", 3): np.full(20, 0.1),
        ("zigzag", 1): np.resize([1.0, -1.0], 33),
        ("short", 1): np.array([1.0, 4.0]),
        ("single", 1): np.array([5.0]),
    }
    stats = {key: reference_effective_size(values) for key, values in chains.items()}
    totals = {
        name: sum(
            ess or 0 for (param, _), (_, ess, _) in stats.items() if param == name
        )
        for name, _ in chains
    }
    expected = [
        (*key, len(x), float(x.mean()), *stats[key], totals[key[0]] or None)
        for key, x in chains.items()
    ]
    with session_settings(spark, {ROWS_PER_TASK_KEY: str(block)}):
        assert_same_rows(effective_sizes(make_draws_df(spark, chains)), expected)
