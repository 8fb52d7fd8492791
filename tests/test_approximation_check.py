"""Test importance ratios against brute-force probabilities, and their tail fit against known distributions."""

import logging
from dataclasses import replace

import numpy as np
import pytest
from tallyhound.model import importance
from tallyhound.storage import write_text
from tests.helpers import to_sorted_rows, make_df

SITE_SCHEMA = "area string, area_index int, z double, counts array<bigint>"


@pytest.mark.parametrize("shape", [-0.6, -0.1, 0.3, 0.9, 40])
def test_pareto_tail_fit_recovers_shape(shape):
    exponents = -shape * np.log((np.arange(2000) + 0.5) / 2000)
    log_excesses = (
        800
        + np.maximum(exponents, 0)
        + np.log(-np.expm1(-np.abs(exponents)) / abs(shape))
    )
    tail = importance.ParetoTail.fit(log_excesses)
    assert tail.shape == pytest.approx(
        shape, rel=0.01, abs=0.01
    ) and tail.log_scale == pytest.approx(800, abs=0.2)


def test_importance_weights_preserve_order_and_shrink_outlier(spark):
    log_ratios = np.append(np.random.default_rng(1).normal(-5000, 0.3, 999), -4994)
    draws = make_df(
        spark,
        [(1, *draw) for draw in enumerate(log_ratios)],
        "chain bigint, draw int, log_ratio double",
    )
    weighted = (
        importance.with_importance_weights(draws).toPandas().sort_values("log_ratio")
    )
    scaled = weighted.weight / np.exp(weighted.log_ratio + 5000)
    assert (
        weighted.weight.sum() == pytest.approx(1)
        and weighted.weight.is_monotonic_increasing
    )
    assert (
        scaled[:905].tolist() == pytest.approx([scaled.iloc[0]] * 905)
        and scaled.iloc[-1] < 0.1 * scaled.iloc[0]
    )
    assert weighted.effective_draws[0] == pytest.approx(1 / (weighted.weight**2).sum())

    uniform = importance.with_importance_weights(
        draws.selectExpr("chain", "draw", "3D AS log_ratio")
    )
    assert to_sorted_rows(uniform.select(uniform.columns[3:]).distinct()) == [
        (0.001, None, 1000, True)
    ]
