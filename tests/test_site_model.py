"""Test the small-site model against a brute-force reference and simulated data with known parameters."""

import math
from dataclasses import replace

import numpy as np
import pytest
from tallyhound.plans import small_sites
from tallyhound.plans.tabulation_sql import Z_SCORE
from tallyhound.tables import COUNT_COLUMNS
from tests import brute_force
from tests.helpers import (
    to_sorted_rows,
    assert_same_rows,
    make_df,
    run_sql,
    write_tables,
)

SITE_SCHEMA = "z double, counts array<bigint>"


def usable_sites(data_dir):
    """Return ``(site_id, counts, logits)`` per usable site, for providers with a count column and assumed effects."""
    effects = [
        row
        for row in to_sorted_rows(run_sql("FROM provider_effects", data_dir))
        if row[0] in COUNT_COLUMNS
    ]
    count_exprs = ", ".join(
        f"coalesce({COUNT_COLUMNS[provider]}, -1)" for provider, _, _ in effects
    )
    sites = to_sorted_rows(
        run_sql(
            f"SELECT site_id, [{count_exprs}], {Z_SCORE} FROM site_counts", data_dir
        )
    )
    return [
        (site_id, counts, [intercept + slope * z for _, intercept, slope in effects])
        for site_id, counts, z in sites
        if z is not None and max(counts) >= 0
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_site_posteriors_and_prior_grid_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sites = usable_sites(data_dir)
    expected = [
        (site_id, max(counts), *brute_force.site_posterior(counts, logits, 0, 2))
        for site_id, counts, logits in sites
    ]
    assert_same_rows(
        small_sites.site_abundance_posterior(spark, data_dir), expected, tolerance=1e-6
    )

    grid = []
    for mean in small_sites.PRIOR_MEANS:
        for sd in small_sites.PRIOR_SDS:
            results = [
                brute_force.site_posterior(counts, logits, mean, sd)
                for _, counts, logits in sites
            ]
            grid.append(
                (
                    mean,
                    sd,
                    len(sites),
                    math.fsum(r[2] for r in results),
                    math.fsum(r[0] for r in results),
                )
            )
    assert_same_rows(
        small_sites.prior_sensitivity(spark, data_dir), grid, tolerance=1e-6
    )


def simulate_two_provider_sites(rate_sd, size=80):
    rng = np.random.default_rng(3)
    z = rng.choice([-1.0, 0.0, 1.5], size)
    abundance = np.minimum(rng.poisson(rng.lognormal(0, rate_sd, size)), 150)
    return z, brute_force.simulate_counts(z, abundance, [0.3, -0.8], [0.4, -0.2], rng)


def make_sites_df(spark, z, counts):
    return make_df(spark, zip(z.tolist(), counts.tolist()), SITE_SCHEMA)


def test_fit_recovers_known_effects_and_abundances(spark, tmp_path):
    rng = np.random.default_rng(11)
    human_pop = rng.integers(5, 60, 3000)
    areas = rng.choice(["QB", "V", None], 3000)
    abundance = rng.poisson(rng.lognormal(0, 1.3, 3000))
    intercepts = np.linspace(-3, -0.5, 11)
    slopes = np.linspace(0.4, -0.4, 11)
    counts = brute_force.simulate_counts(
        (human_pop - human_pop.mean()) / human_pop.std(),
        abundance,
        intercepts,
        slopes,
        rng,
    )
    counts = np.where(rng.random(counts.shape) < 0.05, None, counts)
    rows = [
        (index, areas[index], human_pop[index], *counts[index]) for index in range(3000)
    ]
    invalid_rows = [
        {"site_id": -1, "area": "QB", "n_a": 9},
        {"site_id": -2, "area": "XA", "human_pop": 30, "n_a": -1},
    ]
    data_dir = write_tables(tmp_path, site_counts=rows + invalid_rows)

    estimates = small_sites.fit_detection_effects(spark, data_dir).collect()
    for (_, _, estimate, std_error), true_value in zip(
        estimates, [*intercepts, *slopes, 1.3], strict=True
    ):
        assert abs(estimate - true_value) < 4 * std_error < 0.4
    totals = small_sites.site_estimates_by_area(spark, data_dir).collect()
    assert len(totals) == 3
    for area, n_sites, lower_bound, total, sd in totals:
        assert n_sites == (areas == area).sum() and lower_bound <= total and sd > 0
        assert total == pytest.approx(abundance[areas == area].sum(), rel=0.1)


def test_fit_without_sites_returns_the_prior(spark, empty_dir):
    estimates = small_sites.fit_detection_effects(spark, empty_dir).filter(
        "label != 'all'"
    )
    assert_same_rows(estimates.select("estimate", "std_error"), [(0.0, 2.0)] * 22)
