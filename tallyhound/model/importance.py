"""Diagnostics for the approximate posterior, using Pareto-smoothed importance sampling (Vehtari et al. 2024).

A draw's importance ratio is the model's joint density of the counts and the draw, divided by the proposal density.
If the approximation were exact, all ratios would equal the marginal likelihood. Where it has too little mass, the
ratios become heavy-tailed, and above a tail index of 0.7 no practical number of draws can compensate.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, exp, lit

from tallyhound.model.approximation import Approximation, Shared
from tallyhound.model.fitting import Fit
from tallyhound.model.quadrature import log_ways
from tallyhound.model.sampling import Sampling, Trace, abundance_grids, map_runs
from tallyhound.operators.quantiles import DRAW_KEY
from tallyhound.storage import checkpoint

MAX_RELIABLE_TAIL_INDEX = 0.7
_SHAPE_GRID_SIZE = 2000
_SMALL_SD = 0.1


def compute_log_ratios(
    sites: DataFrame, fit: Fit, sampling: Sampling = Sampling()
) -> DataFrame:
    """Return ``(chain, draw, log_ratio)`` for the draws that ``draw_posterior`` generates with the same arguments.

    Abundances and rates are sampled from their conditional distributions, so they are marginalised out. Tasks
    compute the log-likelihood for each area and run of draws, and Spark sums the results per draw.
    """

    def compute_log_terms(
        site: dict, approximation: Approximation, shared: Shared
    ) -> list[Trace]:
        if site["area"] is None:
            return [
                (
                    "",
                    "",
                    "all",
                    _log_prior(fit, shared) - approximation.log_density(shared),
                )
            ]
        return [
            (
                "",
                "",
                site["area"],
                area_log_likelihood(
                    np.array(site["counts"], float), site["z"], fit, shared
                ),
            )
        ]

    return (
        map_runs(sites, fit, sampling, compute_log_terms)
        .groupBy(*DRAW_KEY)
        .agg(_exact_sum("value").alias("log_ratio"))
    )


def _exact_sum(expr: str) -> Column:
    """Sum as decimals so that the result is independent of row order and reproducible for a given seed."""
    return F.expr(f"double(sum(cast({expr} AS decimal(38, 18))))")


def _log_prior(fit: Fit, shared: Shared) -> np.ndarray:
    log_density = -math.log(
        fit.priors.max_rate_sd
    ) - 2 * fit.priors.learn_effect_sds * math.log(fit.priors.max_effect_sd)
    for effects, sd in (
        (shared.intercepts, shared.sd_intercept),
        (shared.slopes, shared.sd_slope),
    ):
        log_density -= ((effects.T / sd) ** 2 + np.log(2 * np.pi * sd**2)).sum(
            axis=0
        ) / 2
    return log_density


def area_log_likelihood(
    counts: np.ndarray, z: float, fit: Fit, shared: Shared
) -> np.ndarray:
    """Return the log-likelihood of one area's counts for each draw of the shared parameters."""
    counts, logits = (
        counts[counts >= 0],
        (shared.intercepts + shared.slopes * z)[:, counts >= 0],
    )
    log_miss = -np.logaddexp(0, logits).sum(axis=1)
    log_likelihoods = logits @ counts
    for draws, start, _, log_weights in abundance_grids(
        counts, log_miss, shared.sd_area, fit, _chebyshev_interpolation_weights
    ):
        log_max = log_weights.max(axis=1)
        log_sum_exp = log_max + np.log(
            np.exp(log_weights - log_max[:, None]).sum(axis=1)
        )
        log_likelihoods[draws] += (
            log_ways(start, counts).sum() + start * log_miss[draws] + log_sum_exp
        )
    return log_likelihoods


def _chebyshev_interpolation_weights(sds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return Chebyshev nodes and interpolation weights on an arcsinh scale (logarithmic except for small SDs).

    Interpolation errors accumulate across areas, so this needs much higher accuracy than sampling does.
    """
    degree = 3 + int(30 * np.ptp(sds) / sds.max())
    scaled = np.arcsinh(sds / _SMALL_SD)
    mid = (scaled.min() + scaled.max()) / 2
    radius = np.ptp(scaled) / 2 + 1e-9
    nodes = chebyshev.chebpts2(degree + 1)
    draw_basis, node_basis = (
        chebyshev.chebvander(points, degree)
        for points in ((scaled - mid) / radius, nodes)
    )
    return _SMALL_SD * np.sinh(mid + radius * nodes), draw_basis @ np.linalg.inv(
        node_basis
    )


class ParetoTail(NamedTuple):
    """A generalised Pareto distribution, computed in log space because importance ratios can overflow."""

    shape: float
    log_scale: float

    @classmethod
    def fit(cls, log_excesses: np.ndarray) -> ParetoTail:
        """Fit by maximising the profile likelihood of shape / scale, subject to shape >= -1 (Grimshaw 1993)."""
        log_max = log_excesses.max()
        log_relative = log_excesses - log_max
        positive_grid = np.linspace(
            -8, 8 - log_relative[np.isfinite(log_relative)].min(), _SHAPE_GRID_SIZE
        )
        negative_grid = -np.logaddexp(0, np.linspace(8, -30, _SHAPE_GRID_SIZE))
        positive_shapes = [
            np.logaddexp(0, log_relative + log_rate).mean()
            for log_rate in positive_grid
        ]
        shapes = np.array(
            positive_shapes
            + [
                np.log1p(-np.exp(log_relative + log_rate)).mean()
                for log_rate in negative_grid
            ]
        )
        log_scales = np.log(np.abs(shapes)) - np.append(positive_grid, negative_grid)
        log_liks = np.where(shapes >= -1, -log_scales - shapes - 1, -np.inf)
        best = log_liks.argmax()
        # At shape -1 the distribution is uniform up to the largest excess, with a rescaled log-likelihood of 0.
        return (
            cls(float(shapes[best]), log_scales[best] + log_max)
            if log_liks[best] > 0
            else cls(-1.0, log_max)
        )

    def log_quantiles(self, probabilities: np.ndarray) -> np.ndarray:
        exponent = -self.shape * np.log1p(-probabilities)
        return (
            self.log_scale
            + np.maximum(exponent, 0)
            + np.log(-np.expm1(-np.abs(exponent)) / abs(self.shape))
        )


def smooth_tail(log_ratios: np.ndarray) -> tuple[float | None, np.ndarray]:
    """Return the tail index and smoothed values of the top log ratios, given ascending with the threshold first."""
    if log_ratios[-1] == log_ratios[0]:
        return None, log_ratios
    with np.errstate(divide="ignore"):
        tail = ParetoTail.fit(
            log_ratios[1:] + np.log(-np.expm1(log_ratios[0] - log_ratios[1:]))
        )
    expected = np.logaddexp(
        log_ratios[0],
        tail.log_quantiles(
            (np.arange(1, len(log_ratios)) - 0.5) / (len(log_ratios) - 1)
        ),
    )
    return tail.shape, np.append(log_ratios[0], np.minimum(expected, log_ratios[-1]))


def with_importance_weights(draws: DataFrame) -> DataFrame:
    """Add ``weight``, ``tail_index``, ``effective_draws`` and ``reliable`` columns to draws with a ``log_ratio``.

    The weights sum to 1. Only the tail, about ``min(3 sqrt(n), n / 5)`` of n draws, is collected for smoothing.
    """
    draws = checkpoint(draws)
    num_draws = draws.count()
    top = draws.select(*DRAW_KEY, "log_ratio").orderBy(desc("log_ratio"), *DRAW_KEY)
    top = top.limit(
        math.ceil(min(num_draws / 5, 3 * math.sqrt(num_draws))) + 1
    ).toArrow()
    tail_index, smoothed = smooth_tail(top["log_ratio"].to_numpy()[::-1])

    tail = draws.sparkSession.createDataFrame(
        top.select(DRAW_KEY).append_column("smoothed", pa.array(smoothed[::-1]))
    )
    mass = exp(coalesce("smoothed", "log_ratio") - float(smoothed[-1]))
    weighted = draws.join(broadcast(tail), list(DRAW_KEY), "left").select(
        *draws.columns, mass.alias("mass")
    )
    total_mass, sum_of_squares = weighted.agg(
        _exact_sum("mass"), _exact_sum("mass * mass")
    ).first()
    return weighted.select(
        *draws.columns,
        (col("mass") / total_mass).alias("weight"),
        lit(tail_index).cast("double").alias("tail_index"),
        lit(total_mass**2 / sum_of_squares).alias("effective_draws"),
        lit(tail_index is None or tail_index <= MAX_RELIABLE_TAIL_INDEX).alias(
            "reliable"
        ),
    )
