"""Brute-force reference implementation of the model. It shares no code with the library."""

from __future__ import annotations

import math
from functools import cache

import numpy as np

_LOG_FACTORIALS = np.array([math.lgamma(n + 1) for n in range(20_000)])


def binomial_logpmf(
    count: np.ndarray, trials: np.ndarray, logit: np.ndarray
) -> np.ndarray:
    log_binom_coeff = (
        _LOG_FACTORIALS[trials]
        - _LOG_FACTORIALS[count]
        - _LOG_FACTORIALS[trials - count]
    )
    return (
        log_binom_coeff
        - count * np.logaddexp(0, -logit)
        - (trials - count) * np.logaddexp(0, logit)
    )


@cache
def _log_prior(mean: float, sd: float, top: int) -> np.ndarray:
    n, (log_rates, step) = np.arange(top)[:, None], np.linspace(
        -16, 10, 2601, retstep=True
    )
    log_terms = (
        n * log_rates
        - np.exp(log_rates)
        - _LOG_FACTORIALS[n]
        - ((log_rates - mean) / sd) ** 2 / 2
    )
    return np.logaddexp.reduce(log_terms, axis=1) + math.log(
        step / sd / math.sqrt(2 * math.pi)
    )


def site_posterior(
    counts, logits, mean: float, sd: float, top: int = 3000
) -> tuple[float, float, float]:
    """Return the posterior mean and sd of abundance and the log-likelihood, summing over abundances below ``top``."""
    n = np.arange(max(counts), top)
    log_weights = _log_prior(mean, sd, top)[n] + sum(
        binomial_logpmf(count, n, logit)
        for count, logit in zip(counts, logits)
        if count >= 0
    )
    log_likelihood = np.logaddexp.reduce(log_weights)
    weights = np.exp(log_weights - log_likelihood)
    return weights @ n, math.sqrt(weights @ (n - weights @ n) ** 2), log_likelihood


def simulate_counts(
    z, abundance, intercepts, slopes, rng: np.random.Generator
) -> np.ndarray:
    return rng.binomial(
        abundance[:, None],
        1 / (1 + np.exp(-np.array(intercepts) - np.outer(z, slopes))),
    )


def sample_metropolis(
    counts: np.ndarray, z: np.ndarray, n_sweeps: int
) -> dict[str, np.ndarray]:
    """Sample the exact posterior of the area model using component-wise random-walk Metropolis."""
    rng = np.random.default_rng(1)
    n_providers = counts.shape[1]
    max_counts = counts.max(axis=1)
    abundance, sds = counts.sum(axis=1) + 1, np.ones(3)
    log_rate, intercept, slope = (
        np.log(abundance),
        np.full(n_providers, -1.0),
        np.zeros(n_providers),
    )

    def log_lik(abundance, intercept, slope):
        return binomial_logpmf(
            counts, abundance[:, None], intercept + np.outer(z, slope)
        )

    def metropolis_step(current, proposal, log_density):
        log_ratio = log_density(proposal) - log_density(current)
        return np.where(
            log_ratio > -rng.exponential(size=len(current)), proposal, current
        )

    def propose(values, scale):
        return values + scale * rng.standard_normal(len(values))

    draws = []
    for _ in range(n_sweeps):
        proposed = abundance + rng.integers(-3, 4, len(abundance))
        abundance = metropolis_step(
            abundance,
            np.where(proposed < max_counts, abundance, proposed),
            lambda n: log_lik(n, intercept, slope).sum(axis=1)
            + n * log_rate
            - _LOG_FACTORIALS[n],
        )
        log_rate = metropolis_step(
            log_rate,
            propose(log_rate, 2 / np.sqrt(abundance + 1)),
            lambda x: abundance * x - np.exp(x) - (x / sds[0]) ** 2 / 2,
        )
        intercept = metropolis_step(
            intercept,
            propose(intercept, 0.3),
            lambda a: log_lik(abundance, a, slope).sum(axis=0) - (a / sds[1]) ** 2 / 2,
        )
        slope = metropolis_step(
            slope,
            propose(slope, 0.2),
            lambda b: log_lik(abundance, intercept, b).sum(axis=0)
            - (b / sds[2]) ** 2 / 2,
        )
        lengths, sum_sq = np.array(
            [(len(x), x @ x) for x in (log_rate, intercept, slope)]
        ).T
        proposed = propose(sds, 0.3)
        sds = metropolis_step(
            sds,
            np.where((proposed > 0) & (proposed < 2), proposed, sds),
            lambda s: -lengths * np.log(s) - sum_sq / s**2 / 2,
        )
        draws.append(
            (
                [abundance.sum()],
                abundance,
                np.exp(log_rate),
                log_rate,
                intercept,
                slope,
                *sds[:, None],
            )
        )
    names = [
        "N_total",
        "N",
        "rate",
        "log_rate",
        "intercept",
        "slope",
        "sd_area",
        "sd_intercept",
        "sd_slope",
    ]
    return {
        name: np.array(trace)
        for name, trace in zip(names, zip(*draws[n_sweeps // 10 :]))
    }
