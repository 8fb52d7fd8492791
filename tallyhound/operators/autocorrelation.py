"""Effective sample size of MCMC chains, using the initial monotone sequence estimator (Geyer 1992).

Chains are split into blocks, and lags into bands of the same size. Each band's autocovariances are computed from
FFTs of pairs of blocks. Only chains whose correlations are still positive at the end of a band proceed to the next,
so there is no maximum lag and no task holds more than three blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhound.operators.joins import lookup_join_materialized
from tallyhound.operators.ranking import with_rank
from tallyhound.operators.summaries import chain_moments
from tallyhound.session import get_max_rows_per_task
from tallyhound.storage import checkpoint

_CHAIN_KEY = ["parameter", "chain"]
_MAX_BLOCK_SIZE = 1 << 14


def effective_sizes(draws: DataFrame) -> DataFrame:
    """Compute ``n_draws``, ``mean``, ``lag1``, ``ess`` and ``mcse`` for each parameter and chain.

    Draws are taken in order, ignoring gaps. Autocorrelations are summed in pairs, each pair is capped at the running
    minimum, and their sum S is truncated at the first non-positive pair. Then ``ess = n / max(1, 2S - 1)``, and
    ``mcse``, the Monte Carlo standard error of the mean, is the sample sd divided by ``sqrt(ess)``. Both are null
    for a constant chain. ``total_ess`` is the sum of ``ess`` over the parameter's chains.
    """
    block_size = max(
        min(get_max_rows_per_task(draws.sparkSession), _MAX_BLOCK_SIZE) // 2 * 2, 2
    )
    moments = checkpoint(chain_moments(draws))
    ranked = with_rank(draws.select(*_CHAIN_KEY, "draw", "value"), _CHAIN_KEY, ["draw"])
    ordered_values = expr(
        "sort_array(collect_list(struct(rank, value))).value AS values"
    )
    blocks = checkpoint(
        ranked.groupBy(*_CHAIN_KEY, expr(f"(rank - 1) div {block_size} AS block")).agg(
            ordered_values
        )
    )

    active_chains = moments.selectExpr(
        "*", "double(NULL) AS lag1", "0D AS total", "double('infinity') AS lowest"
    )
    finished_chains = [active_chains.filter("squares = 0")]
    active_chains = active_chains.filter("squares != 0")
    for band in count():
        pair_sums = _sum_autocorrelation_pairs(
            lookup_join_materialized(
                blocks, active_chains, _CHAIN_KEY, spread_by=["block"]
            ),
            band,
            block_size,
        )
        accumulated = checkpoint(_accumulate_lag_band(active_chains, pair_sums))
        needs_next_band = f"lowest > 0 AND size > {(band + 1) * block_size}L"
        finished_chains.append(accumulated.filter(f"NOT ({needs_next_band})"))
        active_chains = accumulated.filter(needs_next_band)
        if active_chains.isEmpty():
            break

    ess_expr = "if(squares = 0, NULL, size / greatest(1D, 2 * total - 1)) AS ess"
    chain_ess = reduce(DataFrame.unionByName, finished_chains).selectExpr("*", ess_expr)
    total_ess = chain_ess.groupBy("parameter").agg(F.sum("ess").alias("total_ess"))
    return chain_ess.join(total_ess, "parameter").selectExpr(
        *_CHAIN_KEY,
        "size AS n_draws",
        "mean",
        "lag1",
        "ess",
        "sqrt(squares / ((size - 1) * ess)) AS mcse",
        "total_ess",
    )


def _sum_autocorrelation_pairs(
    blocks: DataFrame, band: int, block_size: int
) -> DataFrame:
    """Sum a band's autocorrelations in pairs of consecutive lags, returning ``(parameter, chain, pair, correlation)``."""
    roles_expr = f"stack(3, 'own', block, 'near', block - {band}, 'far', block - {band + 1}) AS (role, first_block)"
    operands = [
        expr(f"first(values) FILTER (WHERE role = '{role}') AS {role}")
        for role in ("own", "near", "far")
    ]
    triples = blocks.selectExpr("*", roles_expr).filter("first_block >= 0")
    triples = (
        triples.groupBy(*_CHAIN_KEY, "size", "mean", "squares", "first_block")
        .agg(*operands)
        .filter("near IS NOT NULL")
    )

    def correlate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_sums = []
            for n_draws, mean, sum_squares, values, lagged in zip(
                *(column.to_numpy(False) for column in batch.columns[2:])
            ):
                fft_size = 1 << (len(values) + len(lagged)).bit_length()
                spectrum = np.fft.rfft(values - mean, fft_size).conj() * np.fft.rfft(
                    lagged - mean, fft_size
                )
                n_lags = min(len(lagged) + len(lagged) % 2, block_size)
                pair_sums = (
                    np.fft.irfft(spectrum, fft_size)[:n_lags].reshape(-1, 2).sum(axis=1)
                    / sum_squares
                )
                # A single-block chain can be truncated here, which avoids shuffling its remaining lags.
                cutoffs = (
                    np.flatnonzero(pair_sums <= 0) if n_draws <= block_size else []
                )
                partial_sums.append(
                    pair_sums[: cutoffs[0] + 1] if len(cutoffs) else pair_sums
                )
            yield batch.select([0, 1]).append_column(
                "shares", pa.array(partial_sums, pa.list_(pa.float64()))
            )

    operands = triples.selectExpr(
        *_CHAIN_KEY,
        "size",
        "mean",
        "squares",
        "own",
        "concat(near, coalesce(far, array()))",
    )
    partial_sums = operands.mapInArrow(
        correlate_blocks,
        operands.selectExpr(
            *_CHAIN_KEY, "cast(NULL AS array<double>) AS shares"
        ).schema,
    )
    terms = partial_sums.selectExpr(*_CHAIN_KEY, "posexplode(shares) AS (pair, share)")
    return terms.groupBy(*_CHAIN_KEY, "pair").agg(F.sum("share").alias("correlation"))


def _accumulate_lag_band(active_chains: DataFrame, pair_sums: DataFrame) -> DataFrame:
    running_min_expr = "least(lowest, min(correlation) OVER (PARTITION BY parameter, chain ORDER BY pair)) AS lowered"
    return (
        pair_sums.join(active_chains, _CHAIN_KEY)
        .selectExpr("*", running_min_expr)
        .groupBy(*_CHAIN_KEY, "size", "mean", "squares")
        .agg(
            expr(
                "coalesce(max(lag1), max(if(pair = 0, correlation - 1, NULL))) AS lag1"
            ),
            expr("max(total) + sum(greatest(lowered, 0D)) AS total"),
            expr("min(lowered) AS lowest"),
        )
    )
