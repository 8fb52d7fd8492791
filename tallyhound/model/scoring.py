"""Score assumed effects and posterior draws against the observed counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, struct, when

from tallyhound.functions.numeric import (
    log_factorial,
    logistic,
    softplus,
    floor_as_double,
)
from tallyhound.operators.categories import assign_level_codes
from tallyhound.operators.draws import (
    ABUNDANCE,
    INTERCEPT,
    SLOPE,
    extract_indexed_elements,
)
from tallyhound.operators.joins import lookup_join
from tallyhound.operators.lookups import standardize
from tallyhound.operators.quantiles import DRAW_KEY
from tallyhound.operators.tabulation import (
    complete_grid,
    build_level_grid,
    get_distinct_levels,
)
from tallyhound.session import get_shuffle_partitions
from tallyhound.storage import checkpoint

_CELL_KEY = ("area_index", "provider_index")
_MAX_BINOMIAL_TRIALS = 2.0**53


def detection_probabilities(sites: DataFrame, effects: DataFrame) -> DataFrame:
    """Return ``z`` and the detection probability ``p`` for every site and provider."""
    scored = build_level_grid(standardize(sites), effects).withColumn(
        "p", logistic("intercept + slope * z")
    )
    return scored.drop("intercept", "slope")


def build_modelled_cells(cells: DataFrame, population: DataFrame) -> DataFrame:
    """Cross join areas that have a ``human_pop`` with all providers, adding ``n``, ``z`` and parameter indexes."""
    areas = (
        assign_level_codes(standardize(population), "area", "area_index")
        .filter("z IS NOT NULL")
        .drop("human_pop")
    )
    providers = assign_level_codes(
        get_distinct_levels(cells, "provider"), "provider", "provider_index"
    )
    return checkpoint(complete_grid(cells, areas, providers))


def _join_cells_to_draws(draws: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each modelled cell to every draw that has its three parameters, adding ``abundance`` and ``logit``.

    Only the draws are shuffled, by draw key. The much larger join output is aggregated as it is produced.
    """

    def extract_parameter(parameter: str, index_col: str, value_col: str) -> DataFrame:
        return extract_indexed_elements(draws, parameter, index_col).withColumnRenamed(
            "value", value_col
        )

    effects = (
        extract_parameter(INTERCEPT, "provider_index", "intercept")
        .join(
            extract_parameter(SLOPE, "provider_index", "slope"),
            [*DRAW_KEY, "provider_index"],
        )
        .groupBy(*DRAW_KEY)
        .agg(expr("collect_list(struct(provider_index, intercept, slope)) AS effects"))
    )
    cell_parameters = (
        extract_parameter(ABUNDANCE, "area_index", "abundance")
        .repartition(get_shuffle_partitions(draws.sparkSession), *DRAW_KEY)
        .withColumn("abundance", floor_as_double("abundance"))
        .join(effects, list(DRAW_KEY))
        .selectExpr(*DRAW_KEY, "area_index", "abundance", "inline(effects)")
    )
    joined = lookup_join(
        cell_parameters,
        cells.select(*_CELL_KEY, "n", "z"),
        _CELL_KEY,
        spread_by=DRAW_KEY,
    )
    return joined.selectExpr("*", "intercept + slope * z AS logit")


def compute_deviance_per_draw(draws: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each draw's binomial ``deviance`` over the ``build_modelled_cells`` rows where ``n <= abundance``."""
    log_probability = (
        log_factorial("abundance")
        - log_factorial("n")
        - log_factorial("abundance - n")
        - col("n") * softplus("-logit")
        - expr("abundance - n") * softplus("logit")
    )
    scores = (
        _join_cells_to_draws(draws, cells)
        .groupBy(*DRAW_KEY)
        .agg(
            expr("count_if(n <= abundance) AS scored_cells"),
            expr("count_if(n > abundance) AS impossible_cells"),
            F.sum(when(expr("n <= abundance"), -2 * log_probability)).alias("deviance"),
        )
    )
    draw_keys = draws.select(*DRAW_KEY).distinct()
    return draw_keys.join(scores, list(DRAW_KEY), "left").fillna(
        0, ["scored_cells", "impossible_cells"]
    )


def compute_dic(deviances: DataFrame) -> DataFrame:
    """Compute each chain's deviance information criterion from ``compute_deviance_per_draw``, for comparing fits.

    ``dic`` is the mean deviance plus ``effective_parameters``, half the variance of the deviance (Gelman et al.
    2004). Draws with unscored cells are not comparable, so ``impossible_draws`` should be 0.
    """
    return deviances.groupBy("chain").agg(
        expr("count(deviance) AS n_draws"),
        expr("count_if(impossible_cells > 0) AS impossible_draws"),
        expr("avg(deviance) AS mean_deviance"),
        expr("var_samp(deviance) / 2 AS effective_parameters"),
        expr("avg(deviance) + var_samp(deviance) / 2 AS dic"),
    )


def compute_count_residuals(draws: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute mean detection probability, expected count and Pearson residual per ``build_modelled_cells`` row."""
    expectations = (
        _join_cells_to_draws(draws, cells)
        .withColumn("p", logistic("logit"))
        .groupBy(*_CELL_KEY)
        .agg(expr("avg(p) AS mean_p"), expr("avg(abundance * p) AS expected"))
    )
    return cells.join(expectations, list(_CELL_KEY), "left").selectExpr(
        "area",
        "provider",
        "n",
        "mean_p",
        "expected",
        "if(expected > 0, (n - expected) / sqrt(expected), NULL) AS residual",
    )


def run_posterior_predictive_check(
    draws: DataFrame, cells: DataFrame, seed: int = 123
) -> DataFrame:
    """Compute each draw's chi-square discrepancy for the ``observed`` counts and for counts ``replicated`` from it.

    ``p_value`` is the fraction of draws where ``replicated >= observed`` (Gelman, Meng and Stern 1996).
    A value near 0 indicates overdispersion relative to the binomial. Cells with negative abundance are skipped.
    Each draw has its own seeded random generator, so the result does not depend on partitioning.
    """

    @arrow_udf("array<double>")
    def discrepancies_udf(
        chains: pa.Array, draw_ids: pa.Array, cell_lists: pa.Array
    ) -> pa.Array:
        keys = zip(chains.to_pylist(), draw_ids.to_pylist())
        rngs = (
            np.random.default_rng([seed, chain % 2**64, draw_id % 2**64])
            for chain, draw_id in keys
        )
        results = [
            _compute_discrepancies(draw_cells.values, rng)
            for draw_cells, rng in zip(cell_lists, rngs)
        ]
        return pa.array(results, pa.list_(pa.float64()))

    cells_by_draw = (
        _join_cells_to_draws(draws, cells)
        .filter("abundance >= 0")
        .groupBy(*DRAW_KEY)
        .agg(
            collect_list(
                struct(*_CELL_KEY, "n", "abundance", logistic("logit").alias("p"))
            ).alias("cells")
        )
    )
    discrepancies = cells_by_draw.withColumn(
        "sums", discrepancies_udf(*DRAW_KEY, "cells")
    )
    metric_exprs = [
        "bigint(size(cells)) AS n_cells",
        "sums[0] AS observed",
        "sums[1] AS replicated",
    ]
    scored = checkpoint(discrepancies.selectExpr(*DRAW_KEY, *metric_exprs))
    return scored.withColumn(
        "p_value", scored.selectExpr("avg(double(replicated >= observed))").scalar()
    )


def _compute_discrepancies(
    cells: pa.StructArray, rng: np.random.Generator
) -> list[float]:
    areas, providers, *columns = (column.to_numpy() for column in cells.flatten())
    order = np.lexsort((providers, areas))
    counts, abundance, p = (column[order] for column in columns)
    # Beyond the exact integer range of a double, sample a smaller binomial and rescale it to the correct variance.
    trials = np.minimum(abundance, _MAX_BINOMIAL_TRIALS)
    sim_residuals = (rng.binomial(trials.astype(np.int64), p) - trials * p) * np.sqrt(
        abundance / np.maximum(trials, 1)
    )
    return [
        np.sum(residuals**2 / (abundance * p + 0.5))
        for residuals in (counts - abundance * p, sim_residuals)
    ]
