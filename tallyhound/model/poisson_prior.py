"""Update a previous abundance estimate with counts, using a Poisson prior and known provider effects.

The posterior is log-concave and no wider than a Poisson distribution, so it is enumerated over the integers
around its mode and its quantiles are exact. An area's row count grows with the square root of its abundance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhound.functions.numeric import softplus
from tallyhound.model.sampling import Sampling
from tallyhound.operators.lookups import standardize
from tallyhound.operators.tabulation import complete_grid
from tallyhound.session import get_shuffle_partitions

# Previous estimates at or above this limit are treated as errors in the lookup table.
MAX_PREVIOUS_ESTIMATE = 1_000_000_000

_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY area ORDER BY abundance ROWS UNBOUNDED PRECEDING)"
)
_FULL_AREA_WINDOW = "OVER (PARTITION BY area ORDER BY abundance ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _build_log_posterior_ratio_sql(abundance_sql: str) -> str:
    """Build SQL for the log posterior ratio ``log(P(N) / P(N - 1))``, which decreases monotonically in abundance N."""
    return f"aggregate(counts, log_unseen - ln({abundance_sql}), (step, n) -> step - log1p(-n / ({abundance_sql})))"


def compute_abundance_distribution(
    cells: DataFrame, population: DataFrame, estimates: DataFrame, effects: DataFrame
) -> DataFrame:
    """Return ``(area, max_count, mode, abundance, probability, cumulative)`` over the posterior's effective support.

    Includes only areas with a ``human_pop`` and a valid ``previous_estimate``, which is used as the prior mean.
    Only counts from the providers in ``effects`` are used.
    """
    valid_estimates = estimates.filter(
        f"previous_estimate > 0 AND previous_estimate < {MAX_PREVIOUS_ESTIMATE}"
    )
    areas = (
        standardize(population)
        .filter("z IS NOT NULL")
        .join(valid_estimates, "area")
        .select("area", "z", "previous_estimate")
    )
    area_stats = (
        complete_grid(cells, areas, effects)
        .repartition(get_shuffle_partitions(cells.sparkSession), "area")
        .groupBy("area")
        .agg(
            expr("max(n) AS max_count"),
            expr("sort_array(collect_list(nullif(n, 0))) AS counts"),
            expr("sum(n) + ceil(max(previous_estimate)) + 1 AS past_mode"),
            (
                expr("ln(max(previous_estimate))")
                - F.sum(softplus("intercept + slope * z"))
            ).alias("log_unseen"),
        )
    )
    midpoint_sql = "(bounds.low + bounds.high + 1) div 2"
    bisection_sql = f"""aggregate(
        sequence(0, int(log2(past_mode))),
        struct(max_count AS low, past_mode AS high),
        (bounds, turn) -> if(
            {_build_log_posterior_ratio_sql(midpoint_sql)} >= 0,
            struct({midpoint_sql} AS low, bounds.high AS high),
            struct(bounds.low AS low, {midpoint_sql} AS high)
        )
    ).low"""
    return (
        area_stats.withColumn("mode", expr(bisection_sql))
        .selectExpr("*", "bigint(8 * sqrt(mode - max_count) + 25) AS reach")
        .selectExpr("*", "greatest(mode - reach, max_count) AS lowest")
        .selectExpr("*", "explode(sequence(lowest, mode + reach)) AS abundance")
        .selectExpr(
            "*",
            f"if(abundance > lowest, {_build_log_posterior_ratio_sql('abundance')}, 0) AS step",
        )
        .selectExpr(
            "*",
            f"sum(step) {_CUMULATIVE_WINDOW} - sum(greatest(step, 0)) {_FULL_AREA_WINDOW} AS log_weight",
        )
        .selectExpr(
            "area",
            "max_count",
            "mode",
            "abundance",
            f"exp(log_weight) / sum(exp(log_weight)) {_FULL_AREA_WINDOW} AS probability",
            f"sum(exp(log_weight)) {_CUMULATIVE_WINDOW} / sum(exp(log_weight)) {_FULL_AREA_WINDOW} AS cumulative",
        )
    )


def summarise_distribution(distribution: DataFrame) -> DataFrame:
    """Return each area's posterior mean, standard deviation, and 2.5% and 97.5% quantiles (not interpolated)."""
    mean_offset_sql = "sum(probability * (abundance - mode))"
    return distribution.groupBy("area", "max_count").agg(
        expr(f"max(mode) + {mean_offset_sql} AS posterior_mean"),
        expr(
            f"sqrt(sum(probability * pow(abundance - mode, 2)) - pow({mean_offset_sql}, 2)) AS posterior_sd"
        ),
        expr("min(abundance) FILTER (WHERE cumulative >= 0.025D) AS lower95"),
        expr("min(abundance) FILTER (WHERE cumulative >= 0.975D) AS upper95"),
    )


def draw_from_distribution(
    distribution: DataFrame, num_draws: int = Sampling.draws, seed: int = Sampling.seed
) -> DataFrame:
    """Return independent ``(area, draw, abundance)`` draws for each area, using inverse transform sampling.

    Each uniform variate is a hash of seed, area and draw, so it is unaffected by partitioning or task retries.
    Variates are sorted together with the cumulative probabilities, and each takes the abundance of the next CDF row.
    """
    uniform_sql = f"shiftrightunsigned(xxhash64({seed}L, area, draw), 11) / pow(2, 53)"
    # Draw 0 marks the original distribution rows; the mode's row also expands into one row per draw.
    exploded = distribution.selectExpr(
        "*", f"explode(sequence(0, if(abundance = mode, {num_draws}, 0))) AS draw"
    )
    entries = exploded.selectExpr(
        "area",
        "draw",
        "if(draw = 0, abundance, NULL) AS abundance",
        f"if(draw = 0, cumulative, {uniform_sql}) AS level",
    )
    inverse_cdf_sql = "min(abundance) OVER (PARTITION BY area ORDER BY level DESC, draw ROWS UNBOUNDED PRECEDING)"
    return entries.selectExpr("area", "draw", f"{inverse_cdf_sql} AS abundance").filter(
        "draw > 0"
    )
