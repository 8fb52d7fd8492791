"""Exact order statistics of the ``value`` column of draws, for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory. These operators instead rank
the values, which can be distributed across tasks, and select the required ranks by aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhound.functions.names import quoted
from tallyhound.operators.ranking import with_rank

DRAW_KEY = ("chain", "draw")


def _rank_draws(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    tiebreakers = [
        name for name in DRAW_KEY if name in draws.columns and name not in keys
    ]
    return with_rank(
        draws.select(*map(quoted, keys), *tiebreakers, "value"),
        keys,
        ["value"],
        tiebreakers,
    )


def compute_group_quantiles(
    draws: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``n_draws``, ``mean``, sample ``sd`` and one quantile column per named probability.

    The p quantile interpolates linearly at position ``1 + p * (n - 1)`` among the n sorted values
    (type 7 of Hyndman and Fan 1996). With no keys, the result has exactly one row.
    """
    interpolation_exprs, quantile_exprs = [], []
    for index, (name, probability) in enumerate(probabilities.items()):
        if not 0 <= probability <= 1:
            raise ValueError(
                f"the probability of {name} must lie from 0 to 1, not {probability}"
            )
        offset = f"{float(probability)!r}D * (group_size - 1)"
        lower = f"_below_{index}"
        upper = f"_above_{index}"
        fraction = f"_fraction_{index}"
        interpolation_exprs += [
            f"max(if(rank - 1 = floor({offset}), value, NULL)) AS {lower}",
            f"max(if(rank - 1 = ceil({offset}), value, NULL)) AS {upper}",
            f"max({offset} - floor({offset})) AS {fraction}",
        ]
        quantile_exprs.append(
            f"least({lower} + {fraction} * ({upper} - {lower}), {upper}) AS {quoted(name)}"
        )
    # Special-case constant groups, where floating-point summation would give a small nonzero variance.
    moment_exprs = [
        "count(*) AS n_draws",
        "if(min(value) = max(value), min(value), avg(value)) AS mean",
        "if(min(value) = max(value) AND count(*) > 1, 0D, stddev_samp(value)) AS sd",
    ]
    group_columns = [quoted(key) for key in keys]
    aggregated = (
        _rank_draws(draws, keys)
        .groupBy(*group_columns)
        .agg(*map(expr, moment_exprs + interpolation_exprs))
    )
    return aggregated.selectExpr(
        *group_columns, "n_draws", "mean", "sd", *quantile_exprs
    )


def compute_shortest_intervals(
    draws: DataFrame, keys: Sequence[str], mass: float = 0.95
) -> DataFrame:
    """Compute each group's ``n_draws``, ``mean``, and the ``lower`` and ``upper`` bounds of its shortest interval.

    Among the n sorted draws, the interval is the narrowest pair ``mass * n`` ranks apart (rounded half to
    even), with ties broken by the lowest pair (Chen and Shao 1999). The bounds are null for a
    single draw.
    """
    if not 0 < mass <= 1:
        raise ValueError(
            f"an interval's mass must be above 0 and at most 1, not {mass}"
        )
    group_columns = [quoted(key) for key in keys]
    gap = f"greatest(1, least(group_size - 1, bigint(bround(group_size * {mass!r}BD))))"
    # A draw is the lower bound of the interval starting at its rank, and the upper bound of the one at rank - gap.
    # Draws in the middle are neither, and are kept with a null start only to contribute to the mean.
    endpoints = "stack(2, false, if(rank + gap <= group_size, rank, NULL), true, rank - gap) AS (is_upper, start)"
    intervals = (
        _rank_draws(draws, keys)
        .selectExpr("*", f"{gap} AS gap")
        .selectExpr(*group_columns, "value", endpoints)
        .filter("NOT is_upper OR start >= 1")
        .groupBy(*group_columns, "start")
        .agg(
            expr("count_if(NOT is_upper) AS size"),
            expr("sum(value) FILTER (WHERE NOT is_upper) AS lower"),
            expr("max(value) FILTER (WHERE is_upper) AS upper"),
        )
    )
    shortest = intervals.groupBy(*group_columns).agg(
        expr("coalesce(sum(size), 0) AS n_draws"),
        expr("sum(lower) / sum(size) AS mean"),
        expr(
            "min(struct(upper - lower, start, lower, upper)) FILTER (WHERE upper IS NOT NULL) AS pair"
        ),
    )
    return shortest.select(
        *group_columns, "n_draws", "mean", "pair.lower", "pair.upper"
    )


def approximate_quantiles(
    draws: DataFrame,
    keys: Sequence[str],
    per_milles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Return a quantile ``estimate`` for each group and ``per_mille``, with a rank error of about ``n / accuracy``.

    Each task builds a partial quantile sketch per group, and only the sketches are shuffled.
    """
    group_columns = [quoted(key) for key in keys]
    probabilities = ", ".join(f"{per_mille}D / 1000" for per_mille in per_milles)
    aggregated = draws.groupBy(*group_columns).agg(
        expr("count(*) AS n_draws"),
        expr(
            f"percentile_approx(value, array({probabilities}), {accuracy}) AS estimates"
        ),
    )
    levels = ", ".join(map(str, per_milles))
    exploded = aggregated.selectExpr(
        "*", f"inline(arrays_zip(array({levels}), estimates)) AS (per_mille, estimate)"
    )
    return exploded.select(*group_columns, "per_mille", "n_draws", "estimate")
