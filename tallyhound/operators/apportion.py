"""Apportion each area's abundance draws across the levels of a categorical column, such as breed.

A level's totals are one column of the product of the draw-by-area and area-by-level matrices. The product is
never materialised. Both matrices are split into strips, and each task multiplies a pair of strips in two passes.
The first pass computes local quantiles, whose minimum and maximum bracket the global quantile. The second pass
emits only the totals inside that bracket, so only a few values need to be ranked.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tallyhound.functions.names import quoted
from tallyhound.operators.draws import (
    ABUNDANCE,
    with_area_parameters,
    extract_indexed_elements,
)
from tallyhound.operators.joins import lookup_join
from tallyhound.operators.quantiles import DRAW_KEY
from tallyhound.operators.ranking import with_rank
from tallyhound.operators.summaries import EQUAL_TAILED_95
from tallyhound.session import get_max_rows_per_task, get_shuffle_partitions
from tallyhound.storage import checkpoint

# Pickle this module's UDFs by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matrix values equivalent in size to one row. Converts the per-task row limit into a matrix size limit.
_VALUES_PER_ROW = 8
_INTERVAL_PROBABILITIES = tuple(EQUAL_TAILED_95.values())


def estimate_category_populations(
    draws: DataFrame, records: DataFrame, areas: DataFrame, category: str
) -> DataFrame:
    """Estimate the national population of each category level: ``n_records``, mean and exact 95% interval.

    A level's share of an area is its fraction of the area's records. Its total in a draw is the sum over
    areas of abundance times share. Records with a null level or an unknown area are excluded.
    """
    counts = checkpoint(
        records.filter(f"{quoted(category)} IS NOT NULL")
        .groupBy("area", col(quoted(category)).alias("name"))
        .count()
        .join(with_area_parameters(areas.select("area")), "area")
        .select("area_index", "name", "count")
    )
    area_sizes = counts.groupBy("area_index").agg(F.sum("count").alias("area_size"))
    levels = checkpoint(
        lookup_join(counts, area_sizes, ["area_index"], spread_by=["name"])
        .withColumn("value", expr("count / area_size"))
        .groupBy("name")
        .agg(
            expr("sum(count) AS n_records"),
            expr("collect_list(struct(area_index, value)) AS row"),
        )
        .selectExpr(
            "name",
            "n_records",
            "monotonically_increasing_id() AS level",
            "row.area_index",
            "row.value",
        )
    )
    estimates = _summarise_totals(_pack_draws(draws), levels.drop("name", "n_records"))
    return levels.join(estimates, "level", "left").selectExpr(
        f"name AS {quoted(category)}", "n_records", "posterior_mean", *EQUAL_TAILED_95
    )


def _pack_draws(draws: DataFrame) -> DataFrame:
    """Return one row per draw with ``area_index`` and ``value`` arrays, which are empty if it has no abundances."""
    abundances = extract_indexed_elements(draws, ABUNDANCE, "area_index")
    packed = (
        abundances.unionByName(
            draws.select(*DRAW_KEY).distinct(), allowMissingColumns=True
        )
        .repartition(*DRAW_KEY)
        .groupBy(*DRAW_KEY)
        .agg(
            expr(
                "collect_list(struct(area_index, value)) FILTER (WHERE value IS NOT NULL) AS row"
            )
        )
    )
    return checkpoint(packed.select(*DRAW_KEY, "row.area_index", "row.value"))


def _summarise_totals(draws: DataFrame, levels: DataFrame) -> DataFrame:
    spark, n_draws = draws.sparkSession, draws.count()
    n_levels, n_areas = levels.selectExpr(
        "count(*)", "coalesce(max(array_max(area_index)), 1)"
    ).first()
    strip_size = max(_VALUES_PER_ROW * get_max_rows_per_task(spark) // n_areas, 1)
    n_draw_strips, n_level_strips = (
        max(math.ceil(size / strip_size), 1) for size in (n_draws, n_levels)
    )
    n_partitions = min(n_draw_strips * n_level_strips, get_shuffle_partitions(spark))
    tile_key = ["draw_strip", "level_strip"]
    left = draws.selectExpr(
        "area_index",
        "value",
        f"int(pmod(xxhash64(chain, draw), {n_draw_strips})) AS draw_strip",
        f"explode(sequence(0, {n_level_strips - 1})) AS level_strip",
    )

    def cogroup_tiles(level_shares: DataFrame):
        right = level_shares.selectExpr(
            "*",
            f"explode(sequence(0, {n_draw_strips - 1})) AS draw_strip",
            f"int(pmod(xxhash64(level), {n_level_strips})) AS level_strip",
        )
        return (
            left.repartition(n_partitions, *tile_key)
            .groupBy(*tile_key)
            .cogroup(right.repartition(n_partitions, *tile_key).groupBy(*tile_key))
        )

    targets = levels.withColumn("p", explode(lit(list(_INTERVAL_PROBABILITIES))))
    local_quantiles = cogroup_tiles(targets).applyInArrow(
        _compute_local_quantiles,
        "level bigint, p double, sum double, low double, high double",
    )
    bracket_aggs = map(
        expr, ["sum(sum) AS sum", "min(low) AS low", "max(high) AS high"]
    )
    brackets = checkpoint(local_quantiles.groupBy("level", "p").agg(*bracket_aggs))
    schema = "level bigint, p double, up_to_low bigint, inside array<double>"
    bracketed_totals = checkpoint(
        cogroup_tiles(targets.join(brackets, ["level", "p"])).applyInArrow(
            _collect_bracketed_totals, schema
        )
    )

    positions = (
        bracketed_totals.groupBy("level", "p")
        .agg(expr("sum(up_to_low) AS up_to_low"))
        .join(brackets, ["level", "p"])
        .selectExpr("*", f"p * {n_draws - 1} AS place")
        .selectExpr(
            "*", "posexplode(array(floor(place), ceil(place))) AS (side, neighbour)"
        )
        .withColumn("rank", expr("neighbour + 1 - up_to_low"))
    )
    candidates = bracketed_totals.selectExpr(
        "level", "p", "posexplode(inside) AS (turn, value)"
    )
    quantiles = (
        positions.join(
            with_rank(candidates, ["level", "p"], ["value"], ["turn"]),
            ["level", "p", "rank"],
            "left",
        )
        .selectExpr("*", "if(rank < 1, low, coalesce(value, high)) AS total")
        .groupBy("level", "p", "sum", "place")
        .agg(
            expr(
                "least(min(total) + (place - floor(place)) * (max(total) - min(total)), max(total)) AS quantile"
            )
        )
    )
    bounds = [
        expr(f"max(if(p = {p}D, quantile, NULL)) AS {name}")
        for name, p in EQUAL_TAILED_95.items()
    ]
    return quantiles.groupBy("level").agg(
        expr(f"try_divide(max(sum), {n_draws}) AS posterior_mean"), *bounds
    )


def _to_dense_matrix(sparse_rows: pa.Table, width: int) -> np.ndarray:
    """Convert rows of ``area_index`` and ``value`` arrays to a dense matrix, dropping indices >= ``width``."""
    row_indices = np.repeat(
        np.arange(len(sparse_rows)), pc.list_value_length(sparse_rows["area_index"])
    )
    col_indices, values = (
        pc.list_flatten(sparse_rows[name]).to_numpy()
        for name in ("area_index", "value")
    )
    matrix = np.zeros((len(sparse_rows), width))
    in_bounds = col_indices < width
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix


def _iter_level_totals(draws: pa.Table, levels: pa.Table) -> Iterator[np.ndarray]:
    """Yield an array of per-draw totals for each row of ``levels``."""
    if len(levels):
        width = pc.max(pc.list_flatten(levels["area_index"])).as_py() + 1
        abundances = _to_dense_matrix(draws, width).T
        for start in range(0, len(levels), 64):
            yield from _to_dense_matrix(levels.slice(start, 64), width) @ abundances


def _compute_local_quantiles(draws: pa.Table, levels: pa.Table) -> pa.Table:
    levels = levels if len(draws) else levels.slice(0, 0)
    stats = np.zeros((3, len(levels)))
    for i, (p, totals) in enumerate(
        zip(levels["p"].to_pylist(), _iter_level_totals(draws, levels))
    ):
        bracket_indices = [
            math.floor(p * (len(totals) - 1)),
            math.ceil(p * (len(totals) - 1)),
        ]
        stats[:, i] = (
            totals.sum(),
            *np.partition(totals, bracket_indices)[bracket_indices],
        )
    return pa.table(
        [levels["level"], levels["p"], *stats], ["level", "p", "sum", "low", "high"]
    )


def _collect_bracketed_totals(draws: pa.Table, levels: pa.Table) -> pa.Table:
    counts, bracketed_totals = [], []
    for low, high, totals in zip(
        levels["low"].to_pylist(),
        levels["high"].to_pylist(),
        _iter_level_totals(draws, levels),
    ):
        counts.append(np.count_nonzero(totals <= low))
        bracketed_totals.append(totals[(totals > low) & (totals < high)])
    columns = [
        pa.array(counts, pa.int64()),
        pa.array(bracketed_totals, pa.list_(pa.float64())),
    ]
    return pa.table(
        [levels["level"], levels["p"], *columns], ["level", "p", "up_to_low", "inside"]
    )
