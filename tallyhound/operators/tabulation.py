"""The area-by-provider count matrix in long format, with one row per cell."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    posexplode,
)

from tallyhound.functions.names import format_identifier_list
from tallyhound.operators.joins import fits_broadcast, lookup_join
from tallyhound.operators.ranking import with_row_number
from tallyhound.storage import checkpoint

# Above this many providers, a join resolves their positions faster than a linear search per cell.
_MAX_LINEAR_SEARCH_LENGTH = 256


def count_cells(
    records: DataFrame, subsets: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``(area, provider, n, *subsets)`` for each observed pair, including nulls, in one scan.

    ``subsets`` maps an output column to a condition whose matching records it counts. The result is
    checkpointed because every downstream step reads it more than once.
    """
    counts = [
        count_if(condition).alias(name) for name, condition in (subsets or {}).items()
    ]
    return checkpoint(
        records.groupBy("area", "provider").agg(count("*").alias("n"), *counts)
    )


def get_distinct_levels(cells: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return cells.select(column).dropna().distinct()


def build_level_grid(row_levels: DataFrame, column_levels: DataFrame) -> DataFrame:
    """Return the Cartesian product of the row and column levels, with one row per matrix cell.

    Column levels small enough to broadcast are collected into an array and exploded for each row level.
    Otherwise they are numbered, and each row level explodes the index range and joins on the index.
    """
    if fits_broadcast(column_levels):
        levels_array = column_levels.selectExpr(
            f"collect_list(struct({format_identifier_list(column_levels.columns)}))"
        ).scalar()
        return row_levels.withColumn("_levels", levels_array).selectExpr(
            "* EXCEPT (_levels)", "inline(_levels)"
        )
    numbered = with_row_number(column_levels, column_levels.columns, "_column")
    cells = row_levels.selectExpr(
        "*", f"explode(sequence(1L, {column_levels.count()}L)) AS _column"
    )
    return cells.join(numbered, "_column").drop("_column")


def complete_grid(
    cells: DataFrame, areas: DataFrame | None = None, providers: DataFrame | None = None
) -> DataFrame:
    """Return a row for every area and provider combination, filling missing counts with 0.

    Levels default to the distinct values in ``cells``, including rows where the other column is null.
    If ``areas`` or ``providers`` is given, it supplies the levels and its extra columns are preserved.
    """
    grid = build_level_grid(
        get_distinct_levels(cells, "area") if areas is None else areas,
        get_distinct_levels(cells, "provider") if providers is None else providers,
    )
    count_columns = [name for name in cells.columns if name not in ("area", "provider")]
    return grid.join(cells, ["area", "provider"], "left").fillna(0, count_columns)


def count_margins(cells: DataFrame) -> DataFrame:
    """Compute the total and the maximum cell count per area, per provider and overall.

    An area's ``start_abundance`` is its total plus one, a safe initial value for its abundance.
    """
    cell_counts = cells.selectExpr(
        "area", "provider", "if(area IS NULL OR provider IS NULL, 0, n) AS n"
    )
    aggregates = [
        expr("coalesce(sum(n), 0) AS total"),
        expr("coalesce(max(n), 0) AS largest_cell"),
    ]
    margins = (
        cell_counts.unpivot("n", ["area", "provider"], "margin", "label")
        .filter("label IS NOT NULL")
        .groupBy("margin", "label")
        .agg(*aggregates)
    )
    overall = cell_counts.agg(*aggregates).selectExpr(
        "'all' AS margin", "'all' AS label", "*"
    )
    return margins.unionByName(overall).selectExpr(
        "*", "if(margin = 'area', total + 1, NULL) AS start_abundance"
    )


def area_totals(cells: DataFrame) -> DataFrame:
    """Return each area's total (``raw_count``) and maximum (``max_count``) count across non-null providers."""
    valid_cells = cells.filter("provider IS NOT NULL")
    return valid_cells.groupBy("area").agg(
        F.sum("n").alias("raw_count"), F.max("n").alias("max_count")
    )


def collect_provider_names(cells: DataFrame) -> list[str]:
    """Collect the provider names in code point order, for use as column headers in wide format."""
    return sorted(
        row.provider for row in get_distinct_levels(cells, "provider").collect()
    )


def _to_array_literal(names: Sequence[str]) -> Column:
    """Return the names as a single constant array expression, regardless of how many there are."""
    return from_json(lit(json.dumps(list(names))), "array<string>")


def _with_provider_positions(cells: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Add ``place``, the provider's 1-based index in ``providers``: 0 if not listed, null for a null provider."""
    if len(providers) <= _MAX_LINEAR_SEARCH_LENGTH:
        return cells.withColumn(
            "place",
            array_position(_to_array_literal(providers), col("provider")).cast("int"),
        )
    positions = cells.sparkSession.range(0, 1, 1, 1).select(
        posexplode(_to_array_literal(providers)).alias("place", "provider")
    )
    joined = lookup_join(cells, positions, ["provider"], "left", spread_by=["area"])
    return joined.withColumn(
        "place", expr("nvl2(provider, coalesce(place + 1, 0), NULL)")
    )


def to_matrix(cells: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Pivot to one row per area, with a ``counts`` array in ``providers`` order and ``n_other`` for unlisted providers.

    ``cells`` must have at most one row per area and provider.
    """
    indexed = _with_provider_positions(cells.filter("area IS NOT NULL"), providers)
    sparse_cells = "sort_array(collect_list(if(place > 0, struct(place, n), NULL)))"
    by_area = indexed.groupBy("area").agg(
        expr(
            f"array_append({sparse_cells}, struct({len(providers) + 1} AS place, 0L AS n)) AS filled"
        ),
        expr("sum(if(place = 0, n, 0)) AS n_other"),
    )
    # Zero-fill the gap before each populated cell. A sentinel past the last column adds the trailing zeros.
    zeros = "array_repeat(0L, cell.place - coalesce(get(filled, i - 1).place, 0) - 1)"
    counts = f"slice(flatten(transform(filled, (cell, i) -> array_append({zeros}, cell.n))), 1, {len(providers)})"
    return by_area.selectExpr("area", f"{counts} AS counts", "n_other")


def from_matrix(matrix: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Unpivot ``to_matrix`` output by exploding ``counts`` into rows of ``provider``, ``provider_index`` and ``n``."""
    cells = matrix.selectExpr("* EXCEPT (counts)", "posexplode(counts) AS (place, n)")
    provider_columns = {
        "provider": get(_to_array_literal(providers), "place"),
        "provider_index": expr("place + 1"),
    }
    return cells.withColumns(provider_columns).drop("place")
