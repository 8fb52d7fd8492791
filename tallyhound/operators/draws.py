"""Select, label and reshape posterior draws in long format: ``(chain, draw, parameter, value)``.

Parameter names follow the sampler's output. ``N_i[k]`` is the abundance of the k-th area in code point
order, and ``alpha[j]`` and ``beta[j]`` are the detection intercept and slope of the j-th provider.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from tallyhound.functions.names import quoted
from tallyhound.operators.categories import assign_level_codes
from tallyhound.operators.joins import lookup_join
from tallyhound.operators.quantiles import DRAW_KEY

ABUNDANCE = "N_i"
TOTAL = "N"
INTERCEPT = "alpha"
SLOPE = "beta"

# Map the columns of a sampler's wide-format output to parameter names.
WIDE_SCALARS = {
    "n": TOTAL,
    "deviance": "deviance",
    "sd_olre": "sd.olre",
    "sd_p_intercept": "sd_p_intercept",
    "sd_p_slope": "sd_p_slope",
}
WIDE_VECTORS = {"alpha": INTERCEPT, "beta": SLOPE, "n_i": ABUNDANCE}


def element_name(vector: str, index_col: str) -> Column:
    """Build the parameter name ``vector[index]``, taking the index from ``index_col``."""
    return concat(lit(f"{vector}["), expr(f"string({index_col})"), lit("]"))


def filter_vector_elements(draws: DataFrame, vector: str) -> DataFrame:
    """Filter draws to parameters named ``vector[digits]``. The prefix check allows predicate pushdown."""
    parameter = col("parameter")
    return draws.filter(
        parameter.startswith(f"{vector}[")
        & parameter.rlike(rf"\A{re.escape(vector)}\[[0-9]+\]\z")
    )


def extract_indexed_elements(
    draws: DataFrame, vector: str, index_col: str
) -> DataFrame:
    """Return ``(chain, draw, <index_col>, value)`` for the draws of ``vector[1]``, ``vector[2]`` and so on."""
    index_expr = rf"try_cast(regexp_extract(parameter, r'\[([1-9][0-9]*)\]', 1) AS int) AS {index_col}"
    return (
        filter_vector_elements(draws, vector)
        .selectExpr(*DRAW_KEY, index_expr, "value")
        .filter(f"{index_col} IS NOT NULL")
    )


def with_area_parameters(areas: DataFrame) -> DataFrame:
    """Add ``area_index`` and ``parameter`` (the abundance parameter name) to a table with one row per area."""
    return assign_level_codes(areas, "area", "area_index").withColumn(
        "parameter", element_name(ABUNDANCE, "area_index")
    )


def to_long(
    wide_draws: DataFrame,
    scalars: Mapping[str, str] = WIDE_SCALARS,
    vectors: Mapping[str, str] = WIDE_VECTORS,
) -> DataFrame:
    """Unpivot each draw to one row per scalar column and array element, without a shuffle."""
    scalar_structs = ", ".join(
        f"struct({name!r} AS parameter, double({quoted(column)}) AS value)"
        for column, name in scalars.items()
    )
    vector_arrays = [
        f"transform(coalesce({quoted(column)}, array()), "
        f"(x, i) -> struct(concat({name!r}, '[', string(i + 1), ']') AS parameter, double(x) AS value))"
        for column, name in vectors.items()
    ]
    return wide_draws.selectExpr(
        *DRAW_KEY,
        f"inline(concat({', '.join([f'array({scalar_structs})', *vector_arrays])}))",
    )


def with_labels(draws: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``label``: the area for an abundance, N_total for their sum, and otherwise the parameter's name."""
    area_labels = with_area_parameters(areas.select("area")).selectExpr(
        "parameter", "area AS label"
    )
    labelled = lookup_join(
        draws, area_labels, ["parameter"], "left", spread_by=DRAW_KEY
    )
    return labelled.withColumn(
        "label",
        expr(f"if(parameter = '{TOTAL}', 'N_total', coalesce(label, parameter))"),
    )


def draw_totals(draws: DataFrame) -> DataFrame:
    """Sum the abundances in each draw that covers all areas, returning ``(chain, draw, value)``.

    Areas are summed within a draw because their errors are correlated; their interval bounds are not additive.
    """
    abundances = filter_vector_elements(draws, ABUNDANCE)
    n_areas = abundances.selectExpr("count(DISTINCT parameter)").scalar()
    totals = abundances.groupBy(*DRAW_KEY).agg(
        F.sum("value").alias("value"), count("*").alias("n_areas")
    )
    return totals.filter(col("n_areas") == n_areas).drop("n_areas")


def collect_draws(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with ``n_chains``, ``n_draws`` and a ``draws`` array ordered by chain, then draw.

    Each chain is sorted separately, and only the sorted arrays are combined into the group's row.
    A row cannot be split and Spark limits it to 2 GB; use ``collect_chain_traces`` for bounded row sizes.
    """
    group_cols = [quoted(key) for key in keys]
    traces = draws.groupBy(*group_cols, expr("chain AS _chain")).agg(
        expr("sort_array(collect_list(struct(draw, value))).value AS trace")
    )
    return traces.groupBy(*group_cols).agg(
        expr("count(*) AS n_chains"),
        expr("sum(size(trace)) AS n_draws"),
        expr("flatten(sort_array(collect_list(struct(_chain, trace))).trace) AS draws"),
    )


def collect_chain_traces(
    draws: DataFrame, keys: Sequence[str], max_length: int = 100_000
) -> DataFrame:
    """Return rows of ``chain``, ``first_draw``, ``n_draws`` and ``draws`` for groups with one value per draw.

    Chains are split into chunks at every multiple of ``max_length`` draws, with one row per chunk to bound row size.
    """
    chunks = draws.groupBy(
        *map(quoted, keys),
        "chain",
        expr(f"floor((draw - 1L) / {max_length}) AS _stretch"),
    )
    return chunks.agg(
        expr("min(draw) AS first_draw"),
        expr("count(*) AS n_draws"),
        expr("sort_array(collect_list(struct(draw, value))).value AS draws"),
    ).drop("_stretch")
