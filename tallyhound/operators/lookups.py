"""Standardization, totals and coverage checks for lookup tables with one value per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tallyhound.functions.names import quoted
from tallyhound.operators.categories import assign_level_codes
from tallyhound.storage import checkpoint


def standardize(
    rows: DataFrame, column: str = "human_pop", output_col: str = "z"
) -> DataFrame:
    """Add the column's z-score using the sample standard deviation. Nulls stay null, and a constant column scores 0."""
    value = quoted(column)
    mean, stddev, has_variance = rows.selectExpr(
        f"avg({value})", f"stddev_samp({value})", f"min({value}) < max({value})"
    ).first()
    z_score = (
        f"({value} - double('{mean!r}')) / double('{stddev!r}')"
        if has_variance and stddev
        else f"nvl2({value}, 0D, NULL)"
    )
    return rows.withColumn(output_col, expr(z_score))


def sum_truncated(rows: DataFrame, column: str) -> DataFrame:
    """Truncate values toward zero and sum them. ``total`` is null if any value is missing or overflows a bigint."""
    # The cast alone would accept 2 ** 63 and clamp it to the maximum bigint.
    is_floating_point = dict(rows.dtypes)[column] in ("float", "double")
    in_range = f"{quoted(column)} < pow(2, 63)" if is_floating_point else "true"
    truncated = f"if({in_range}, try_cast({quoted(column)} AS bigint), NULL)"
    return rows.agg(
        lit(column).alias("measure"),
        expr("count(*) AS n_areas"),
        expr(f"count_if({truncated} IS NULL) AS n_missing"),
        expr(f"coalesce(sum({truncated}), 0) AS known_total"),
    ).selectExpr("*", "if(n_missing = 0, known_total, NULL) AS total")


def check_alignment(
    records: DataFrame, human_population: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Report each area's rank in the three tables, whether the ranks match, and what data is missing.

    Where ``aligned`` is false, joining the sorted tables by position would assign the area another area's values.
    """
    counts = checkpoint(records.groupBy("area").agg(count("*").alias("n_records")))
    return (
        assign_level_codes(counts, "area", "records_rank")
        .join(
            assign_level_codes(human_population, "area", "humans_rank"), "area", "full"
        )
        .join(assign_level_codes(estimates, "area", "estimates_rank"), "area", "full")
        .selectExpr(
            "area",
            "coalesce(n_records, 0) AS n_records",
            "records_rank",
            "humans_rank",
            "estimates_rank",
            "coalesce(records_rank = humans_rank AND humans_rank = estimates_rank, false) AS aligned",
            """CASE
                WHEN n_records IS NULL THEN 'no_records'
                WHEN human_pop IS NULL THEN 'no_human_pop'
                WHEN previous_estimate IS NULL OR isnan(previous_estimate) THEN 'no_estimate'
                ELSE 'none'
            END AS problem""",
        )
    )
