"""Profile record completeness by column and by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, map_from_arrays

from tallyhound.functions.missing import (
    fingerprint,
    missing_count,
    replace_nan_with_null,
)
from tallyhound.functions.names import quoted
from tallyhound.operators.match_rows import DEFAULT_SPEC, DedupSpec
from tallyhound.storage import checkpoint


def compute_column_completeness(
    records: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Compute each column's non-missing fraction, overall (``scope`` 'all') and for each value of ``by``.

    The records are scanned once; overall counts are rolled up from the per-group counts.
    """
    keys = [quoted(by)] if by else []
    columns_by_alias = {
        f"_present_{index}": quoted(column) for index, column in enumerate(columns)
    }
    group_counts = checkpoint(
        replace_nan_with_null(records)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS n_rows"),
            *[
                expr(f"count({column}) AS {name}")
                for name, column in columns_by_alias.items()
            ],
        )
    )
    totals = [
        f"coalesce(sum({name}), 0) AS {name}" for name in ["n_rows", *columns_by_alias]
    ]
    scopes = group_counts.selectExpr("'all' AS scope", *totals)
    if by:
        scopes = scopes.unionByName(
            group_counts.withColumn("scope", lit(by)), allowMissingColumns=True
        )
    counts = map_from_arrays(
        lit(list(columns)), expr(f"array({', '.join(columns_by_alias)})")
    )
    return scopes.select(
        "scope", *keys, "n_rows", explode(counts).alias("column_name", "n_present")
    ).selectExpr(
        "scope",
        *keys,
        "column_name",
        "n_rows",
        f"{len(columns)} AS n_columns",
        "n_present",
        "try_divide(n_present, n_rows) AS completeness",
    )


def with_missingness(records: DataFrame, spec: DedupSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``missing_count``, ``is_sparse`` and ``has_chip`` to every record."""
    return records.withColumn(
        "missing_count", missing_count(spec.fields(records))
    ).selectExpr(
        "*",
        f"missing_count > {spec.max_missing} AS is_sparse",
        f"{quoted(spec.chip)} IS NOT NULL AS has_chip",
    )


def sweep_missing_thresholds(
    records: DataFrame, spec: DedupSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the records that exact deduplication exempts, removes and keeps for every possible ``max_missing``.

    Exact duplicates have the same missing count, so grouping the records once covers all thresholds.
    """
    fields = spec.fields(records)
    counts_by_missing = (
        records.groupBy(missing_count(fields).alias("missing"), fingerprint(fields))
        .count()
        .groupBy("missing")
        .agg(expr("sum(count) AS n_rows"), expr("sum(count - 1) AS surplus"))
    )
    zero_row = records.sparkSession.sql(
        "SELECT 0 AS missing, 0L AS n_rows, 0L AS surplus"
    )
    return (
        counts_by_missing.unionByName(zero_row)
        .selectExpr("*", f"explode(sequence(0, {len(fields)})) AS threshold")
        .groupBy("threshold")
        .agg(
            expr("sum(if(missing > threshold, n_rows, 0)) AS sparse_rows"),
            expr("sum(if(missing <= threshold, surplus, 0)) AS removed_rows"),
            expr("sum(n_rows - if(missing <= threshold, surplus, 0)) AS kept_rows"),
        )
    )


def value_counts(records: DataFrame, column: str, row_id: str = "row_id") -> DataFrame:
    """Return the row count and lowest row ID for each distinct value of a column, including null."""
    return records.groupBy(quoted(column)).agg(
        count("*").alias("n_rows"), F.min(quoted(row_id)).alias("first_row_id")
    )
