"""Exact row numbers and running totals without moving a large table or group into a single partition.

These operators count or sample their input before sorting it, so pass a scan or a checkpoint to avoid recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhound.functions.names import format_identifier_list, quoted
from tallyhound.operators.joins import lookup_join
from tallyhound.session import get_max_rows_per_task, compute_task_count
from tallyhound.storage import checkpoint

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Add consecutive 1-based row numbers, sorted ascending by ``order_by``.

    The rows are range-partitioned. Each partition is sorted and numbered independently, then offset by
    the row count of the preceding partitions.
    """
    return _assign_row_numbers(df, df.count(), order_by, output_column)


def _assign_row_numbers(
    df: DataFrame, row_count: int, order_by: Sequence[str], output_column: str
) -> DataFrame:
    spark = df.sparkSession
    num_partitions = compute_task_count(spark, row_count, get_max_rows_per_task(spark))
    sort_columns = [quoted(column) for column in order_by]
    ordered = df.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
    if num_partitions == 1:
        return ordered.withColumn(
            output_column, expr("monotonically_increasing_id() + 1")
        )
    # Range boundaries are sampled, so checkpoint to freeze them before counting rows per partition.
    partitioned = checkpoint(ordered.withColumn("_id", monotonically_increasing_id()))
    partition_id = f"int(shiftright(_id, {_ROW_OFFSET_BITS}))"
    sizes = dict(partitioned.groupBy(expr(partition_id)).count().collect())
    offsets = ", ".join(
        f"{offset}L"
        for offset in accumulate(
            (sizes.get(i, 0) for i in range(num_partitions)), initial=1
        )
    )
    row_number = (
        f"array({offsets})[{partition_id}] + (_id & {(1 << _ROW_OFFSET_BITS) - 1}L)"
    )
    return partitioned.withColumn(output_column, expr(row_number)).drop("_id")


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``group_size`` and ``rank``, the 1-based row number within each group, ascending by ``order_by``.

    A window is used if every group fits in one task. Otherwise the rows are range-partitioned and numbered
    globally, and ``tiebreakers`` allows runs of equal values to be split across partitions.
    """
    if not keys:
        row_count = df.count()
        return _assign_row_numbers(
            df, row_count, [*order_by, *tiebreakers], "rank"
        ).selectExpr("*", f"{row_count}L AS group_size")
    group_columns = [quoted(key) for key in keys]
    row_count, max_group_size = (
        df.groupBy(*group_columns)
        .count()
        .selectExpr("sum(count)", "coalesce(max(count), 0)")
        .first()
    )
    if max_group_size <= get_max_rows_per_task(df.sparkSession):
        window = f"PARTITION BY {format_identifier_list(keys)} ORDER BY {format_identifier_list(order_by)}"
        return df.selectExpr(
            "*",
            f"bigint(row_number() OVER ({window})) AS rank",
            f"count(*) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_size",
        )
    numbered = _assign_row_numbers(
        df, row_count, [*keys, *order_by, *tiebreakers], "_position"
    )
    group_stats = numbered.groupBy(*group_columns).agg(
        F.min("_position").alias("_first"), count("*").alias("group_size")
    )
    return lookup_join(numbered, group_stats, keys, spread_by=["_position"]).selectExpr(
        *map(quoted, df.columns), "_position - _first + 1 AS rank", "group_size"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add a running total of ``value_column`` per ``key``, sorted by ``order_by`` and excluding the current row.

    The rows are range-partitioned. Each partition is summed independently, then offset by the totals of
    the preceding partitions. Each key has at most one such total per partition.
    """
    # Range boundaries are sampled, so checkpoint to freeze them before computing partition totals.
    partitioned = checkpoint(
        df.repartitionByRange(key, *order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy(key, "_range").agg(F.sum(value_column).alias("_total"))
    offset_expr = f"sum(_total) OVER (PARTITION BY {key} ORDER BY _range {_PRECEDING_ROWS_FRAME}) AS _shift"
    offsets = totals.selectExpr(key, "_range", offset_expr).filter("_shift IS NOT NULL")
    local_sum = f"sum({value_column}) OVER (PARTITION BY _range, {key} ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME})"
    joined = lookup_join(
        partitioned, offsets, [key, "_range"], "left", spread_by=order_by
    )
    return joined.selectExpr(
        *df.columns,
        f"coalesce(_shift, 0) + coalesce({local_sum}, 0) AS {output_column}",
    )


def take_first_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, output_column: str = "row_rank"
) -> DataFrame:
    """Return the first ``limit`` rows ascending by ``order_by``, numbered from 1. Each task emits only its local top N."""
    top_rows = df.orderBy(*map(quoted, order_by)).limit(limit)
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {format_identifier_list(order_by)}) AS {quoted(output_column)}",
        "*",
    )
