"""Deduplicate rows by key, keeping one row per group.

These operators use aggregations rather than windows: partial aggregation reduces each group to one row
per task before the shuffle, so even a hot key with a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhound.functions.fields import DEAD
from tallyhound.functions.names import format_identifier_list, quoted

# Maps a column name to the SQL aggregate that computes its merged value, such as "sum(copies)".
Aggregates = Mapping[str, str]
NO_AGGREGATES: Aggregates = MappingProxyType({})
ROW_COUNT_AGGREGATE: Aggregates = MappingProxyType({"merged_rows": "sum(merged_rows)"})

# Deaths are rarely reported to providers, so conflicting statuses resolve to Dead.
RECONCILED_STATUS = f"if(min(status) != max(status), '{DEAD}', min(status))"


def with_merged_row_count(df: DataFrame) -> DataFrame:
    """Add a ``merged_rows`` column set to 1, for ``ROW_COUNT_AGGREGATE`` to sum."""
    return df.selectExpr("*", "1L AS merged_rows")


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Aggregates = NO_AGGREGATES,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    ``keys`` and ``order_by`` are SQL expressions. Columns named in ``aggregates`` are aggregated over the
    group; all others come from the retained row.
    """
    return _keep_one_per_group("min_by", df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Aggregates = NO_AGGREGATES,
) -> DataFrame:
    """Deduplicate like ``keep_first``, but keep the last row of each group."""
    return _keep_one_per_group("max_by", df, keys, order_by, aggregates)


def merge_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Aggregates = NO_AGGREGATES,
) -> DataFrame:
    """Apply ``keep_first`` and reconcile ``status``: Dead if non-null statuses conflict, otherwise their shared value.

    The rule is associative and idempotent, so merging incrementally gives the same result as a single merge.
    """
    return keep_first(df, keys, order_by, {"status": RECONCILED_STATUS, **aggregates})


def _keep_one_per_group(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Aggregates,
) -> DataFrame:
    value_columns = [
        name
        for name in df.columns
        if name not in (*keys, *aggregates) and quoted(name) not in keys
    ]
    grouped = df.groupBy(*map(expr, keys)).agg(
        expr(
            f"{agg_func}(struct({format_identifier_list(value_columns)}), struct({', '.join(order_by)})) AS _kept"
        ),
        *[
            expr(f"{aggregate} AS {quoted(name)}")
            for name, aggregate in aggregates.items()
        ],
    )
    return grouped.selectExpr(
        *[
            f"_kept.{quoted(name)}" if name in value_columns else quoted(name)
            for name in df.columns
        ]
    )
