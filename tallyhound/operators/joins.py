"""Null-safe joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhound.functions.names import format_identifier_list, quoted
from tallyhound.session import (
    get_max_broadcast_bytes,
    get_max_rows_per_task,
    session_settings,
    get_shuffle_partitions,
)
from tallyhound.storage import checkpoint

# Keys are counted in hash buckets. Using many buckets limits collisions between non-skewed keys and hot keys.
_BUCKETS_PER_PARTITION = 128
_MAX_BUCKETS = 1 << 20
# Target size of each split of a hot bucket, as a fraction of the average partition size.
_SPLIT_PARTITION_FRACTION = 0.25
_NO_SALT_EXPR = "1"
# Minimum row count that justifies a separate task.
_MIN_ROWS = 20_000
# The Bloom filter is stored as rows of 64-bit words. Three keys per word give a false positive rate of about 1 in 400.
_BLOOM_WORDS = 16
_KEYS_PER_WORD = 3
_BLOOM_ROW_BYTES = 8 * _BLOOM_WORDS + 48
_PRESERVE_PARTITIONING_CONF = {
    # Checkpointing an adaptive plan loses its output partitioning.
    "spark.sql.adaptive.enabled": "false",
    # When joining on a superset of the partition keys, shuffle only the other side instead of both.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, left_semi and left_anti joins."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``null_safe_join`` between a left side with hot keys and a right side with few rows per key.

    Hot keys are detected in one scan that shuffles only a fixed number of counters. Their left rows are
    salted with a hash of ``spread_by``, and their right rows are replicated for each salt value. Other keys
    are joined as usual. The salt is deterministic, so a retried task partitions its rows the same way.

    If given, ``key_source`` is scanned instead of ``left``. Use it when the same keys can be read more cheaply.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"join keys must have one type on both sides to hash alike, but {mismatched_keys} do not"
        )
    salt_count_expr = _build_salt_count_expr(
        left if key_source is None else key_source, keys
    )
    replicated = right.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _slot"
    )
    replicated = replicated.withColumn(
        "_slot", expr(f"xxhash64({format_identifier_list(keys)}) ^ _slot")
    )
    return null_safe_join(
        _with_salted_hash(left, keys, spread_by, salt_count_expr),
        replicated,
        ["_slot", *keys],
        how,
    ).drop("_slot")


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    agg_expr: str,
    output_col: str,
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add a SQL aggregate over each row's key group, as a skew-tolerant alternative to a window function.

    Non-skewed groups get their value from a single window. Hot groups are salted as in ``skew_join``, and get
    theirs from a separate aggregation over only the hot keys.
    """
    source = rows if key_source is None else key_source
    salt_count_expr = _build_salt_count_expr(source, keys)
    window_agg = expr(
        f"{agg_expr} OVER (PARTITION BY _slot, {format_identifier_list(keys)})"
    )
    windowed = (
        _with_salted_hash(rows, keys, spread_by, salt_count_expr)
        .withColumn(output_col, window_agg)
        .drop("_slot")
    )
    if salt_count_expr == _NO_SALT_EXPR:
        return windowed
    hot_key_aggs = (
        source.filter(f"{salt_count_expr} > 1")
        .groupBy(*map(quoted, keys))
        .agg(expr(f"{agg_expr} AS _whole"))
    )
    joined = lookup_join(
        windowed, hot_key_aggs, keys, "left", spread_by=spread_by, key_source=source
    )
    return joined.withColumn(
        output_col, expr(f"coalesce(_whole, {quoted(output_col)})")
    ).drop("_whole")


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with non-skewed keys, whose groups each fit in one task, and those with hot keys.

    The input is read three times, so pass a scan or a checkpoint. If no key is hot, the second result reads no data.
    """
    salt_count_expr = _build_salt_count_expr(rows, keys)
    return rows.filter(f"{salt_count_expr} = 1"), rows.filter(f"{salt_count_expr} > 1")


@dataclass(frozen=True)
class GroupedRows:
    """A subset of complete key groups, hash-partitioned by ``keys`` into ``tasks`` partitions unless ``tasks`` is 0.

    ``condition`` is a SQL predicate on the keys that selects the same groups from any other table.
    """

    rows: DataFrame
    keys: Sequence[str] = ()
    tasks: int = 0
    condition: str = "true"

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint rows derived from this subset, preserving its hash partitioning if it has any."""
        if not self.tasks:
            return checkpoint(rows)
        # Spark skips the shuffle if the rows are already partitioned this way.
        with session_settings(rows.sparkSession, _PRESERVE_PARTITIONING_CONF):
            return checkpoint(rows.repartition(self.tasks, *map(quoted, self.keys)))


def partition_groups(rows: DataFrame, keys: Sequence[str]) -> list[GroupedRows]:
    """Return the non-skewed rows hash-partitioned by key, followed by any hot-key rows without repartitioning.

    The partitioned rows need no further shuffle for aggregations or windows whose keys include ``keys``. Larger inputs
    get more partitions rather than larger ones. The input is read up to three times, so pass a scan or a checkpoint.
    """
    spark, (salt_count_expr, row_count) = rows.sparkSession, _measure_key_skew(
        rows, keys
    )
    parallelism = min(row_count // _MIN_ROWS, spark.sparkContext.defaultParallelism)
    num_partitions = max(
        math.ceil(row_count / max(get_max_rows_per_task(spark), _MIN_ROWS)),
        parallelism,
        2,
    )
    is_not_hot = f"{salt_count_expr} = 1"
    is_hot = f"{salt_count_expr} > 1"
    partitioned = GroupedRows(
        rows.filter(is_not_hot).repartition(num_partitions, *map(quoted, keys)),
        keys,
        num_partitions,
        is_not_hot,
    )
    return (
        [partitioned]
        if salt_count_expr == _NO_SALT_EXPR
        else [partitioned, GroupedRows(rows.filter(is_hot), condition=is_hot)]
    )


def _with_salted_hash(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], salt_count_expr: str
) -> DataFrame:
    """Add ``_slot``, the salted hash of the keys. As the first sort column, it also avoids most key comparisons."""
    return rows.selectExpr(
        "*",
        f"xxhash64({format_identifier_list(keys)}) ^ pmod(xxhash64({format_identifier_list(spread_by)}), {salt_count_expr}) AS _slot",
    )


def _build_salt_count_expr(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression for the number of salt values that a row's key is split across."""
    return _measure_key_skew(rows, keys)[0]


def _measure_key_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[str, int]:
    """Return the salt count expression and the total row count from a single scan of the keys."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket_expr = f"pmod(xxhash64({format_identifier_list(keys)}), {min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS)})"
    bucket_sizes = dict(rows.groupBy(expr(bucket_expr)).count().collect())
    split_size = max(
        sum(bucket_sizes.values()) / num_partitions * _SPLIT_PARTITION_FRACTION, 1
    )
    hot_buckets = [
        f"{index}L, {math.ceil(size / split_size)}"
        for index, size in sorted(bucket_sizes.items())
        if size > split_size
    ]
    salt_count_expr = (
        f"coalesce(try_element_at(map({', '.join(hot_buckets)}), {bucket_expr}), 1)"
        if hot_buckets
        else _NO_SALT_EXPR
    )
    return salt_count_expr, sum(bucket_sizes.values())


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to estimate its size, and return whether it is small enough to broadcast."""
    length_exprs = [
        f"coalesce(octet_length(string({quoted(name)})), 0)"
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes = " + ".join([f"{16 * (len(table.columns) + 1)}L", *length_exprs])
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[
        0
    ] <= get_max_broadcast_bytes(table.sparkSession)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Checkpoint a lookup table and join rows to it, using a broadcast join if it fits and ``skew_join`` otherwise."""
    return lookup_join_materialized(
        rows, checkpoint(table), keys, how, spread_by=spread_by, key_source=key_source
    )


def lookup_join_materialized(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup_join``, for a table that is already a scan or a checkpoint."""
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), keys, how)
    # The merge hint stops Spark from auto-broadcasting the table if it underestimates the size.
    return skew_join(
        rows, table.hint("merge"), keys, how, spread_by=spread_by, key_source=key_source
    )


def semi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in a materialized table. Broadcast it if small, else shuffle only Bloom filter hits."""
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), keys, "left_semi")
    candidates, _ = split_by_bloom_filter(rows, table, keys)
    return skew_join(
        candidates, table.hint("merge"), keys, "left_semi", spread_by=spread_by
    )


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, at the same cost. Assumes ``rows`` has no hot keys."""
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), keys, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, table, keys)
    return unmatched.unionByName(
        null_safe_join(candidates, table.hint("merge"), keys, "left_anti")
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible key matches in the table and definite non-matches. Key types must match on both sides.

    Each key sets four bits of one word in the Bloom filter. The filter is capped at the broadcast size limit, so
    adding keys beyond that capacity raises the false positive rate.
    """
    target_buckets = math.ceil(table.count() / (_BLOOM_WORDS * _KEYS_PER_WORD))
    num_buckets = max(
        min(
            target_buckets,
            get_max_broadcast_bytes(rows.sparkSession) // _BLOOM_ROW_BYTES,
        ),
        1,
    )
    hash_expr = f"xxhash64({format_identifier_list(keys)}) AS _sifted"
    bucket_index = f"pmod(shiftright(_sifted, 32), {num_buckets})"
    word_index = f"int(pmod(shiftright(_sifted, 24), {_BLOOM_WORDS}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_sifted, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )

    bucketed = (
        table.selectExpr(hash_expr)
        .selectExpr("*", f"{bucket_index} AS _line")
        .repartition("_line")
    )
    key_masks = bucketed.selectExpr(
        "_line", f"{word_index} AS word", f"{bitmask} AS bits"
    )
    word_aggs = ", ".join(
        f"bit_or(if(word = {index}, bits, 0L))" for index in range(_BLOOM_WORDS)
    )
    bloom_filter = checkpoint(
        key_masks.groupBy("_line").agg(expr(f"array({word_aggs}) AS _words"))
    )

    probed = rows.selectExpr("*", hash_expr).join(
        broadcast(bloom_filter), expr(f"_line = {bucket_index}"), "left"
    )
    might_match = expr(f"(({bitmask}) & ~_words[{word_index}]) <=> 0L")
    return tuple(
        probed.filter(condition).drop("_sifted", *bloom_filter.columns)
        for condition in (might_match, ~might_match)
    )
