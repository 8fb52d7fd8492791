"""Profile the match keys used for deduplication, without merging any rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, expr, lit

from tallyhound.functions.fields import DEAD
from tallyhound.functions.names import quoted
from tallyhound.operators.components import connected_components
from tallyhound.operators.dedup import IDENTITY, LOCALITY
from tallyhound.operators.joins import skew_join, with_group_aggregate
from tallyhound.storage import checkpoint

# Values that providers enter when the chip field is required but the animal has no chip.
PLACEHOLDER_CHIPS = ("000000000",)

# 2 ** 15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15
# Ratio of the heavy key threshold to the row count of an average hash bucket.
_BUCKET_HEADROOM = 50


def expand_second_chips(
    records: DataFrame, chip_col: str = "chip", chip2_col: str = "chip2"
) -> DataFrame:
    """Emit each record once for its chip and again for any second chip, adding ``match_chip`` and ``is_alias``."""
    stack_expr = f"stack(2, false, {quoted(chip_col)}, true, {quoted(chip2_col)}) AS (is_alias, match_chip)"
    return records.selectExpr("*", stack_expr).filter(
        "NOT is_alias OR match_chip IS NOT NULL"
    )


def with_key_counts(rows: DataFrame) -> DataFrame:
    """Add row counts per block and chip (``identity_rows``) and per block and postcode (``locality_rows``)."""
    result = rows
    for output_col, keys in (("identity_rows", IDENTITY), ("locality_rows", LOCALITY)):
        result = with_group_aggregate(
            result, keys, "count(*)", output_col, spread_by=["row_id"], key_source=rows
        )
    return result


def drop_aliased(rows: DataFrame) -> DataFrame:
    """Drop every row whose chip is the second chip of another row in its block, even if that row is also dropped."""
    aliases = (
        rows.filter("chip2 IS NOT NULL")
        .groupBy(expr("chip2 AS chip"), "block")
        .agg(
            F.min("row_id").alias("_first_namer"), F.max("row_id").alias("_last_namer")
        )
    )
    joined = skew_join(
        rows.filter("chip IS NOT NULL"), aliases, IDENTITY, "left", spread_by=["row_id"]
    )
    unaliased = joined.filter(
        "_first_namer IS NULL OR (_first_namer = row_id AND _last_namer = row_id)"
    )
    return unaliased.drop("_first_namer", "_last_namer").unionByName(
        rows.filter("chip IS NULL")
    )


def status_conflicts(rows: DataFrame) -> DataFrame:
    """Return one row per block and chip with conflicting statuses. Expects match rows with ``provider``."""
    return (
        rows.filter("chip IS NOT NULL")
        .groupBy(*IDENTITY)
        .agg(
            expr("count(*) AS n_rows"),
            expr("array_sort(collect_set(status)) AS statuses"),
            expr("bigint(size(collect_set(provider))) AS n_providers"),
            expr(f"min(row_id) FILTER (WHERE status = '{DEAD}') AS first_dead_row_id"),
        )
        .filter("size(statuses) > 1")
    )


def count_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Compute the group count and duplicate statistics for each of four match keys.

    The keys are block and chip (identity), chip alone, block and postcode (locality), and locality among
    chipless rows. The second derives from the first and the last from the third, so the input is only grouped twice.
    """
    identities = (
        rows.filter("chip IS NOT NULL").groupBy(*IDENTITY).agg(count("*").alias("size"))
    )
    chips = identities.groupBy("chip").agg(F.sum("size").alias("size"))
    localities = rows.groupBy(*LOCALITY).agg(
        expr("count(*) AS total"), expr("count_if(chip IS NULL) AS chipless")
    )
    # Seed each key with an empty group so that it appears in the output even if it has no groups.
    key_names = "array('identity', 'chip', 'locality', 'chipless_locality')"
    return (
        rows.sparkSession.sql(f"SELECT explode({key_names}) AS match_key, 0L AS size")
        .union(identities.selectExpr("'identity'", "size"))
        .union(chips.selectExpr("'chip'", "size"))
        .union(
            localities.selectExpr(
                "stack(2, 'locality', total, 'chipless_locality', chipless)"
            )
        )
        .groupBy("match_key")
        .agg(
            expr("count_if(size > 0) AS n_groups"),
            expr("count_if(size > 1) AS repeated_groups"),
            expr("sum(greatest(size - 1, 0)) AS surplus_rows"),
            expr("max(size) AS largest_group"),
        )
    )


def find_heavy_keys(
    rows: DataFrame, detail_exprs: Mapping[str, str], min_share: float
) -> DataFrame:
    """Return ``(kind, block, detail, n_rows, total_rows)`` for keys with at least ``min_share`` of the rows.

    A key consists of a block and a detail value; ``detail_exprs`` maps each kind of key to its detail's SQL expression.

    The first scan counts rows per hash bucket. A heavy key must be in a heavy bucket, and each kind has at most
    ``1 / min_share`` of those. The second scan counts only the keys in those buckets. This gives exact counts
    without shuffling most of the keys.
    """
    stack_args = ", ".join(
        f"'{kind}', string({detail})" for kind, detail in detail_exprs.items()
    )
    keys = rows.selectExpr(
        "block", f"stack({len(detail_exprs)}, {stack_args}) AS (kind, detail)"
    )
    total_rows = rows.count()
    is_heavy = f"count >= {math.floor(min_share * total_rows)} AND count / {max(total_rows, 1)} >= {min_share!r}D"
    bucket_expr = f"pmod(xxhash64(kind, block, detail), {math.ceil(_BUCKET_HEADROOM * len(detail_exprs) / min_share)})"
    heavy_buckets = (
        keys.groupBy(expr(f"{bucket_expr} AS bucket"))
        .count()
        .filter(is_heavy)
        .select("bucket")
    )
    return (
        keys.join(
            broadcast(heavy_buckets), expr(f"{bucket_expr} = bucket"), "left_semi"
        )
        .groupBy("kind", "block", "detail")
        .count()
        .filter(is_heavy)
        .selectExpr(
            "kind", "block", "detail", "count AS n_rows", f"{total_rows}L AS total_rows"
        )
    )


def estimate_distinct_keys(rows: DataFrame, group_col: str) -> DataFrame:
    """Estimate the number of distinct identities and localities per ``group_col`` value and overall.

    One scan builds HyperLogLog sketches for each group; the overall estimates come from the union of those sketches.
    """
    block_fields = [
        f"block.{quoted(name)}" for name in rows.schema["block"].dataType.names
    ]

    def build_hash_expr(column: str) -> str:
        # xxhash64 skips nulls, so prefix each field with a null indicator.
        return f"xxhash64({', '.join(f'{field} IS NULL, {field}' for field in [*block_fields, column])})"

    sketches = rows.groupBy(quoted(group_col)).agg(
        expr("count(*) AS n_rows"),
        expr(
            f"hll_sketch_agg(if(chip IS NULL, NULL, {build_hash_expr('chip')}), {_SKETCH_BITS}) AS identities"
        ),
        expr(
            f"hll_sketch_agg({build_hash_expr('postcode')}, {_SKETCH_BITS}) AS localities"
        ),
    )
    overall = sketches.selectExpr(
        "'all' AS scope",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "hll_union_agg(identities) AS identities",
        "hll_union_agg(localities) AS localities",
    )
    return (
        sketches.withColumn("scope", lit(group_col))
        .unionByName(overall, allowMissingColumns=True)
        .selectExpr(
            "scope",
            quoted(group_col),
            "n_rows",
            "hll_sketch_estimate(identities) AS identities",
            "hll_sketch_estimate(localities) AS localities",
        )
    )


def group_linked_chips(
    rows: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_CHIPS
) -> DataFrame:
    """Group linked chips into connected components across all blocks. Placeholder chips are treated as null.

    Returns one row per ``chip`` with its group's smallest chip (``group_chip``) and the group's chip, row and
    block counts. A group that spans several blocks is an animal that exact matching has split.
    """
    cleaned = rows.replace(list(placeholders), None, ["chip", "chip2"])
    labels = connected_components(
        cleaned.selectExpr("chip AS src", "chip2 AS dst")
    ).withColumnRenamed("node", "chip")
    # Count each row once for its group: by its chip, or by its second chip if the first is null.
    chip_block_counts = (
        cleaned.selectExpr(
            "block", "stack(2, chip, 1, chip2, int(chip IS NULL)) AS (chip, weight)"
        )
        .filter("chip IS NOT NULL")
        .groupBy("chip", "block")
        .agg(F.sum("weight").alias("n_rows"))
    )
    chip_block_counts = checkpoint(chip_block_counts)
    chips = chip_block_counts.groupBy("chip").agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_blocks")
    )
    unlinked = chips.join(labels, "chip", "left_anti").selectExpr(
        "chip", "chip AS group_chip", "1L AS n_chips", "n_rows", "n_blocks"
    )
    component_chips = labels.groupBy("component").agg(
        F.min("chip").alias("group_chip"), count("*").alias("n_chips")
    )
    component_counts = (
        skew_join(chip_block_counts, labels, ["chip"], spread_by=["block"])
        .groupBy("component")
        .agg(F.sum("n_rows").alias("n_rows"), count_distinct("block").alias("n_blocks"))
    )
    linked = skew_join(
        labels,
        component_chips.join(component_counts, "component"),
        ["component"],
        spread_by=["chip"],
    )
    return unlinked.unionByName(linked.drop("component"))
