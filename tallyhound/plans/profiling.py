"""Data profiling queries for the combined provider records, run before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhound.functions.fields import parse_month_index
from tallyhound.operators import match_keys, profiling
from tallyhound.operators.match_rows import DEFAULT_SPEC, DedupSpec, to_match_rows
from tallyhound.operators.ranking import take_first_rows
from tallyhound.storage import new_scratch_path
from tallyhound.tables import CORE_COLUMNS, load_table, save_table

# A key that covers at least this fraction of all records is treated as a placeholder, not a real animal.
HEAVY_SHARE = 0.0015


def split_sparse_records(
    records: DataFrame, output: str, spec: DedupSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write every record to ``by_filling/filling=sparse`` or ``filling=complete`` in one pass; return both."""
    labelled = profiling.with_missingness(records, spec).selectExpr(
        "*", "if(is_sparse, 'sparse', 'complete') AS filling"
    )
    return save_table(labelled, output, "by_filling", split_by="filling").drop(
        "filling"
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Return row and column counts and each column's completeness, overall and per provider."""
    columns = records.drop("row_id").columns
    return profiling.compute_column_completeness(
        records, columns, by="provider" if "provider" in columns else None
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of each column in the raw records, overall and per provider."""
    return profile_columns(load_table(spark, data_dir, "raw_records"))


def row_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's missing-field count, with flags for whether it is sparse and has a chip."""
    records = split_sparse_records(
        load_table(spark, data_dir, "raw_records"),
        new_scratch_path(spark, "missingness"),
    )
    return records.select("row_id", "missing_count", "is_sparse", "has_chip")


def missing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that exact deduplication would exempt and remove at each missing-field threshold."""
    return profiling.sweep_missing_thresholds(
        load_table(spark, data_dir, "raw_records")
    )


def birth_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and validate each distinct birth month to detect sentinel values that a null check would miss."""
    month_counts = profiling.value_counts(
        load_table(spark, data_dir, "raw_records"), "birth_month"
    )
    return month_counts.withColumn("is_valid", parse_month_index().isNotNull())


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six records in file order."""
    return take_first_rows(
        load_table(spark, data_dir, "raw_records").select("row_id", *CORE_COLUMNS),
        ["row_id"],
        6,
    )


def flag_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each record's (block, chip) and (block, postcode) keys and flag duplicates."""
    return match_keys.with_key_counts(
        to_match_rows(load_table(spark, data_dir, "raw_records"))
    ).selectExpr(
        "row_id",
        "identity_rows",
        "locality_rows",
        "identity_rows > 1 AS repeats_identity",
        "locality_rows > 1 AS repeats_locality",
    )


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chipped animals with conflicting statuses, and whether any of their records explicitly reports a death."""
    conflicts = match_keys.status_conflicts(
        to_match_rows(load_table(spark, data_dir, "raw_records"), carry=["provider"])
    )
    return conflicts.selectExpr("block.*", "* EXCEPT (block)")


def chip_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of chips across blocks, revealing duplicates that exact matching misses."""
    return match_keys.group_linked_chips(
        to_match_rows(load_table(spark, data_dir, "raw_records"))
    )


def approx_distinct_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct identity and locality key counts in a single scan, overall and per provider."""
    match_rows = to_match_rows(
        load_table(spark, data_dir, "raw_records"), carry=["provider"]
    )
    return match_keys.estimate_distinct_keys(match_rows, "provider")


def heavy_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter match keys, which are likely placeholders that would merge unrelated animals."""
    match_rows = to_match_rows(load_table(spark, data_dir, "raw_records"))
    heavy_keys = match_keys.find_heavy_keys(
        match_rows,
        {"block": "NULL", "identity": "chip", "locality": "postcode"},
        HEAVY_SHARE,
    )
    return heavy_keys.selectExpr(
        "kind", "block.*", "detail", "n_rows AS approx_rows", "total_rows"
    )
