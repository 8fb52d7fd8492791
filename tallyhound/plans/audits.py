"""Validation, lineage and audit reports for deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhound.operators import dedup, legacy_dedup, lineage
from tallyhound.operators.match_keys import count_duplicate_keys
from tallyhound.operators.match_rows import DEFAULT_SPEC, DedupSpec, to_match_rows
from tallyhound.operators.near_matches import near_matches
from tallyhound.plans.deduplication import get_surviving_rows
from tallyhound.storage import checkpoint, new_scratch_path
from tallyhound.tables import load_table, save_table


class DuplicatesRemainError(RuntimeError):
    """Raised when deduplicated records still contain duplicates."""


def verify_deduplicated(rows: DataFrame) -> None:
    """Raise ``DuplicatesRemainError`` if deduplicating these match rows would remove any of them."""
    removed_count = rows.count() - dedup.deduplicate(rows).count()
    if removed_count:
        raise DuplicatesRemainError(
            f"deduplicating again removes {removed_count} more rows"
        )


def count_residual_duplicates(
    records: DataFrame, spec: DedupSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count duplicates per match key before and after deduplication, verifying that a second pass removes no rows."""
    raw_df = to_match_rows(records, spec)
    survivors_df = checkpoint(dedup.deduplicate(raw_df))
    verify_deduplicated(survivors_df)
    raw_counts_df = count_duplicate_keys(raw_df).selectExpr("'raw' AS stage", "*")
    return raw_counts_df.unionByName(
        count_duplicate_keys(survivors_df).selectExpr("'deduplicated' AS stage", "*")
    )


def write_near_matches(records: DataFrame, output: str) -> DataFrame:
    """Deduplicate pooled records and write survivors that may still be duplicates to ``near_matches``."""
    survivors_df = get_surviving_rows(records).selectExpr(
        "row_id", "chip", "postcode", "block.*"
    )
    return save_table(near_matches(survivors_df), output, "near_matches")


def write_lineage(
    records: DataFrame, output: str, spec: DedupSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write each record's deduplication lineage to ``lineage`` and return the table."""
    return save_table(
        lineage.trace_record_lineage(to_match_rows(records, spec, fingerprints=True)),
        output,
        "lineage",
    )


def compare_modes(records: DataFrame) -> DataFrame:
    """Count rows per provider kept by only the documented rules, only the as-coded rules, both or neither."""
    documented_df = get_surviving_rows(records).selectExpr(
        "row_id", "true AS documented", "status AS documented_status"
    )
    as_coded_df = get_surviving_rows(records, mode="as_coded").selectExpr(
        "row_id", "true AS coded", "status AS coded_status"
    )
    return (
        records.select("row_id", "provider")
        .join(documented_df, "row_id", "left")
        .join(as_coded_df, "row_id", "left")
        .fillna(False)
        .groupBy("provider")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(documented AND coded) AS kept_both"),
            expr("count_if(documented AND NOT coded) AS kept_documented_only"),
            expr("count_if(coded AND NOT documented) AS kept_coded_only"),
            expr("count_if(NOT documented AND NOT coded) AS kept_neither"),
            expr(
                "count_if(documented AND coded AND NOT documented_status <=> coded_status) AS status_differs"
            ),
        )
    )


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record with the phase that removed it and the surviving record for its animal."""
    return write_lineage(
        load_table(spark, data_dir, "raw_records"), new_scratch_path(spark, "lineage")
    )


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the animals shared by each pair of providers, and those exclusive to that pair."""
    return lineage.provider_overlap(
        to_match_rows(load_table(spark, data_dir, "raw_records"), carry=["provider"])
    )


def dedup_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the documented and as-coded rules for each provider."""
    return compare_modes(load_table(spark, data_dir, "raw_records"))


def residual_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates per match key before and after deduplication."""
    return count_residual_duplicates(load_table(spark, data_dir, "raw_records"))


def second_chip_trim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify unrelated records lost when the legacy phase 3 truncated trailing rows."""
    return legacy_dedup.audit_trailing_cut(
        to_match_rows(load_table(spark, data_dir, "raw_records"))
    )


def near_match_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find survivors that differ only in spelling or one match field and probably inflate the counts."""
    return write_near_matches(
        load_table(spark, data_dir, "raw_records"),
        new_scratch_path(spark, "near_matches"),
    )
