"""Ingest provider text files into typed tables and export records to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from tallyhound.operators.joins import lookup_join
from tallyhound.operators.match_rows import DEFAULT_SPEC
from tallyhound.sources.delimited import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    RECORD_CSV,
    RELEASE_TSV,
    TextFormat,
    accepted,
    parse_lines,
    parse_lookups,
    rejected,
    screen_lines,
    text_fields,
    with_outcome,
)
from tallyhound.sources.exports import read_csv, write_csv
from tallyhound.sources.standard_csv import pool_csv
from tallyhound.storage import new_scratch_path
from tallyhound.tables import RECORD_FIELDS, RELEASE_FIELDS, load_table, save_table


def write_parsed_lines(parsed: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write each parsed line to the typed table ``parsed/outcome=accepted`` or to ``quarantine``; return both.

    The input is scanned once. Rejected lines go to their own partition, from which the quarantine table is built.
    """
    stored_df = save_table(with_outcome(parsed), output, "parsed", split_by="outcome")
    quarantine_df = save_table(
        rejected(stored_df.filter("outcome = 'rejected'")), output, "quarantine"
    )
    return (
        accepted(stored_df.filter("outcome = 'accepted'")).drop("outcome"),
        quarantine_df,
    )


def ingest_lines(
    lines_df: DataFrame, text_format: TextFormat, output: str
) -> DataFrame:
    """Parse and store lines, and return the stored rows with ``ok`` true if accepted and false if quarantined."""
    records_df, quarantine_df = write_parsed_lines(
        parse_lines(lines_df, text_format), output
    )
    rejected_df = quarantine_df.selectExpr("line_id", "false AS ok")
    return records_df.selectExpr("*", "true AS ok").unionByName(
        rejected_df, allowMissingColumns=True
    )


def pool_deliveries(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Combine raw CSV deliveries with ``pool_csv`` and return every record with its ``outcome``.

    The outcome is 'ok', 'padded' (too few fields) or 'rejected'. Rejected records retain only their ``row_id``.
    """
    records_df, padded_df, quarantine_df = pool_csv(spark, input_path, output, "row_id")
    padded_ids_df = padded_df.selectExpr("row_id", "'padded' AS _outcome").distinct()
    labeled_df = lookup_join(
        records_df, padded_ids_df, ["row_id"], "left", spread_by=["row_id"]
    )
    labeled_df = labeled_df.withColumn(
        "outcome", expr("coalesce(_outcome, 'ok')")
    ).drop("_outcome")
    return labeled_df.unionByName(
        quarantine_df.selectExpr("row_id", "'rejected' AS outcome"),
        allowMissingColumns=True,
    )


def infer_types(lines_df: DataFrame, text_format: TextFormat) -> DataFrame:
    """Infer the narrowest type that fits all values in each column, and return it with the supporting counts.

    A positive ``n_leading_zero`` indicates an identifier column, which would lose its leading zeros in a numeric cast.
    """
    column_names = list(text_format.fields)
    fields_df = text_fields(
        screen_lines(lines_df, text_format).filter("reason IS NULL"), text_format
    )
    placeholders_df = lines_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(column_names)).alias("column_name")
    )
    counts_df = (
        fields_df.unpivot([], column_names, "column_name", "text")
        .filter("text IS NOT NULL")
        .unionByName(placeholders_df, allowMissingColumns=True)
        .selectExpr("*", f"text RLIKE r'{NUMBER_PATTERN}' AS is_number")
        .selectExpr("*", f"is_number AND text RLIKE r'{INTEGER_PATTERN}' AS is_integer")
        .groupBy("column_name")
        .agg(
            expr("count(text) AS n_present"),
            expr("count_if(is_integer) AS n_integer"),
            expr("count_if(is_number AND NOT is_integer) AS n_decimal"),
            expr("count_if(is_integer AND text RLIKE '^-?0[0-9]') AS n_leading_zero"),
        )
    )
    inferred_type_expr = """CASE
        WHEN n_present = 0 THEN 'empty'
        WHEN n_present = n_integer THEN 'integer'
        WHEN n_present = n_integer + n_decimal THEN 'double'
        ELSE 'string'
    END AS inferred_type"""
    return counts_df.selectExpr(
        "column_name", inferred_type_expr, "* EXCEPT (column_name)"
    )


def export_records(records: DataFrame, output: str) -> DataFrame:
    """Export records to ``records_csv`` and read them back."""
    return read_csv(
        records.sparkSession, write_csv(records, output, "records_csv"), records.schema
    )


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pooled CSV into typed records, preserving identifiers and quarantining malformed lines."""
    ingested_df = ingest_lines(
        load_table(spark, data_dir, "raw_lines"),
        RECORD_CSV,
        new_scratch_path(spark, "raw_csv"),
    )
    return ingested_df.selectExpr("line_id", "ok", "bad_values", *RECORD_FIELDS)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from a full scan of the pooled CSV."""
    return infer_types(load_table(spark, data_dir, "raw_lines"), RECORD_CSV)


def read_release_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the release TSV into typed records, quarantining malformed lines."""
    lines_df = load_table(spark, data_dir, "released_lines")
    ingested_df = ingest_lines(
        lines_df, RELEASE_TSV, new_scratch_path(spark, "release_tsv")
    )
    return ingested_df.selectExpr(
        "line_id", "ok", "bad_values > 0 AS bad_age", *RELEASE_FIELDS
    )


def read_area_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two-column area lookups, tagging rows with their file's value header and quarantining bad lines."""
    parsed_df = parse_lookups(load_table(spark, data_dir, "lookup_lines"))
    write_parsed_lines(parsed_df, new_scratch_path(spark, "area_lookups"))
    return parsed_df.selectExpr(
        "line_id", "file_name", "value_name", "area", "value", "reason IS NULL AS ok"
    )


def export_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pooled records through CSV to show that the export is lossless."""
    records_df = load_table(spark, data_dir, "raw_records").drop(*DEFAULT_SPEC.dropped)
    return export_records(records_df, new_scratch_path(spark, "export"))
