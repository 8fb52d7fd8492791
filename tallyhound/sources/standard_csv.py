"""Header-driven ingestion of CSV files into one table, tolerating differing columns and malformed records."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
)

from tallyhound.functions.names import quoted
from tallyhound.operators.joins import lookup_join_materialized
from tallyhound.operators.ranking import with_exclusive_prefix_sum
from tallyhound.session import session_settings
from tallyhound.sources.csv_records import CsvFiles, open_csv
from tallyhound.sources.delimited import RECORD_CSV, RELEASE_TSV, check_headings
from tallyhound.storage import checkpoint
from tallyhound.tables import RELEASE_FIELDS, save_table

logger = logging.getLogger(__name__)

_NUMBER_PATTERN = r"(?i)\A[-+]?+(?!0[0-9])(([0-9]++(\.[0-9]*+)?|\.[0-9]++)(e[-+]?[0-9]++)?|inf|infinity)\z"
_INTEGER_PATTERN = r"\A[-+]?[0-9]++\z"
# Ordered from narrowest to widest. A column gets the widest type that any of its values requires.
_TYPE_WIDENING_ORDER = ("bigint", "decimal(38,0)", "double", "string")
_TOO_MANY_FIELDS_REASON = (
    "if(size(fields) > width, concat('more than ', width, ' fields'), NULL)"
)
_SAMPLE_ROWS = 1000
# Extracting many fields generates one large method, and the JVM does not JIT-compile methods over 8,000 bytes.
_CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

Transform = Callable[[DataFrame], DataFrame]


class PooledCsvResult(NamedTuple):
    """The valid ``records``, the ids of those ``padded`` with nulls, and the rejected records in ``quarantine``."""

    records: DataFrame
    padded: DataFrame
    quarantine: DataFrame


def pool_csv(
    spark: SparkSession,
    path: str,
    output: str,
    row_id: str,
    required: Sequence[str] = (),
) -> PooledCsvResult:
    """Write the records of all files to ``records`` as strings, converting common null tokens to null.

    Each file is parsed with its own header, which must contain the ``required`` columns. The table has the union of
    all files' columns. Quoted fields may span lines, line endings may mix LF, CRLF and CR, a quote within a field is
    literal, and nothing is trimmed. Short records are padded with nulls and listed in ``padded``. Records with too many
    fields, an unclosed quote or a non-integer ``row_id`` go to ``quarantine`` with their file, raw text and rejection
    reason. If no file has ``row_id``, records are numbered sequentially across files in path order.
    """
    with open_csv(spark, path) as files:
        headers = validate_headers(files.headers, required)
        columns_by_name = headers.selectExpr(
            "file", "posexplode(headings) AS (place, name)"
        ).groupBy("name")
        names = [
            row.name
            for row in columns_by_name.agg(expr("min(struct(file, place)) AS first"))
            .orderBy("first")
            .collect()
        ]
        check_headings(names, reserved=[] if row_id in names else [row_id])
        if row_id in names:
            _check_required_columns(headers, [row_id])
            row_id_expr = (
                f"try_cast(get(fields, places[{names.index(row_id)}]) AS bigint)"
            )
        else:
            headers = with_exclusive_prefix_sum(
                headers.selectExpr("*", "0 AS pool"),
                "pool",
                ["file"],
                "n_records",
                "before",
            )
            row_id_expr = "before + number"

        def validate(records: DataFrame) -> DataFrame:
            reason_expr = f"coalesce(reason, {_TOO_MANY_FIELDS_REASON}, nvl2({row_id_expr}, NULL, 'the id is not a whole number')) AS reason"
            return records.selectExpr(
                "* EXCEPT (reason)", f"{row_id_expr} AS row_id", reason_expr
            )

        def transform(records: DataFrame) -> DataFrame:
            values = _build_value_columns(names, RECORD_CSV.null_tokens)
            return records.select(
                col("row_id").alias(row_id),
                *(values[name] for name in names if name != row_id),
            )

        layouts = _resolve_column_positions(headers, names)
        is_short = "size(fields) < width"
        records, quarantine, padded = validate_and_write(
            files, layouts, validate, transform, output, "records", is_short
        )
        return PooledCsvResult(
            records,
            save_table(padded.drop("text", "reason"), output, "padded"),
            quarantine,
        )


def ingest_quoted_release(
    spark: SparkSession,
    path: str,
    output: str,
    fields: Sequence[str] = tuple(RELEASE_FIELDS),
) -> DataFrame:
    """Cast the selected ``fields`` of a TSV release and write them to ``records``. Headers and values may be quoted.

    Columns may be in any case and order, and ``postcode_area`` is an alias for ``area``. Empty strings and NA become
    null, quoted or not, as do ages that are not finite numbers. Repeated header rows are skipped. Records are
    otherwise handled as in ``pool_csv``.
    """
    area_alias_expr = "if(name = 'postcode_area' AND NOT array_contains(header, 'area'), 'area', name)"
    is_header = "lower(get(fields, 0)) = header[0] AND transform(fields, field -> lower(field)) = header"

    def validate(records: DataFrame) -> DataFrame:
        data_rows = records.filter(f"({is_header}) IS NOT TRUE")
        return data_rows.withColumn(
            "reason", expr(f"coalesce(reason, {_TOO_MANY_FIELDS_REASON})")
        )

    def transform(records: DataFrame) -> DataFrame:
        raw_values = records.select(
            *_build_value_columns(fields, RELEASE_TSV.null_tokens).values()
        )
        numeric_columns = {
            name: col(name).try_cast("double")
            for name in fields
            if RELEASE_FIELDS[name] == "double"
        }
        return raw_values.withColumns(
            {
                name: when(F.abs(value) < float("inf"), value)
                for name, value in numeric_columns.items()
            }
        )

    with open_csv(spark, path, RELEASE_TSV.separator) as files:
        lowercased = files.headers.selectExpr(
            "* EXCEPT (headings)", "transform(headings, name -> lower(name)) AS header"
        )
        headers = validate_headers(
            lowercased.selectExpr(
                "*", f"transform(header, name -> {area_alias_expr}) AS headings"
            ),
            fields,
        )
        return validate_and_write(
            files,
            _resolve_column_positions(headers, fields),
            validate,
            transform,
            output,
            "records",
        )[0]


def validate_headers(headers: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Checkpoint the headers. Raise ValueError if there are none, or if any is malformed or lacks a required column."""
    headers = checkpoint(headers)
    is_invalid = "NOT coalesce(size(array_distinct(headings)) = size(headings), false)"
    n_files, invalid_file = headers.selectExpr(
        "count(*)", f"min(if({is_invalid}, file, NULL))"
    ).first()
    if not n_files:
        raise ValueError("no file has a header")
    if invalid_file:
        raise ValueError(
            f"the header of {invalid_file} repeats a heading or has an unclosed quote"
        )
    _check_required_columns(headers, required)
    return headers


def _check_required_columns(headers: DataFrame, required: Sequence[str]) -> None:
    missing_columns = array_except(
        lit(list(required)).cast("array<string>"), "headings"
    ).alias("absent")
    if required and (
        invalid_header := headers.select("file", missing_columns)
        .filter("size(absent) > 0")
        .first()
    ):
        raise ValueError(
            f"the records of {invalid_header.file} lack the required columns {invalid_header.absent}"
        )


def _resolve_column_positions(headers: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``headings`` with the column count and the index of each name in the header (-1 if missing)."""
    positions = F.transform(
        lit(list(names)), lambda name: array_position("headings", name).cast("int") - 1
    )
    return headers.withColumns({"width": size("headings"), "places": positions}).drop(
        "headings"
    )


def _build_value_columns(
    names: Sequence[str], null_tokens: Sequence[str]
) -> dict[str, Column]:
    raw_columns = {
        name: expr(f"get(fields, places[{index}])") for index, name in enumerate(names)
    }
    return {
        name: when(~column.isin(*null_tokens), column).alias(name)
        for name, column in raw_columns.items()
    }


def validate_and_write(
    files: CsvFiles,
    layouts: DataFrame,
    validate: Transform,
    transform: Transform,
    output: str,
    name: str,
    flag_condition: str = "false",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write valid records to a table and the rest to ``quarantine``. Return both, plus the flagged valid records.

    Records are joined to their file's row in ``layouts``. ``validate`` fills in the rejection ``reason``, ``transform``
    builds the output rows, and ``flag_condition`` selects the valid records to flag. The files are re-read for raw
    text only if a record is rejected or flagged.
    """
    layouts, metrics = checkpoint(layouts), Observation()
    is_irregular = expr(f"reason IS NOT NULL OR {flag_condition}")

    def read_and_validate(with_text: bool) -> DataFrame:
        return validate(
            lookup_join_materialized(
                files.records(with_text), layouts, ["file_key"], spread_by=["number"]
            )
        )

    observed = read_and_validate(False).observe(
        metrics, count("reason").alias("rejected"), count_if(is_irregular).alias("all")
    )
    with session_settings(observed.sparkSession, _CODEGEN_METHOD_LIMIT_CONF):
        table = save_table(transform(observed.filter("reason IS NULL")), output, name)
    audit_columns = [
        column
        for column in ("row_id", "file", "number", "text", "reason")
        if column in observed.columns
    ]
    irregular = table.sparkSession.createDataFrame(
        [], observed.select(audit_columns).schema
    ).limit(0)
    if metrics.get["all"]:
        irregular = checkpoint(
            read_and_validate(True).filter(is_irregular).select(audit_columns)
        )
    if metrics.get["rejected"]:
        logger.warning(
            "%d records were set aside; see quarantine", metrics.get["rejected"]
        )
    quarantine = save_table(
        irregular.filter("reason IS NOT NULL"), output, "quarantine"
    )
    return table, quarantine, irregular.filter("reason IS NULL")


def infer_column_types(
    rows: DataFrame, keep_as_text: Collection[str] = ()
) -> dict[str, str]:
    """Return each column's type, inferring the types of string columns from all their values in one scan.

    A string column is numeric if it has non-null values and all are numbers without leading zeros (as in the id 007).
    One non-numeric value makes a column a string, so columns with one in the first rows are left out of the full scan.
    """
    candidate_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in keep_as_text
    ]
    sample_types = _infer_narrowest_types(rows.limit(_SAMPLE_ROWS), candidate_columns)
    return dict(rows.dtypes) | _infer_narrowest_types(
        rows, [name for name in candidate_columns if sample_types.get(name) != "string"]
    )


def _infer_narrowest_types(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the narrowest type that fits all values of each given string column, omitting all-null columns."""
    type_index_exprs = [f"""max(CASE
            WHEN {name} IS NULL THEN NULL
            WHEN NOT {name} RLIKE r'{_NUMBER_PATTERN}' THEN 3
            WHEN NOT {name} RLIKE r'{_INTEGER_PATTERN}' OR length({name}) > 38 THEN 2
            ELSE int(try_cast({name} AS bigint) IS NULL)
        END)""" for name in map(quoted, columns)]
    type_indices = rows.selectExpr(*type_index_exprs).first() if columns else ()
    return {
        name: _TYPE_WIDENING_ORDER[index]
        for name, index in zip(columns, type_indices)
        if index is not None
    }
