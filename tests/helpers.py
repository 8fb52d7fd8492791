"""Helpers for building test tables and comparing results against DuckDB or plain Python references."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhound.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tallyhound.tables import (
    COUNT_COLUMNS,
    DRAW_FIELDS,
    FEED_FIELDS,
    RECORD_FIELDS,
    RELEASE_FIELDS,
    to_ddl_schema,
)

SCHEMAS = {
    "raw_records": to_ddl_schema({"row_id": "bigint", **RECORD_FIELDS}),
    "raw_lines": "line_id bigint, line string",
    "record_feed": to_ddl_schema(FEED_FIELDS),
    "released_records": to_ddl_schema({"record_id": "bigint", **RELEASE_FIELDS}),
    "released_lines": "line_id bigint, line string",
    "site_counts": "site_id bigint, area string, human_pop bigint, "
    + to_ddl_schema(dict.fromkeys(COUNT_COLUMNS.values(), "bigint")),
    "posterior_draws": to_ddl_schema(DRAW_FIELDS),
    "draw_matrix": "chain bigint, draw int, n double, deviance double, sd_olre double, sd_p_intercept double, "
    "sd_p_slope double, alpha array<double>, beta array<double>, n_i array<double>",
    "area_humans": "area string, human_pop bigint",
    "area_estimates": "area string, previous_estimate double",
    "lookup_lines": "line_id bigint, file_name string, line string",
    "provider_effects": "provider string, intercept double, slope double",
}

# Thresholds low enough that a few rows exercise the code paths for very large datasets.
FORCE_SPLIT_CONF = {
    ROWS_PER_TASK_KEY: "4",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Rows = Iterable[Sequence | Mapping]


def make_arrow_table(rows: Rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples, or dicts that may omit columns. ``schema`` is a DDL string or table name."""
    pa_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(pa_schema.names, row, strict=True))
            )
            for row in rows
        ],
        pa_schema,
    )


def make_df(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write Parquet tables to ``folder`` in the layout that the named queries expect."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return pa.table(conn.sql(sql))


def to_sorted_rows(table: pa.Table | DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, in a sort order that tolerates small floating-point differences."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            None if isinstance(value, float | list) else value for value in row
        ]
        return repr(exact_values), [
            f"{value:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, table), key=sort_key)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} were expected"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as ``sql`` run in DuckDB on the same tables."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            field.type.id == expected_field.type.id
        ), f"{field.name} is {field.type}, not {expected_field.type}"
    assert_same_rows(actual, expected)


def read_exported_lines(path: str | Path) -> list[str]:
    """Read the lines of a text export's part files, in file order."""
    return [
        line
        for part in sorted(Path(path).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``, to detect whether a rerun rewrote it."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
