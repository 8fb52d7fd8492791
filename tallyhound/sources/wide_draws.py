"""Ingestion of a sampler's wide-format CSV output, with one row per draw and one column per parameter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhound.operators.ranking import with_row_number
from tallyhound.sources.csv_records import open_csv
from tallyhound.sources.standard_csv import validate_headers, validate_and_write

_NULL_TOKENS = "('', 'NA')"
# An unnamed column holds row labels.
_PARAMETERS_EXPR = "transform(headings, name -> if(name IN ('', 'chain', 'draw'), NULL, name)) AS parameters"
_IS_NON_NUMERIC = f"name IS NOT NULL AND field NOT IN {_NULL_TOKENS} AND try_cast(field AS double) IS NULL"
_REJECTION_REASON = f"""coalesce(reason, CASE
    WHEN size(fields) != size(parameters) THEN concat('has ', size(fields), ' fields, not ', size(parameters))
    WHEN chain IS NULL OR draw IS NULL THEN 'chain or draw is not a whole number'
    WHEN array_contains(zip_with(parameters, fields, (name, field) -> {_IS_NON_NUMERIC}), true)
        THEN 'a value is not a number'
END) AS reason"""


def ingest_wide_draws(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Write the files' finite values to ``draws`` as ``(chain, draw, parameter, value)``, and return them.

    Each file is parsed with its own header. Records remain arrays until they are unpivoted, so any number of
    parameters is supported. A missing ``chain`` column defaults to the file's rank in path order, and a missing
    ``draw`` column to the record number. Malformed records, such as a truncated last row, go to ``quarantine``.
    """

    def validate(records: DataFrame) -> DataFrame:
        keyed = records.selectExpr(
            "*",
            "if(chain_at < 0, position, try_cast(get(fields, chain_at) AS bigint)) AS chain",
            "if(draw_at < 0, try_cast(number AS int), try_cast(get(fields, draw_at) AS int)) AS draw",
        )
        return keyed.selectExpr("* EXCEPT (reason)", _REJECTION_REASON)

    def unpivot(records: DataFrame) -> DataFrame:
        exploded = records.selectExpr(
            "chain",
            "draw",
            "inline(arrays_zip(parameters, fields)) AS (parameter, field)",
        )
        non_null = exploded.filter(
            f"parameter IS NOT NULL AND field NOT IN {_NULL_TOKENS}"
        )
        values = non_null.selectExpr(
            "* EXCEPT (field)", "try_cast(field AS double) AS value"
        )
        return values.filter("abs(value) < double('infinity')")

    with open_csv(spark, path) as files:
        position_exprs = [
            f"int(array_position(headings, '{name}')) - 1 AS {name}_at"
            for name in ("chain", "draw")
        ]
        ranked_headers = with_row_number(validate_headers(files.headers), ["file"])
        layouts = ranked_headers.selectExpr(
            "file_key", "file", "position", _PARAMETERS_EXPR, *position_exprs
        )
        return validate_and_write(files, layouts, validate, unpivot, output, "draws")[0]
