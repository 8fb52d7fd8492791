"""Missing-value handling and row hashing. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyhound.functions.names import quoted


def _known(field: StructField) -> str:
    name = quoted(field.name)
    return (
        f"if(isnan({name}), NULL, {name})"
        if isinstance(field.dataType, FloatType | DoubleType)
        else name
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return df.selectExpr(
        *[f"{_known(field)} AS {quoted(field.name)}" for field in df.schema]
    )


def missing_count(fields: Iterable[StructField]) -> Column:
    """Count the missing values in ``fields`` for each row."""
    return expr(" + ".join(f"int({_known(field)} IS NULL)" for field in fields))


def checksum(fields: Iterable[StructField]) -> Column:
    """Hash the string, numeric and date fields to cheaply rule out duplicates before fingerprinting."""
    hash_inputs = [
        _known(field)
        for field in fields
        if isinstance(field.dataType, StringType | NumericType | DateType)
    ]
    return expr(f"xxhash64({', '.join(['0', *hash_inputs])})")


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Compute a SHA-256 digest of ``fields``. Equal rows get equal digests, with missing values treated as equal.

    Grouping by the digest shuffles 32 bytes per row, regardless of text length.
    """

    def canonicalise(field: StructField) -> str:
        if isinstance(field.dataType, FloatType | DoubleType):
            # Add zero to normalise -0.0 to 0.0, since they compare equal.
            return f"{_known(field)} + 0D"
        if isinstance(field.dataType, TimestampType | TimestampNTZType):
            # Cast to string because to_json truncates timestamps to milliseconds.
            return f"string({quoted(field.name)})"
        return quoted(field.name)

    struct_args = ", ".join(
        f"'{index}', {canonicalise(field)}" for index, field in enumerate(fields)
    )
    return expr(f"unhex(sha2(to_json(named_struct({struct_args})), 256))")
