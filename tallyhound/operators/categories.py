"""Dictionary encoding of categorical columns, with integer codes assigned to levels in code point order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tallyhound.functions.names import quoted
from tallyhound.operators.joins import fits_broadcast, lookup_join
from tallyhound.operators.ranking import with_row_number, with_rank
from tallyhound.storage import checkpoint


def assign_level_codes(levels: DataFrame, column: str, code_col: str) -> DataFrame:
    """Add a 1-based ``code_col`` to a table with one row per value of ``column``. Null values are dropped."""
    ranked = with_row_number(
        levels.filter(f"{quoted(column)} IS NOT NULL"), [column], code_col
    )
    return ranked.withColumn(code_col, expr(f"int({quoted(code_col)})"))


def build_category_dictionary(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the ``(column_name, level, code, n_rows)`` dictionary for several string columns in a single scan."""
    level_counts = (
        records.unpivot(
            [], [quoted(column) for column in columns], "column_name", "level"
        )
        .filter("level IS NOT NULL")
        .groupBy("column_name", "level")
        .count()
    )
    ranked = with_rank(checkpoint(level_counts), ["column_name"], ["level"])
    return ranked.selectExpr(
        "column_name", "level", "int(rank) AS code", "count AS n_rows"
    )


def encode_categories(
    records: DataFrame, dictionary: DataFrame, columns: Sequence[str], row_id_col: str
) -> DataFrame:
    """Replace each column with ``<column>_code`` using a stored dictionary. Unknown values map to null."""
    return _apply_dictionary(
        records,
        dictionary,
        {column: (column, f"{column}_code") for column in columns},
        row_id_col,
    )


def decode_categories(
    encoded: DataFrame, dictionary: DataFrame, columns: Sequence[str], row_id_col: str
) -> DataFrame:
    """Decode each ``<column>_code`` back to its string value."""
    return _apply_dictionary(
        encoded,
        dictionary,
        {column: (f"{column}_code", column) for column in columns},
        row_id_col,
    )


def _apply_dictionary(
    rows: DataFrame,
    dictionary: DataFrame,
    column_mappings: dict[str, tuple[str, str]],
    row_id_col: str,
) -> DataFrame:
    """Replace each source column with its target column from the dictionary.

    A small dictionary is broadcast to avoid a shuffle. Otherwise the join strategy is chosen per column.
    """
    can_broadcast = fits_broadcast(dictionary)
    mapped = rows
    for column, (source, target) in column_mappings.items():
        lookup = dictionary.filter(col("column_name") == column).selectExpr(
            f"level AS {quoted(column)}", f"code AS {quoted(f'{column}_code')}"
        )
        lookup = lookup.select(quoted(source), quoted(target))
        if can_broadcast:
            mapped = mapped.join(broadcast(lookup), source, "left")
        else:
            mapped = lookup_join(
                mapped,
                lookup,
                [source],
                "left",
                spread_by=[row_id_col],
                key_source=rows,
            )
        mapped = mapped.drop(source)
    return mapped
