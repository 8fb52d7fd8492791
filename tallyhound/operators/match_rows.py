"""Narrow projection of the records used for deduplication.

Records are wide and their notes can be very long, so only the columns needed for matching are
shuffled. The full surviving records are then read back from the source files using row bitmaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructField

from tallyhound.functions.missing import (
    checksum,
    fingerprint,
    missing_count,
    replace_nan_with_null,
)
from tallyhound.functions.names import format_identifier_list, quoted
from tallyhound.operators.row_bitmaps import (
    get_row_address,
    has_addresses,
    filter_by_address,
)
from tallyhound.tables import BLOCK_COLUMNS, require_columns

_ORIGIN = "_origin"


@dataclass(frozen=True)
class DedupSpec:
    """Column roles for deduplication, and the threshold above which a record is too sparse for exact matching.

    ``row_id`` must be unique and defines the record order. ``dropped`` columns are ignored and excluded
    from the result. A record is sparse if more than ``max_missing`` of its other fields are missing. If
    ``sparse_flag`` is set, that column, computed by an earlier phase, is used instead.
    """

    row_id: str = "row_id"
    block: tuple[str, ...] = BLOCK_COLUMNS
    chip: str = "chip"
    chip2: str = "chip2"
    postcode: str = "postcode"
    status: str = "status"
    dropped: tuple[str, ...] = ("name_original",)
    max_missing: int = 14
    sparse_flag: str | None = None

    @property
    def roles(self) -> list[str]:
        """The required input columns."""
        return [
            self.row_id,
            *self.block,
            self.chip,
            self.chip2,
            self.postcode,
            self.status,
        ]

    def fields(self, records: DataFrame) -> list[StructField]:
        """Return the fields used to measure completeness and detect exact duplicates."""
        excluded = (self.row_id, self.sparse_flag, _ORIGIN, *self.dropped)
        return [field for field in records.schema if field.name not in excluded]

    def is_sparse(self, records: DataFrame) -> Column:
        """Return a boolean column that is true for sparse records."""
        if self.sparse_flag:
            return col(quoted(self.sparse_flag))
        return missing_count(self.fields(records)) > self.max_missing


DEFAULT_SPEC = DedupSpec()


def to_match_rows(
    records: DataFrame,
    spec: DedupSpec = DEFAULT_SPEC,
    carry: Sequence[str] = (),
    fingerprints: bool = False,
    restorable: bool = False,
) -> DataFrame:
    """Records as ``(row_id, is_sparse, block, chip, chip2, postcode, status, *carry)``.

    ``block`` is a struct, so blocks with null parts are equal in joins as they are in groups. With
    ``fingerprints``, a checksum and a digest of the fields follow, to find exact copies by. With ``restorable``,
    records from Parquet files also remember their address and status there, for ``restore_fields``.
    """
    require_columns(records, [*spec.roles, *carry], "the records")
    if restorable and has_addresses(records):
        origin = struct(
            get_row_address(records).alias("address"),
            expr(f"string({quoted(spec.status)}) AS status"),
        )
        records, carry = records.select("*", origin.alias(_ORIGIN)), [*carry, _ORIGIN]
    if any(
        dtype in ("float", "double")
        for name, dtype in records.dtypes
        if name in spec.roles
    ):
        records = replace_nan_with_null(records)
    string_columns = {
        "chip": spec.chip,
        "chip2": spec.chip2,
        "postcode": spec.postcode,
        "status": spec.status,
    }
    hash_functions = (
        {"checksum": checksum, "fingerprint": fingerprint} if fingerprints else {}
    )
    return records.select(
        expr(f"{quoted(spec.row_id)} AS row_id"),
        spec.is_sparse(records).alias("is_sparse"),
        expr(f"struct({format_identifier_list(spec.block)}) AS block"),
        *[
            expr(f"string({quoted(column)}) AS {role}")
            for role, column in string_columns.items()
        ],
        *map(quoted, carry),
        *[
            hash_function(spec.fields(records)).alias(name)
            for name, hash_function in hash_functions.items()
        ],
    )


def in_file_order(df: DataFrame) -> DataFrame:
    """Clear ``is_sparse`` so that match rows rank by ``row_id`` alone and the scan can prune unused columns."""
    return df.withColumn("is_sparse", lit(False))


def restore_fields(
    survivors: DataFrame,
    records: DataFrame,
    spec: DedupSpec = DEFAULT_SPEC,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the full records for the surviving match rows, with their reconciled status and ``carry`` columns.

    If the survivors have a source address, the records are filtered with bitmaps and changed statuses are patched,
    which avoids shuffling the records. Otherwise they are joined on the row ID.
    """
    if _ORIGIN in survivors.columns:
        patch = f"if(status <=> {_ORIGIN}.status, NULL, struct(status)) AS patch"
        selection = survivors.select(
            f"{_ORIGIN}.address", struct(expr(patch), *map(quoted, carry)).alias("mark")
        )
        matched = filter_by_address(records, selection, "_outcome")
    else:
        outcome = struct(struct("status").alias("patch"), *map(quoted, carry))
        outcomes = survivors.select(
            col("row_id").alias("_survivor_id"), outcome.alias("_outcome")
        )
        # Force a sort-merge join: both sides grow with the data, and Spark would estimate their size from compressed files.
        matched = records.join(
            outcomes.hint("merge"), expr(f"{quoted(spec.row_id)} = _survivor_id")
        )
    status = expr(
        f"nvl2(_outcome.patch, _outcome.patch.status, string({quoted(spec.status)}))"
    )
    restored = matched.withColumns(
        {spec.status: status} | {name: col("_outcome")[name] for name in carry}
    )
    return restored.drop("_survivor_id", "_outcome", *spec.dropped)
