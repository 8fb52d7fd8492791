"""Table schemas and helpers for reading and writing tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhound.functions.names import quoted
from tallyhound.session import session_settings
from tallyhound.storage import new_scratch_path, subfolder_path, write_output

# Schema of a pooled provider record, in file column order.
RECORD_FIELDS = {
    "provider": "string",
    "name_original": "string",
    "name3": "string",
    "birth_month": "string",
    "breed": "string",
    "sex": "string",
    "chip": "string",
    "chip2": "string",
    "postcode": "string",
    "status": "string",
    "source_ref": "string",
    "crossbreed": "string",
    "colour": "string",
    "coat": "string",
    "neutered": "string",
    "insured": "string",
    "origin": "string",
    "weight_kg": "double",
    "visit_count": "int",
    "birth_date": "date",
    "registered_on": "date",
    "last_seen_on": "date",
    "termination_date": "date",
    "termination_reason": "string",
    "notes": "string",
}

# Schema of a released record, in file column order.
RELEASE_FIELDS = {
    "provider": "string",
    "area": "string",
    "breed": "string",
    "crossbreed": "string",
    "sex": "string",
    "status": "string",
    "microchip": "string",
    "age_yrs": "double",
    "date_of_birth": "string",
    "termination_date": "string",
}

# Blocking key: records can refer to the same animal only if they match on all of these columns.
BLOCK_COLUMNS = ("name3", "birth_month", "breed", "sex")
# Columns that identify a record's animal and provider.
CORE_COLUMNS = ("provider", *BLOCK_COLUMNS, "chip", "chip2", "postcode", "status")
# Maps each provider code to its column in a wide count table.
COUNT_COLUMNS = {provider: f"n_{provider.lower()}" for provider in "ABCDEFGHIJK"}

# Streaming sources require explicit schemas. Timestamps are UTC, stored without a time zone.
FEED_FIELDS = {
    "feed_id": "bigint",
    **dict.fromkeys(CORE_COLUMNS, "string"),
    "recorded_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
DRAW_FIELDS = {
    "chain": "bigint",
    "draw": "int",
    "parameter": "string",
    "value": "double",
}

# One open writer per output partition avoids buffering and sorting a task's rows. Spark sorts only above this limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def to_ddl_schema(fields: Mapping[str, str]) -> str:
    """Format field names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in fields.items())


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ValueError listing any required columns missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{description} lack the required columns {missing}; their columns are {df.columns}"
        )


def table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table in ``folder``."""
    return subfolder_path(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def save_table(
    rows: DataFrame, folder: str, name: str, split_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the Parquet table ``folder/name``, replacing any existing table, and read it back.

    If ``split_by`` is set, partition by that column. Each partition folder can be read as a standalone table.
    """
    with session_settings(
        rows.sparkSession, _CONCURRENT_WRITERS_CONF if split_by else {}
    ):
        path = write_output(
            rows.sparkSession,
            folder,
            name,
            partial(rows.write.parquet, partitionBy=split_by),
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint to Parquet, for intermediate results that are large or benefit from column pruning.

    Upstream shuffle files are cleaned up right after the write, without waiting for garbage collection.
    """
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return save_table(df, new_scratch_path(df.sparkSession, prefix), "rows")
