"""The document table schema, and helpers for joining findings back to documents.

Documents have an integer ``doc_id`` and a ``text``. Other columns are passed through without being inspected,
regardless of their names. A null text is treated as empty but remains null in the output.

Ids need not be unique. The document key is the id plus ``edition``, a hash of the text. Rows with the same id
and text therefore share findings, and findings for one text are not applied to another.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tallyhound.operators.joins import lookup_join
from tallyhound.operators.row_bitmaps import (
    get_row_address,
    has_addresses,
    filter_by_address,
)
from tallyhound.session import get_shuffle_partitions
from tallyhound.tables import require_columns, checkpoint_to_parquet

Batches = Iterator[pa.RecordBatch]

DOCUMENT_KEY = ("doc_id", "edition")
DOCUMENT_KEY_SCHEMA = "doc_id bigint, edition int"
_DOCUMENT_KEY_EXPRS = ("bigint(doc_id) AS doc_id", "hash(text) AS edition")
TEXT_BYTES_SQL = "binary(coalesce(string(text), ''))"


def bodies(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``(doc_id, edition, body)`` and any extra SQL expressions. ``body`` is the text as UTF-8 bytes."""
    require_columns(documents, ["doc_id", "text"], "the documents")
    return documents.selectExpr(
        *_DOCUMENT_KEY_EXPRS, f"{TEXT_BYTES_SQL} AS body", *extra_exprs
    )


def iter_rows(batches: Iterable[pa.RecordBatch], at_once: int = 256) -> Iterator[tuple]:
    """Yield Arrow rows as tuples, converting ``at_once`` rows at a time to limit memory use for long texts."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )


def nest_documents(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, edition, document)``, nesting the original columns in a struct to avoid name collisions."""
    return documents.select(
        *map(expr, _DOCUMENT_KEY_EXPRS), struct("*").alias("document")
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Nest the documents and join them to findings that have one small row per ``DOCUMENT_KEY``.

    The findings are broadcast if their measured size is small enough, which avoids shuffling the texts.
    """
    return lookup_join(
        nest_documents(documents), findings, DOCUMENT_KEY, how, spread_by=DOCUMENT_KEY
    )


def join_list_findings(
    documents: DataFrame,
    findings: DataFrame,
    how: str = "left",
    *,
    entries_per_task: int = 1 << 20,
) -> DataFrame:
    """Left or inner join like ``join_findings``, for findings whose arrays grow with the text length.

    The findings are never broadcast, and null ids never match. A shuffled hash join avoids sorting the texts. Its
    build side cannot spill, so the partition count is chosen to limit each task to about ``entries_per_task``
    findings rows and array elements. If the documents are a Parquet scan, only texts with findings are shuffled.
    """
    findings, nested_df, unmatched_df = (
        checkpoint_to_parquet(findings, "findings"),
        nest_documents(documents),
        None,
    )
    if has_addresses(nested_df):
        nested_df, unmatched_df = _split_by_findings(nested_df, findings)
    size_exprs = [
        f"size({name})" for name, dtype in findings.dtypes if dtype.startswith("array")
    ]
    num_entries = findings.selectExpr(
        f"coalesce(sum({' + '.join(['1L', *size_exprs])}), 0)"
    ).first()[0]
    if (
        num_partitions := math.ceil(num_entries / entries_per_task)
    ) > get_shuffle_partitions(documents.sparkSession):
        nested_df, findings = nested_df.repartition(
            num_partitions, *DOCUMENT_KEY
        ), findings.repartition(num_partitions, *DOCUMENT_KEY)
    joined_df = nested_df.join(findings.hint("shuffle_hash"), list(DOCUMENT_KEY), how)
    return (
        joined_df
        if how == "inner" or unmatched_df is None
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _split_by_findings(
    df: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by whether their id has findings, shuffling only ids and row addresses."""
    finding_ids = findings.selectExpr("doc_id", "true AS is_found").distinct()
    addresses_df = df.select("doc_id", get_row_address(df).alias("address")).join(
        finding_ids.hint("merge"), "doc_id", "left"
    )
    flagged_df = filter_by_address(
        df,
        addresses_df.selectExpr(
            "address", "struct(is_found IS TRUE AS is_found) AS mark"
        ),
        "mark",
    )
    return flagged_df.filter("mark.is_found").drop("mark"), flagged_df.filter(
        "NOT mark.is_found"
    ).drop("mark")
