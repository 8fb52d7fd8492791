"""Utilities for removing byte spans from documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, when

from tallyhound.llm.documents import DOCUMENT_KEY, join_list_findings

_SPAN_WINDOW_PREFIX = "PARTITION BY doc_id, edition ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
# The outer transform only binds the bytes to a variable, so the text is cast once instead of once per span.
_REMAINING_TEXT_SQL = """
    transform(array(binary(document.text)), body -> array_join(
        zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(body)),
                 (low, high) -> string(substring(body, low + 1, high - low))), ''))[0]"""


def remove_spans(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove ``(doc_id, edition, start, end)`` spans, which may overlap, and return one row per input row.

    ``document`` is the original row. ``spans`` lists the merged spans as zero-based, half-open offsets
    into its UTF-8 bytes, and ``n_removed`` is their total length. ``kept`` holds the remaining bytes.
    """
    joined_df = join_list_findings(documents, _merge_overlapping_spans(spans_df))
    return joined_df.selectExpr(
        "doc_id",
        "document",
        "coalesce(spans, array()) AS spans",
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0L) AS n_removed",
        f"binary(if(spans IS NULL, coalesce(string(document.text), ''), {_REMAINING_TEXT_SQL})) AS kept",
    )


def assign_run_ids(spans_df: DataFrame) -> DataFrame:
    """Add a ``run`` id shared by overlapping or adjacent spans within a document (gaps and islands)."""
    run_start_sql = f"int(coalesce(start > max(end) OVER ({_SPAN_WINDOW_PREFIX} 1 PRECEDING), true))"
    run_id_sql = f"sum(opens) OVER ({_SPAN_WINDOW_PREFIX} CURRENT ROW)"
    return spans_df.selectExpr("*", f"{run_start_sql} AS opens").selectExpr(
        "* EXCEPT (opens)", f"{run_id_sql} AS run"
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    return (
        assign_run_ids(spans_df.select(*DOCUMENT_KEY, "start", "end"))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy(*DOCUMENT_KEY)
        .agg(expr("sort_array(collect_list(span)) AS spans"))
    )


def rebuild_documents(cleaned_df: DataFrame) -> DataFrame:
    """Convert the output of ``remove_spans`` back to the original schema, with only the remaining text.

    A character split by a span boundary becomes U+FFFD. The ``n_chars`` column is updated if present.
    """
    field_types = {
        field.name: field.dataType for field in cleaned_df.schema["document"].dataType
    }
    text = expr("make_valid_utf8(string(kept))")
    document = col("document")
    for name, value in (("text", text), ("n_chars", length(text))):
        if name in field_types:
            updated_value = when(col("n_removed") > 0, value.cast(field_types[name]))
            document = document.withField(
                name, updated_value.otherwise(col("document")[name])
            )
    return cleaned_df.select(document.alias("document")).select("document.*")
