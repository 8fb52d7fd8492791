"""Mix sources to target weights using systematic sampling (Madow 1949).

Each document's expected copy count is ``target / source_size``. A prefix sum of these counts within each source,
shifted by one random offset, assigns each document an interval. The document is sampled once per integer in its
interval, so its copy count is the expected count rounded up or down. Documents are sorted by size, which keeps
a source's sampled word count within the size of its largest document of the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    isnull,
    least,
    lit,
    try_divide,
    try_element_at,
    when,
)

from tallyhound.llm.documents import DOCUMENT_KEY, bodies, nest_documents
from tallyhound.operators.joins import lookup_join
from tallyhound.operators.ranking import with_row_number, with_exclusive_prefix_sum
from tallyhound.storage import checkpoint
from tallyhound.tables import require_columns

# A mapping of source name to weight, or a sequence of weights assigned round-robin to the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD_COUNT_SQL = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"
# Fixed-point scale for copy counts, so that sums do not depend on summation order.
_WEIGHT_SCALE = 10**12


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, edition, source, size, source_size, target, copies)`` for every row. Sizes are word counts.

    A total of ``budget`` times the corpus size is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. If ``weights`` is a sequence,
    sources are sorted by code point. Null counts as a separate source and sorts last. If it is a mapping,
    unlisted sources have zero weight.

    Null and empty texts have size 0 and are sampled normally, unless their entire source has no words.
    Duplicate rows and rows with a null id are sampled individually. Results are deterministic for a given seed.
    Long texts are counted and sampled in full, other columns are ignored, and empty input returns no rows.
    """
    require_columns(documents, ["source"], "the documents")
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < float("inf") for value in (*weight_values, budget, max_epochs)
    ):
        raise ValueError(
            "there must be weights, and they, the budget and max_epochs must be finite and not negative"
        )
    doc_sizes = checkpoint(
        bodies(
            documents, "string(source) AS source", f"{_WORD_COUNT_SQL} AS size"
        ).drop("body")
    )
    sources = _assign_source_weights(
        checkpoint(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
        weights,
    )
    targets = _allocate_budget(checkpoint(sources), budget, max_epochs)

    rate_sql = f"least(coalesce(try_divide(target, source_size), 0), {max_epochs}D)"
    expected_counts = lookup_join(
        doc_sizes, targets, ["source"], spread_by=DOCUMENT_KEY
    ).selectExpr(
        "*",
        f"cast({rate_sql} * {_WEIGHT_SCALE} AS decimal(18, 0)) AS expected",
        f"xxhash64({seed}, doc_id, edition) AS lot",
    )
    prefix_sums = with_exclusive_prefix_sum(
        expected_counts, "source", ["size", "lot", *DOCUMENT_KEY], "expected", "before"
    )
    start_sql = f"before + pmod(xxhash64({seed}, source), {_WEIGHT_SCALE})"
    copies_sql = f"({start_sql} + expected) div {_WEIGHT_SCALE} - ({start_sql}) div {_WEIGHT_SCALE}"
    return prefix_sums.selectExpr(
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        f"{copies_sql} AS copies",
    )


def mix_sources(documents: DataFrame, weights: Weights, **settings: float) -> DataFrame:
    """Return the input rows unchanged, each replicated by its copy count from ``plan_mix``.

    Rows with the same id, text and source are interchangeable: one representative is used for all their copies.
    """
    keys = [*DOCUMENT_KEY, "source"]
    plan = plan_mix(documents, weights, **settings)
    copy_counts = checkpoint(
        plan.groupBy(*keys).agg(
            F.sum("copies").alias("copies"), expr("count(*) > 1 AS repeated")
        )
    )
    nested_docs = nest_documents(documents).withColumn(
        "source", expr("string(document.source)")
    )
    # Unique rows sampled exactly once need no lookup entry, which keeps the table broadcastable for larger inputs.
    joined = lookup_join(
        nested_docs,
        copy_counts.filter("repeated OR copies != 1"),
        keys,
        "left",
        spread_by=DOCUMENT_KEY,
    )
    sampled = joined.filter("repeated IS NOT TRUE").selectExpr(
        "document", "coalesce(copies, 1) AS copies"
    )
    if not copy_counts.filter("repeated").isEmpty():
        representative_expr = expr("min_by(document, to_json(document)) AS document")
        representatives = (
            joined.filter("repeated").groupBy(*keys, "copies").agg(representative_expr)
        )
        sampled = sampled.unionByName(representatives.select("document", "copies"))
    return (
        sampled.filter("copies > 0")
        .selectExpr("document", "explode(sequence(1, copies))")
        .select("document.*")
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            lit(item)
            for name, value in weights.items()
            if name is not None
            for item in (name, float(value))
        ]
        mapped_weight = (
            try_element_at(create_map(*map_args), "source") if map_args else lit(None)
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            coalesce(mapped_weight, lit(0.0))
        )
        return sources.withColumn("weight", weight)
    numbered = with_row_number(
        sources.withColumn("is_null", isnull("source")), ["is_null", "source"]
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        *sources.columns, lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Return ``(source, source_size, target)`` by water-filling until no additional source reaches its cap."""
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                least(col("weight") * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight
