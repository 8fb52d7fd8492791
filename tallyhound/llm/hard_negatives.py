"""Mine hard negatives: rows with a different label that score just below an anchor's positives.

All rows are hash-partitioned into shards of bounded size, and the anchors into blocks. Each task builds a
``MultiIndex`` over one shard, queries it with one block of anchors, and emits only the top k hits per score window.
The first search finds the positives, whose scores define the windows for the second search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhound.llm.multi_index import MultiIndex, Vectors, TopKWindows, fit_codebooks
from tallyhound.operators.merging import keep_first
from tallyhound.session import compute_task_count
from tallyhound.storage import checkpoint
from tallyhound.tables import require_columns, checkpoint_to_parquet

_MIN_SHARD_SIZE = 4096
_ROWS_PER_CELL = 64
_ANCHOR_BATCH_SIZE = 1024
_MAX_SCORE = (1 << 63) - 1
_HIT_COLUMNS = ("anchor_id", "window", "score", "vec_id")


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lists), width), fill_value, values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def _to_vectors(table: pa.Table, labels: pa.Array, dimensions: int) -> Vectors:
    label_codes = pc.index_in(table["label"], labels).fill_null(-1)
    return Vectors(
        table["vec_id"].to_numpy(),
        label_codes.to_numpy(),
        _to_padded_matrix(table["vector"], dimensions),
    )


@dataclass(frozen=True)
class _ShardedIndex:
    rows: DataFrame
    codebooks: list[np.ndarray]
    dimensions: int
    shards: int
    blocks: int

    def best(self, anchors_df: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Return the ``top_k`` hits per anchor and score window as ``(anchor_id, window, score, vec_id, rank)``.

        The ``floors`` and ``ceilings`` arrays in ``anchors_df`` give the lower and upper bounds of each window.
        """
        codebooks = self.codebooks
        dimensions = self.dimensions

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = [np.zeros((len(_HIT_COLUMNS), 0), np.int64)]
            if len(shard) and len(block):
                labels = shard["label"].unique()
                index = MultiIndex(_to_vectors(shard, labels, dimensions), codebooks)
                max_windows = pc.max(pc.list_value_length(block["floors"])).as_py()
                for start in range(0, len(block), _ANCHOR_BATCH_SIZE):
                    batch = block.slice(start, _ANCHOR_BATCH_SIZE)
                    queries = _to_vectors(batch, labels, dimensions)
                    windows = TopKWindows(
                        _to_padded_matrix(batch["floors"], max_windows, 1),
                        _to_padded_matrix(batch["ceilings"], max_windows),
                        top_k,
                    )
                    query_indices, *hits = index.search(queries, windows, same_label)
                    results.append(np.stack([queries.ids[query_indices], *hits]))
            return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(results, axis=1))))

        def group_by_tile(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ):
            tile_exprs = (
                f"int(pmod(xxhash64(vec_id), {num_partitions})) AS {partition_col}",
                f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            )
            return df.selectExpr("*", *tile_exprs).groupBy("shard", "block")

        shards = group_by_tile(self.rows, "shard", self.shards, "block", self.blocks)
        blocks = group_by_tile(anchors_df, "block", self.blocks, "shard", self.shards)
        hits_df = shards.cogroup(blocks).applyInArrow(
            search_shard, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )
        rank_expr = "row_number() OVER (PARTITION BY anchor_id, window ORDER BY score DESC, vec_id) AS rank"
        return hits_df.selectExpr("*", rank_expr).filter(f"rank <= {top_k}")


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    typed_df = embeddings.select(
        *map(expr, ["bigint(vec_id) AS vec_id", "string(label) AS label", "embedding"]),
        is_anchor.alias("is_anchor"),
    )
    # A null or non-finite component makes this sum fail the filter. Below the bound, no inner product can overflow.
    sq_norm_expr = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale}D * x) + 1, 2))"
    )
    valid_df = typed_df.dropna(subset=["vec_id", "label"]).filter(
        f"{sq_norm_expr} < {0.99 * _MAX_SCORE}D"
    )
    quantized_df = valid_df.selectExpr(
        "* EXCEPT (embedding)",
        f"transform(embedding, x -> floor({scale}D * x)) AS vector",
    )
    return keep_first(
        quantized_df,
        ["vec_id"],
        ["label", "vector"],
        {"is_anchor": "bool_or(is_anchor)"},
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: float = 256,
    shard_bytes: int = 64 << 20,
    sample_bytes: int = 8 << 20,
) -> DataFrame:
    """Return training triplets as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``; other columns are used only by ``is_anchor``.
    Components are quantized to ``floor(scale * x)``, and a row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top-ranked other rows with
    the same label. For each positive, the negatives are the top-ranked rows with a different label whose scores fall
    within ``window_percent`` of its score, inclusive. A positive that scores below zero therefore has no negatives.

    Rows are excluded if their id, label or vector is null, if a component is null or non-finite, or if their scaled
    norm exceeds about three billion, where scores would overflow. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest (label, vector). The result is empty if there are no rows or no anchors.

    The codebooks are fitted on a sample of at most ``sample_bytes``, and each task holds about ``shard_bytes`` of
    rows and the same amount of anchors. Both affect only performance: every row is indexed, and recall is always 1.
    """
    require_columns(embeddings, ["vec_id", "embedding", "label"], "the embeddings")
    low, high = window_percent
    if min(positives, negatives) < 1 or not 0 <= low < high <= 100:
        raise ValueError(
            "positives and negatives must be positive, and the window must rise within 0 to 100"
        )
    vectors_df = checkpoint_to_parquet(
        _prepare_embeddings(embeddings, is_anchor, scale), "vectors"
    )
    num_rows, num_anchors, dimensions, max_abs_value = vectors_df.selectExpr(
        "count(*)",
        "count_if(is_anchor)",
        "greatest(max(size(vector)), 2)",
        "greatest(max(array_max(vector)), -min(array_min(vector)), 0)",
    ).first()
    vector_col = col("vector").cast(
        "array<smallint>" if max_abs_value < 1 << 15 else "array<bigint>"
    )

    def select_index_columns(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "label", vector_col).toDF(
            "vec_id", "label", "vector"
        )

    max_shard_rows, sample_rows = (
        max(limit // (8 * dimensions), 1) for limit in (shard_bytes, sample_bytes)
    )
    num_shards = max(
        math.ceil(num_rows / max_shard_rows),
        compute_task_count(vectors_df.sparkSession, num_rows, _MIN_SHARD_SIZE),
    )
    sample = (
        select_index_columns(vectors_df)
        .orderBy(F.hash("vec_id"), "vec_id")
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    num_codewords = max(math.isqrt(num_rows // num_shards // _ROWS_PER_CELL), 4)
    codebooks = (
        fit_codebooks(_to_padded_matrix(sample, dimensions), num_codewords)
        if num_rows
        else []
    )
    index = _ShardedIndex(
        select_index_columns(vectors_df),
        codebooks,
        dimensions,
        num_shards,
        max(math.ceil(num_anchors / max_shard_rows), 1),
    )

    anchors_df = select_index_columns(vectors_df.filter("is_anchor"))
    unbounded_queries_df = anchors_df.selectExpr(
        "*", f"array(-{_MAX_SCORE}L) AS floors", f"array({_MAX_SCORE}L) AS ceilings"
    )
    positives_df = checkpoint(
        index.best(unbounded_queries_df, positives, same_label=True).selectExpr(
            "anchor_id",
            "rank - 1L AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    scores_df = positives_df.groupBy("anchor_id").agg(
        expr("sort_array(collect_list(struct(window, positive_score))) AS found")
    )
    windows_df = scores_df.selectExpr(
        "anchor_id AS vec_id",
        f"transform(found.positive_score, score -> if(score < 0, 1, bigint(ceil(score * {low / 100}BD)))) AS floors",
        f"transform(found.positive_score, score -> bigint(floor(score * {high / 100}BD))) AS ceilings",
    )
    negatives_df = index.best(
        anchors_df.join(windows_df.hint("merge"), "vec_id"), negatives, same_label=False
    )
    return negatives_df.join(
        positives_df.hint("merge"), ["anchor_id", "window"]
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
