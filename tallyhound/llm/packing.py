"""Pack documents into training sequences using best-fit vector bin packing (Panigrahy et al. 2011).

A sequence has three capacities: tokens, documents and attention cost. With attention masked at document boundaries,
a piece of n tokens has demand ``(n, 1, n * n)``. Pieces are placed in descending length order, each in the
best-fitting sequence with enough capacity in all three dimensions. A new sequence is opened only if none fits.

Pieces are ranked by length and distributed round-robin into buckets of bounded size. Each bucket therefore has
the same length distribution as the corpus, so packing buckets independently loses very little efficiency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from tallyhound.llm.tokens import tokenize_into_pieces
from tallyhound.operators.ranking import with_exclusive_prefix_sum
from tallyhound.tables import require_columns, checkpoint_to_parquet

PlacementRule = Literal["residual_norm", "dot_product"]


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacities and the rule for choosing among candidate sequences.

    ``documents`` and ``attention`` default to the maximum possible for ``tokens``. Demand and residual capacity are
    normalised by capacity and weighted by ``weights``. The 'residual_norm' rule picks the sequence with the smallest
    residual norm after placement; 'dot_product' picks the one whose residual capacity best aligns with the demand.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1, 0.05, 0.05)
    rule: PlacementRule = "residual_norm"

    def __post_init__(self) -> None:
        if min(self.capacities) < 1 or min(self.weights) < 0 or not any(self.weights):
            raise ValueError(
                "capacities must be positive, and weights not negative nor all zero"
            )
        if self.rule not in get_args(PlacementRule):
            raise ValueError(
                f"the rule must be one of {get_args(PlacementRule)}, not {self.rule!r}"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces in the given order and return their sequences and offsets. Ties go to the earliest sequence."""
        capacities = np.array(self.capacities, np.float64)
        scales = np.array(self.weights) / capacities**2
        residual = np.repeat(capacities[:, None], len(lengths), axis=1)
        sequences, offsets = np.empty((2, len(lengths)), np.int64)
        first_open = n_sequences = 0
        for piece, length in enumerate(lengths.tolist()):
            demand = np.array([length, 1, length * length], np.float64)
            candidates = first_open + np.flatnonzero(
                (residual[:, first_open:n_sequences] >= demand[:, None]).all(axis=0)
            )
            if len(candidates):
                selected = candidates[
                    self._misfits(
                        residual.take(candidates, axis=1), demand, scales
                    ).argmin()
                ]
            else:
                selected = n_sequences
                n_sequences = n_sequences + 1
            sequences[piece], offsets[piece] = (
                selected,
                self.tokens - residual[0, selected],
            )
            residual[:, selected] -= demand
            while first_open < n_sequences and not residual[:, first_open].all():
                first_open += 1
        return sequences, offsets

    def _misfits(
        self, residual: np.ndarray, demand: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        scales, demand = scales[:, None], demand[:, None]
        if self.rule == "residual_norm":
            return (scales * (residual - demand) ** 2).sum(axis=0)
        return -(scales * demand * residual).sum(axis=0) / np.sqrt(
            (scales * residual**2).sum(axis=0)
        )


DEFAULT_FIT_CONFIG = BestFitConfig()


def place_pieces(
    pieces: DataFrame, config: BestFitConfig = DEFAULT_FIT_CONFIG, lot_size: int = 8192
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, is placed once. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and other columns pass through. Ties in length are broken by id, so the result does not depend on input
    partitioning. Empty input returns no rows. Raises ValueError if a length is not valid for any sequence.
    """
    require_columns(pieces, ["doc_id", "piece", "length"], "the pieces")
    row_struct = struct("*").alias("row")
    checkpointed = checkpoint_to_parquet(
        pieces.select(row_struct, monotonically_increasing_id().alias("serial")),
        "pieces",
    )
    sizes = checkpointed.selectExpr(
        "row.doc_id", "row.piece", "bigint(row.length) AS length", "serial", "1 AS one"
    )
    n_pieces, n_valid = sizes.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {config.longest_piece})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces do not have from 1 to {config.longest_piece} tokens"
        )

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("length", "descending"), ("rank", "ascending")])
        sequences, offsets = config.place(bucket["length"].to_numpy())
        first_id = bucket["lot"][0].as_py() * lot_size
        return pa.table(
            {
                "serial": bucket["serial"],
                "sequence_id": first_id + sequences,
                "offset": offsets,
            }
        )

    ranked = with_exclusive_prefix_sum(
        sizes, "one", ["length", "doc_id", "piece", "serial"], "one", "rank"
    )
    buckets = ranked.selectExpr(
        "serial",
        "length",
        "rank",
        f"rank % {max(math.ceil(n_pieces / lot_size), 1)} AS lot",
    )
    placements = buckets.groupBy("lot").applyInArrow(
        pack_bucket, "serial bigint, sequence_id bigint, offset bigint"
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    ]
    return checkpointed.join(placements.hint("merge"), "serial").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def build_packing_report(
    placements: DataFrame, config: BestFitConfig = DEFAULT_FIT_CONFIG
) -> DataFrame:
    """Report the efficiency of ``place_pieces``, with one row per ``capacity`` to show which is the bottleneck.

    ``used`` is total demand, and ``fill`` is utilisation across all ``n_sequences``. ``n_full`` counts sequences at
    capacity. ``least_sequences`` is a lower bound for any packing: total demand must fit, and two pieces that each
    need over half the capacity cannot share a sequence. Duplicate rows count separately, and other columns are
    ignored. Empty input returns zero counts and a null ``fill``.
    """
    demands = {
        "tokens": "bigint(length)",
        "documents": "1L",
        "attention": "bigint(length) * length",
    }
    sequence_aggs, summary_aggs = [], []
    for (name, demand), limit in zip(demands.items(), config.capacities):
        sequence_aggs += [
            f"sum({demand}) AS {name}",
            f"count_if(2 * {demand} > {limit}L) AS large_{name}",
        ]
        used = f"coalesce(sum({name}), 0)"
        summary_aggs.append(
            f"""struct(
            '{name}' AS capacity, {limit}L AS per_sequence, count(*) AS n_sequences, {used} AS used,
            try_divide({used}, {limit}D * count(*)) AS fill, count_if({name} = {limit}L) AS n_full,
            greatest(({used} + {limit - 1}L) div {limit}L, sum(large_{name})) AS least_sequences)"""
        )
    sequences = placements.groupBy("sequence_id").agg(*map(expr, sequence_aggs))
    return sequences.selectExpr(
        f"array({', '.join(summary_aggs)}) AS capacities"
    ).selectExpr("inline(capacities)")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: BestFitConfig = DEFAULT_FIT_CONFIG,
) -> DataFrame:
    """Tokenize and pack documents into unpadded training sequences: ``(sequence_id, n_tokens, pieces, ids)``.

    ``pieces`` lists each piece's document, index, offset and length in order, for building attention masks.
    See ``tokenize_into_pieces`` for edge-case handling. Empty input returns no sequences.
    """
    placements = place_pieces(
        tokenize_into_pieces(documents, tokenizer_file, config.longest_piece, end_id),
        config,
    )
    contents = expr(
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids))) AS contents"
    )
    return (
        placements.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), contents)
        .selectExpr(
            "* EXCEPT (contents)",
            "transform(contents, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
            "aggregate(contents.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
        )
    )
