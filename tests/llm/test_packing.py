"""Tests for tokenization and sequence packing against the uncached tokenizer and a reference best-fit packer."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhound.llm.__main__ import main
from tallyhound.llm.packing import (
    BestFitConfig,
    pack_documents,
    build_packing_report,
    place_pieces,
)
from tallyhound.llm.queries import packed_pieces
from tallyhound.llm.tokens import TOKEN_DTYPE, CachingTokenizer
from tallyhound.tables import load_table
from tests.helpers import to_sorted_rows, make_df
from tests.llm.corpus import CLASHING_COLUMNS, documents, prose, with_clashing_columns

PIECE_SCHEMA = "doc_id bigint, piece int, length int"
FRAGMENTS = [
    *"as'.,!? \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000é7字🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(
            range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        ):
            yield doc_id, piece, max(end - max_length, 0), tuple(
                ids[max(end - max_length, 0) : end]
            )


def reference_best_fit(lengths, config):
    sequences, placements = [], []
    for length in lengths:
        demands = (length, 1, length**2)
        costs = {}
        for sequence_id, piece_lengths in enumerate(sequences):
            usage = (
                sum(piece_lengths),
                len(piece_lengths),
                sum(size**2 for size in piece_lengths),
            )
            residuals = [
                capacity - used for capacity, used in zip(config.capacities, usage)
            ]
            terms = list(
                zip(
                    [
                        weight / size**2
                        for weight, size in zip(config.weights, config.capacities)
                    ],
                    demands,
                    residuals,
                )
            )
            if any(demand > residual for _, demand, residual in terms):
                continue
            if config.rule == "residual_norm":
                costs[sequence_id] = sum(
                    scale * (residual - demand) ** 2
                    for scale, demand, residual in terms
                )
            else:
                alignment = sum(
                    scale * demand * residual for scale, demand, residual in terms
                )
                costs[sequence_id] = -alignment / math.sqrt(
                    sum(scale * residual**2 for scale, _, residual in terms)
                )
        if not costs:
            sequences.append([])
        best_id = min(costs, key=costs.get, default=len(sequences) - 1)
        placements.append((best_id, sum(sequences[best_id])))
        sequences[best_id].append(length)
    return placements


def validate_sequences(packed_df, config):
    """Assert that sequences are contiguous and within all capacity limits, and return their piece lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        to_sorted_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert (
            np.array([sum(lengths), len(lengths), np.square(lengths).sum()])
            <= config.capacities
        ).all()
    return sequences


@pytest.mark.parametrize(
    ("name", "by_word"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_caching_tokenizer_matches_uncached_tokenizer(name, by_word):
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    caching_tokenizer = CachingTokenizer(tokenizer_json, {})
    assert caching_tokenizer.by_word == by_word

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    def assert_same_encoding(texts):
        ids, token_counts = caching_tokenizer.encode(
            pa.array(["skipped", *texts], pa.large_binary())[1:], 9
        )
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 9]
            for text in texts
        ]
        assert token_counts.tolist() == list(map(len, expected))
        assert np.frombuffer(ids, TOKEN_DTYPE).tolist() == sum(expected, [])

    assert_same_encoding()


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@pytest.mark.parametrize(
    "limits", [{}, {"documents": 3}, {"attention": 4000, "weights": (1, 2, 3)}]
)
def test_placement_matches_reference_best_fit(rule, limits):
    config = BestFitConfig(128, rule=rule, **limits)
    lengths = -np.sort(
        -np.random.default_rng(1).integers(1, config.longest_piece + 1, 400)
    )
    assert list(zip(*config.place(lengths))) == reference_best_fit(
        lengths.tolist(), config
    )


def test_weights_determine_placement_when_multiple_sequences_fit():
    lengths = np.array([70, 40, 35, 20])
    assert BestFitConfig(100, weights=(1, 0, 0)).place(lengths)[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert BestFitConfig(100, weights=(1, 0, 1)).place(lengths)[0].tolist() == [
        0,
        1,
        1,
        0,
    ]


def test_batched_packing_respects_limits_and_is_independent_of_partitioning(
    spark, either_route
):
    rng = random.Random(2)
    config = BestFitConfig(100, documents=4, attention=5000)
    rows = [(doc_id, 0, rng.randint(1, 70)) for doc_id in [None, *range(600)]] + [
        (7, 0, 30)
    ] * 300
    pieces_df = with_clashing_columns(make_df(spark, rows, PIECE_SCHEMA)).selectExpr(
        "*", "1 AS row", "2 AS offset"
    )
    packed_df, repacked_df = (
        place_pieces(pieces_df.repartition(n), config, lot_size=100) for n in (2, 5)
    )
    assert to_sorted_rows(packed_df) == to_sorted_rows(repacked_df)
    assert to_sorted_rows(packed_df.drop("sequence_id", "offset")) == to_sorted_rows(
        (*row, *CLASHING_COLUMNS, 1) for row in rows
    )
    batch_sizes = Counter(
        seq_id // 100
        for seq_id, lengths in validate_sequences(packed_df, config).items()
        for _ in lengths
    )
    assert max(batch_sizes.values()) <= 100


def test_packing_preserves_all_tokens_of_edge_case_documents(spark):
    rng = random.Random(3)
    rows = [(doc_id, prose(rng, rng.randint(1, 40))) for doc_id in range(80)]
    rows += [
        (80, None),
        (81, ""),
        (None, "no id"),
        rows[0],
        (1, "another text"),
        (82, prose(rng, 30_000)),
    ]
    rows += [(83 + extra, " the" * (62 + extra)) for extra in range(3)]
    actual = []
    for sequence in pack_documents(
        documents(spark, rows), tokenizer_file(), 0, BestFitConfig(64)
    ).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
        assert len(ids) == sequence.n_tokens <= 64
        actual += [
            (doc_id, piece, tuple(ids[start : start + size]))
            for doc_id, piece, start, size in sequence.pieces
        ]
    assert Counter(actual) == Counter(
        (doc_id, piece, ids) for doc_id, piece, _, ids in reference_pieces(rows, 64)
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(documents(spark, []), tokenizer_file(), 0).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(
            make_df(spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], PIECE_SCHEMA),
            BestFitConfig(20, attention=100),
        )


def test_sample_corpus_packing_is_near_optimal(spark, larger_dir):
    packed_df = packed_pieces(spark, larger_dir).persist()
    pieces = list(
        reference_pieces(
            to_sorted_rows(
                load_table(spark, larger_dir, "documents").select("doc_id", "text")
            ),
            2048,
        )
    )
    expected = [
        (*location, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *location, ids in pieces
    ]
    assert to_sorted_rows(packed_df.drop("sequence_id", "offset")) == to_sorted_rows(
        expected
    )
    assert len(validate_sequences(packed_df, BestFitConfig())) <= 1.01 * math.ceil(
        sum(row[3] for row in expected) / 2048
    )
    packed_df.unpersist()


def test_report_identifies_binding_constraint(spark):
    # Five pieces each use over half of the attention budget, although all tokens would fit in three sequences.
    config = BestFitConfig(100, documents=2, attention=3000)
    lengths = [40] * 5 + [10] * 2
    pieces_df = with_clashing_columns(
        make_df(spark, [(1, 0, length) for length in lengths], PIECE_SCHEMA)
    )
    report_df = build_packing_report(
        place_pieces(pieces_df.selectExpr("*", "'own' AS tokens"), config), config
    )
    assert to_sorted_rows(report_df) == [
        ("attention", 3000, 5, 8200, 8200 / 15_000, 0, 5),
        ("documents", 2, 5, 7, 0.7, 2, 4),
        ("tokens", 100, 5, 220, 0.44, 0, 3),
    ]


def test_report_has_zero_counts_for_empty_input(spark):
    report_df = build_packing_report(
        make_df(spark, [], f"{PIECE_SCHEMA}, sequence_id bigint")
    )
    assert (
        to_sorted_rows(report_df.drop("capacity", "per_sequence"))
        == [(0, 0, None, 0, 0)] * 3
    )


def test_cli_report_matches_written_sequences(spark, sample_dir, tmp_path):
    for name in ("training_sequences", "packing_efficiency"):
        main([name, "--tables", sample_dir, "--output", str(tmp_path)])
    lengths = [
        len(row.ids) // TOKEN_DTYPE.itemsize
        for row in spark.read.parquet(f"{tmp_path}/training_sequences").collect()
    ]
    token_stats = (
        spark.read.parquet(f"{tmp_path}/packing_efficiency")
        .filter("capacity = 'tokens'")
        .first()
    )
    assert (token_stats.n_sequences, token_stats.used, token_stats.n_full) == (
        len(lengths),
        sum(lengths),
        lengths.count(2048),
    )
    assert 0 < token_stats.least_sequences <= len(lengths)
