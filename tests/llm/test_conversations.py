"""Tests for conversation repair, checked against an exhaustive search over edits."""

import gc
import hashlib
import heapq
import random
import re
import tracemalloc
from itertools import pairwise, product

import pytest

from tallyhound.llm.__main__ import main
from tallyhound.llm.conversations import (
    DEFAULT_COSTS,
    EditCosts,
    repair_conversations,
    build_repair_report,
    build_repaired_turns,
    compute_segment_edits,
)
from tests.helpers import to_sorted_rows, assert_same_rows, make_df
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def search_repairs(turns, costs=DEFAULT_COSTS):
    """Find the best repair of ``(role, text, fault)`` turns by uniform-cost search; return (cost, audit, result)."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if not re.fullmatch("s?(ua)*u?", initials) or (position, initials) in visited:
            continue
        visited.add((position, initials))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        steps = [
            ("I", costs.insert, 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        for role, text, fault in turns[position : position + 1]:
            steps.append(("D", costs.delete, 1, ()))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                steps.append(("K", penalty, 1, ((role, text),)))
                steps += [
                    ("R", costs.rerole + penalty, 1, ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, consumed, emitted in steps:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, position + consumed, result + emitted),
            )


def annotate_faults(rows):
    coalesced = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    turns = []
    for _, role, text in sorted(
        coalesced, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        chars = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = any((role, text) == turn[:2] for turn in turns)
        fault = (
            "blank"
            if not chars
            else (
                "duplicate"
                if is_duplicate
                else None if chars[-1] in ".!?" else "truncated"
            )
        )
        turns.append((role, text, fault))
    return turns


def reference_report(rows):
    turns = annotate_faults(rows)
    cost, audit, result = search_repairs(turns)
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(turn[2] == fault for turn in turns)
        for fault in ("blank", "duplicate", "truncated")
    ]
    illegal_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in result).encode()
    ).hexdigest()
    return gaps, *fault_counts, illegal_transitions, cost, audit, digest


def make_edge_case_conversations():
    # These chat turns are made up for the test.
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "User",
        "tool",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\x0b\x0c\r\n",
        "\xa0",
        "Yes.",
        "Yes.",
        "Well",
        "Why? \n",
        "é" * 200_000 + "!",
    ]
    conversations = {
        conv_id: [
            (
                rng.choice([None, *[turn] * 8, turn + 1, 2 * turn]),
                rng.choice(roles),
                rng.choice([*texts, *valid_texts]),
            )
            for turn in range(rng.randint(1, 14))
            for valid_texts in [[f"Line {turn}."] * 12]
        ]
        for conv_id in [None, *range(60)]
    }
    user_only = {
        100 + size: [(turn, "user", f"Line {turn}.") for turn in range(size)]
        for size in (40, 41)
    }
    return (
        conversations
        | user_only
        | {200: [(3, "user", "Again.")] * 30, 201: [(None, None, None)]}
    )


@pytest.mark.parametrize(
    "costs",
    [
        DEFAULT_COSTS,
        EditCosts(1, 1, 1, 0),
        EditCosts(7, 2, 1, 5),
        EditCosts(2, 9, 6, 1),
    ],
)
def test_decoder_finds_minimum_cost_repair_with_lexicographic_tie_break(costs):
    turn_types = [*product("sua?", [None, "truncated"]), ("u", "blank")]
    rng = random.Random(1)
    short_cases = [
        turns for size in (1, 2, 3) for turns in product(turn_types, repeat=size)
    ]
    for turns in short_cases + [
        rng.choices(turn_types, k=rng.randint(4, 16)) for _ in range(300)
    ]:
        edits = [
            edit
            for turn_edits in compute_segment_edits(turns, costs)
            for edit in turn_edits
        ]
        actual = sum(edit[2] for edit in edits), "".join(edit[0] for edit in edits)
        assert (
            actual
            == search_repairs([(role, "", fault) for role, fault in turns], costs)[:2]
        )


def test_decoder_emits_edits_with_small_lag():
    rng, consumed = random.Random(2), []

    def turns():
        for index in range(20_000):
            consumed.append(index)
            yield "u" if rng.random() < 0.1 else "ua"[index % 2], rng.choice(
                [*[None] * 8, "blank", "truncated"]
            )

    assert (
        max(
            len(consumed) - emitted
            for emitted, _ in enumerate(compute_segment_edits(turns(), DEFAULT_COSTS))
        )
        < 40
    )


def test_tie_can_remain_unresolved_until_last_turn():
    def audit(size):
        return "".join(
            edit[0]
            for edits in compute_segment_edits([("u", None)] * size, DEFAULT_COSTS)
            for edit in edits
        )

    assert audit(20_000) == "KR" * 10_000
    assert audit(20_001) == "KI" + "KR" * 10_000


def test_repairs_match_reference_search(spark, either_route):
    conversations = make_edge_case_conversations()
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_clashing_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS position", "2 AS original"
    )
    edits = repair_conversations(turns_df.repartition(3)).persist()

    expected_ids = make_df(spark, [(0,), (None,), (999,), (999,)], "conv_id bigint")
    expected = [
        (conv_id, *reference_report(turns))
        for conv_id, turns in (conversations | {999: []}).items()
    ]
    assert_same_rows(build_repair_report(edits, expected_ids), expected)
    repaired = {
        conv_id: search_repairs(annotate_faults(turns))[2]
        for conv_id, turns in conversations.items()
    }
    expected = [
        (conv_id, index, *turn)
        for conv_id, turns in repaired.items()
        for index, turn in enumerate(turns)
    ]
    assert_same_rows(build_repaired_turns(edits), expected)
    originals = edits.filter("edit != 'I'").select("original.*")
    assert to_sorted_rows(originals) == to_sorted_rows(
        (*row, *CLASHING_COLUMNS, 1, 2) for row in rows
    )
    edits.unpersist()


def test_empty_input_produces_no_edits(spark):
    edits = repair_conversations(make_df(spark, [], SCHEMA))
    assert (
        edits.isEmpty()
        and build_repair_report(edits).isEmpty()
        and build_repaired_turns(edits).isEmpty()
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_long_conversation_memory_is_bounded_with_gc_disabled():
    rng = random.Random(4)
    turns = (
        ("u" if rng.random() < 0.1 else "ua"[index % 2], None)
        for index in range(20_000)
    )
    gc.disable()
    tracemalloc.start()
    try:
        num_decoded = sum(1 for _ in compute_segment_edits(turns, DEFAULT_COSTS))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    # Retaining every tree node would use over 100 bytes per turn.
    assert num_decoded == 20_000 and peak_bytes < 25 * num_decoded


def test_cli_repairs_conversations(spark, tmp_path):
    conversations = make_edge_case_conversations()
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    make_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    for name in ("conversation_faults", "repaired_conversations"):
        main([name, "--tables", str(tmp_path), "--output", str(tmp_path)])

    reports = [
        (conv_id, *reference_report(turns)) for conv_id, turns in conversations.items()
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "conversation_faults")), reports)
    repaired = {
        conv_id: search_repairs(annotate_faults(turns))[2]
        for conv_id, turns in conversations.items()
    }
    expected = [
        (conv_id, index, *turn)
        for conv_id, turns in repaired.items()
        for index, turn in enumerate(turns)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "repaired_conversations")), expected
    )
