"""Repair conversations with minimum-cost edits so they match the structure that chat templates require.

A valid conversation is either empty or has an optional system turn followed by complete user/assistant
exchanges. Roles are identified by their first letter. The edits are keep (K), reassign role (R), delete (D) and
insert an empty turn (I). Cost ties are broken by the lexicographic order of the edit codes.

Turns stream through a Viterbi decoder, which emits them as soon as their edits are determined. A conversation
too long for one task is split into segments. Each segment's costs are computed from every entry state, a second
Viterbi pass over those costs selects the boundary states, and the segments are then decoded independently.
This gives the same result as decoding the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhound.llm.documents import Batches, iter_rows
from tallyhound.llm.viterbi import Move, Stage, SurvivorPaths, find_min_cost_path
from tallyhound.operators.joins import lookup_join, with_group_aggregate
from tallyhound.operators.ranking import with_rank
from tallyhound.session import get_max_rows_per_task
from tallyhound.storage import checkpoint
from tallyhound.tables import require_columns, checkpoint_to_parquet

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FAULT_TYPES = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TURN_ORDER_COLUMNS = ("turn", "role", "text")
_EDITS_TYPE = "array<struct<edit: string, role: string, cost: bigint>>"
_SEGMENT_KEY = ("conv_id", "segment")
_TRANSITION_SCHEMA = "entry int, place int, state int, cost bigint"

_LAST_CHAR_SQL = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_FAULT_SQL = f"""CASE
    WHEN {_LAST_CHAR_SQL} = '' THEN 'blank'
    WHEN position > first_said THEN 'duplicate'
    WHEN {_LAST_CHAR_SQL} NOT IN ('.', '!', '?') THEN 'truncated'
END AS fault"""
_ROLE_INITIAL_SQL = (
    "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a turn costs 0, but a truncated turn adds ``truncated`` unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost at least 1, and truncation at least 0")

    @property
    def lead(self) -> int:
        """Pruning margin: bounds a state's future cost advantage, as any other can join its path for this cost."""
        return 2 * self.insert + self.delete

    @cached_property
    def stages(self) -> dict[tuple[str, str | None], Stage]:
        """Transitions from each state, keyed by role initial and fault. Each label lists ``(edit, role, cost)``."""
        return {
            turn: {
                state: [
                    _build_move(*transition) for transition in self._ways(state, *turn)
                ]
                for state in STATES
            }
            for turn in product("sua?", [None, *FAULT_TYPES])
        }

    @cached_property
    def closings(self) -> dict[int, Move]:
        """Insertions required to complete a conversation from each final state."""
        user, assistant = (("I", role, self.insert) for role in ("user", "assistant"))
        insertions = {
            START: [],
            AFTER_SYSTEM: [user, assistant],
            AFTER_USER: [assistant],
            AFTER_ASSISTANT: [],
        }
        return {state: _build_move(edits, state) for state, edits in insertions.items()}

    def _ways(
        self, state: int, initial: str, fault: str | None
    ) -> Iterator[tuple[list, int]]:
        """Yield the candidate ``(edits, next_state)`` transitions for a turn.

        Insert-then-delete is omitted because delete-then-insert costs the same and wins the tie-break.
        """
        yield [("D", "", self.delete)], state
        if fault in ("blank", "duplicate"):
            return
        penalty = self.truncated if fault else 0
        if state == START and initial == "s":
            yield [("K", "", penalty)], AFTER_SYSTEM
        inserted = []
        for _ in range(2):
            role, state = (
                ("assistant", AFTER_ASSISTANT)
                if state == AFTER_USER
                else ("user", AFTER_USER)
            )
            yield [
                *inserted,
                (
                    ("K", "", penalty)
                    if initial == role[0]
                    else ("R", role, self.rerole + penalty)
                ),
            ], state
            inserted = [("I", role, self.insert)]


DEFAULT_COSTS = EditCosts()


def _build_move(edits: list, target_state: int) -> Move:
    return Move(tuple(edits), target_state, sum(cost for *_, cost in edits))


def compute_segment_edits(
    turns: Iterable[tuple],
    costs: EditCosts,
    entry_state: int = START,
    exit_state: int | None = None,
) -> Iterator[tuple]:
    """Yield the edits for each ``(initial, fault)`` turn.

    If ``exit_state`` is None, the last turn's edits include any insertions needed to complete the conversation.
    """
    end_costs = (
        {state: move.cost for state, move in costs.closings.items()}
        if exit_state is None
        else {exit_state: 0}
    )
    moves = find_min_cost_path(
        map(costs.stages.get, turns), entry_state, end_costs, costs.lead
    )
    last_move = next(moves)
    for move in moves:
        yield last_move.label
        last_move = move
    yield last_move.label + (
        costs.closings[last_move.target].label if exit_state is None else ()
    )


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return the edits that repair ``(conv_id, turn, role, text)`` rows, sequenced by ``position`` then ``step``.

    Each edit has ``conv_id``, ``edit`` (K, R, D or I), ``cost``, and the resulting ``role`` and ``text``, which are
    null for deletions. Except for insertions, ``original`` holds the input row, including extra columns, and
    ``fault`` is the first match of: 'blank' (only ASCII whitespace), 'duplicate' (same role and text as an earlier
    turn) or 'truncated' (does not end in one of ``.!?``). Blank and duplicate turns are always deleted.

    Turns are ordered by ``turn`` (nulls first), then role and text, so a repeated row counts as a duplicate. A null
    role or text is treated as a single space. Rows with a null ``conv_id`` form one conversation. Texts are compared
    in full regardless of length, and empty input produces no edits.
    """
    require_columns(turns_df, ["conv_id", *_TURN_ORDER_COLUMNS], "the turns")
    df = turns_df.select("conv_id", struct("*").alias("original"))
    max_rows = get_max_rows_per_task(turns_df.sparkSession)
    oversized_df = checkpoint(
        df.groupBy("conv_id").count().where(f"count > {max_rows}").drop("count")
    )
    if oversized_df.isEmpty():
        segments_df = _segment_short_conversations(df)
    else:
        df = checkpoint_to_parquet(
            df.withColumn("serial", monotonically_increasing_id()), "turns"
        )
        short_df, long_df = (
            lookup_join(df, oversized_df, ["conv_id"], how, spread_by=["serial"])
            for how in ("anti", "semi")
        )
        segments_df = _segment_short_conversations(short_df).unionByName(
            _segment_long_conversations(long_df, max_rows, costs)
        )
    edits = _decode_segments(segments_df, costs).selectExpr(
        "*", "posexplode(edits) AS (step, made)"
    )
    return _with_turn_fields(edits).selectExpr(
        "conv_id",
        "position",
        "step",
        "made.edit",
        "made.cost",
        "CASE made.edit WHEN 'D' THEN NULL WHEN 'K' THEN role ELSE made.role END AS role",
        "CASE made.edit WHEN 'D' THEN NULL WHEN 'I' THEN '' ELSE text END AS text",
        "if(made.edit = 'I', NULL, fault) AS fault",
        "if(made.edit = 'I', NULL, original) AS original",
    )


def _with_turn_fields(df: DataFrame) -> DataFrame:
    string_exprs = [
        f"coalesce(string(original.{name}), ' ') AS {name}" for name in ("role", "text")
    ]
    return df.selectExpr("*", "bigint(original.turn) AS turn", *string_exprs)


def _segment_short_conversations(df: DataFrame) -> DataFrame:
    """Assign a single segment to each conversation that fits in one task. Both windows share one shuffle."""
    positioned_df = _with_turn_fields(df.repartition("conv_id")).selectExpr(
        "*",
        f"bigint(row_number() OVER (PARTITION BY conv_id ORDER BY {', '.join(_TURN_ORDER_COLUMNS)})) AS position",
    )
    return positioned_df.selectExpr(
        "*", "min(position) OVER (PARTITION BY conv_id, role, text) AS first_said"
    ).selectExpr(
        "conv_id",
        "position",
        "original",
        _ROLE_INITIAL_SQL,
        _FAULT_SQL,
        "0L AS segment",
        f"{START} AS entry",
        "int(NULL) AS leave",
    )


def _segment_long_conversations(
    df: DataFrame, segment_size: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into segments of ``segment_size`` turns, with optimal entry and exit states."""
    ranked_df = with_rank(
        _with_turn_fields(checkpoint(df)), ["conv_id"], _TURN_ORDER_COLUMNS, ["serial"]
    )
    hash_sql = "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS said"
    positioned_df = checkpoint_to_parquet(
        ranked_df.selectExpr("conv_id", "rank AS position", "original", hash_sql),
        "long-turns",
    )
    first_seen_df = with_group_aggregate(
        positioned_df,
        ["conv_id", "said"],
        "min(position)",
        "first_said",
        spread_by=["position"],
    )
    columns = (
        "conv_id",
        "position",
        "original",
        _ROLE_INITIAL_SQL,
        _FAULT_SQL,
        f"(position - 1) div {segment_size} AS segment",
    )
    segments_df = checkpoint_to_parquet(
        _with_turn_fields(first_seen_df).selectExpr(*columns), "segments"
    )

    def compute_transitions(turns: Iterator[tuple]) -> Iterator[tuple]:
        survivors_by_entry = {
            entry_state: SurvivorPaths(entry_state, costs.lead)
            for entry_state in STATES
        }
        for turn in turns:
            for survivors in survivors_by_entry.values():
                survivors.advance(costs.stages[turn])
        for entry_state, survivors in survivors_by_entry.items():
            yield from (
                (entry_state, rank, state, cost)
                for rank, (state, cost, _) in enumerate(survivors.paths)
            )

    def find_boundary_states(transitions: Iterator[tuple]) -> Iterator[tuple]:
        stages = defaultdict(lambda: defaultdict(list))
        for segment, entry_state, *move in transitions:
            stages[segment][entry_state].append(Move(*move))
        end_costs = {state: move.cost for state, move in costs.closings.items()}
        states = [
            move.target
            for move in find_min_cost_path(stages.values(), START, end_costs)
        ][:-1]
        return zip(stages, [START, *states], [*states, None])

    transitions_df = _reduce_sorted_groups(
        segments_df,
        _SEGMENT_KEY,
        ["position"],
        ["initial", "fault"],
        compute_transitions,
        _TRANSITION_SCHEMA,
    )
    states_df = _reduce_sorted_groups(
        transitions_df,
        ["conv_id"],
        ["segment"],
        transitions_df.columns[1:],
        find_boundary_states,
        "segment bigint, entry int, leave int",
    )
    return lookup_join(
        segments_df, states_df, _SEGMENT_KEY, spread_by=["position"]
    ).repartition(*_SEGMENT_KEY)


def _reduce_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    reduce_group: Callable[[Iterator[tuple]], Iterator[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Stream each sorted group's ``columns`` through ``reduce_group``, which yields a few ``result_ddl`` rows."""
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(keys)

    def reduce_partition(batches: Batches) -> Batches:
        groups = groupby(iter_rows(batches), itemgetter(slice(num_keys)))
        results = (
            key + row
            for key, group in groups
            for row in reduce_group(row[num_keys:] for row in group)
        )
        while batch_rows := list(islice(results, 1024)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .select(*keys, *columns)
        .mapInArrow(reduce_partition, schema)
    )


def _decode_segments(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add an ``edits`` column for each turn. All rows of a segment must be in the same partition."""
    schema = segments_df.selectExpr("*", f"cast(NULL AS {_EDITS_TYPE}) AS edits").schema
    edits_type = to_arrow_schema(schema).field("edits").type

    def decode_partition(batches: Batches) -> Batches:
        pending_batches = deque()
        edit_ids = {}
        indices = []

        def iter_turns() -> Iterator[tuple]:
            for batch in filter(len, batches):
                pending_batches.append(batch)
                yield from iter_rows(
                    [
                        batch.select(
                            [*_SEGMENT_KEY, "entry", "leave", "initial", "fault"]
                        )
                    ],
                    len(batch),
                )

        for (*_, entry_state, exit_state), segment in groupby(
            iter_turns(), itemgetter(slice(4))
        ):
            for edits in compute_segment_edits(
                (turn[4:] for turn in segment), costs, entry_state, exit_state
            ):
                indices.append(edit_ids.setdefault(edits, len(edit_ids)))
                if len(indices) == len(pending_batches[0]):
                    yield pending_batches.popleft().append_column(
                        "edits", pa.array(list(edit_ids), edits_type).take(indices)
                    )
                    indices = []

    return segments_df.sortWithinPartitions("conv_id", "position").mapInArrow(
        decode_partition, schema
    )


def build_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``(conv_id, turn, role, text)`` rows, with turns numbered from 0."""
    retained_df = checkpoint_to_parquet(
        edits.where("edit != 'D'").select(
            "conv_id", "position", "step", "role", "text"
        ),
        "repaired",
    )
    return with_rank(retained_df, ["conv_id"], ["position", "step"]).selectExpr(
        "conv_id", "rank - 1 AS turn", "role", "text"
    )


def build_repair_report(
    edits: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return one summary row per conversation, including any ``conv_id`` in ``expected_df`` that has no turns.

    ``gaps`` counts missing turn numbers between the minimum and maximum, each fault type has a count column, and
    ``illegal`` counts invalid role transitions between adjacent turns. ``cost`` is the total edit cost and ``audit``
    concatenates the edit codes. ``repaired_sha256`` hashes the repaired ``role:text`` lines. Partial digests cannot
    be merged, so each conversation streams through a single task, which buffers only its audit string.
    """
    flattened_df = edits.selectExpr(
        "* EXCEPT (original)",
        "bigint(original.turn) AS turn",
        "left(coalesce(string(original.role), ' '), 1) AS was",
    )
    columns = ["edit", "cost", "role", "text", "fault", "turn", "was"]
    result_ddl = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            "audit string",
            "repaired_sha256 string",
        ]
    )
    report_df = _reduce_sorted_groups(
        flattened_df,
        ["conv_id"],
        ["position", "step"],
        columns,
        _summarise_edits,
        result_ddl,
    )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.select(col("conv_id").alias("expected_id")).distinct()
    joined_df = report_df.join(expected_ids_df, expr("conv_id <=> expected_id"), "full")
    defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined_df.withColumn("conv_id", coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(defaults)
    )


def _summarise_edits(edits: Iterator[tuple]) -> Iterator[tuple]:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    last_turn = None
    last_initial = None
    separator = ""
    for edit, cost, role, text, fault, turn, initial in edits:
        audit += edit.encode()
        counts["cost"] += cost
        if edit != "D":
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit != "I":
            counts[fault] += 1
            counts["gaps"] += 0 if last_turn is None else max(turn - last_turn - 1, 0)
            counts["illegal"] += (
                last_initial is not None
                and last_initial + initial not in _VALID_ROLE_TRANSITIONS
            )
            last_turn, last_initial = turn, initial
    yield *(counts[name] for name in _COUNT_COLUMNS), audit.decode(), digest.hexdigest()
