"""Repair conversation structure with minimum-cost edits so that it conforms to a chat template.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A turn can be kept
(K, cost 0), relabelled with the expected role (R, 2) or deleted (D, 3), and an empty turn can be inserted (I, 2). Blank
and duplicate turns must be deleted, and retaining a truncated turn costs 1 extra. `kernels.block_tables` computes the
edits.

Conversations of any length are repaired exactly, in segments of bounded size. Each segment of a long conversation is
first summarised as a transition table over all cost vectors and states. Only these summaries are scanned sequentially,
which gives each segment its following cost vector and its initial state. All segments are then repaired in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aquifold.kernels.arrays import expand_ranges, find_run_starts
from aquifold.llm.frames import broadcast_join_if_small, stored
from aquifold.llm.kernels import block_tables as grammar
from aquifold.llm.kernels.batches import Batches, build_list_array, rebatch_by_key
from aquifold.llm.kernels.block_tables import BlockTables, RepairTrace
from aquifold.llm.kernels.text import (
    build_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from aquifold.operators.ordering import with_position
from aquifold.runtime import repartition_by_keys

SEGMENT_TURNS = 4096
SEGMENT_BYTES = 8 << 20

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SEGMENT_KEY = ["conv_id", "segment"]
_LEGAL_TRANSITIONS = np.zeros((4, 4), dtype=bool)
_LEGAL_TRANSITIONS[grammar.SYSTEM, grammar.USER] = _LEGAL_TRANSITIONS[
    grammar.USER, grammar.ASSISTANT
] = True
_LEGAL_TRANSITIONS[grammar.ASSISTANT, grammar.USER] = True

_BOUNDARY_SCHEMA = (
    "conv_id bigint, segment bigint, last_turn bigint, last_initial int, vector int"
)
_SUMMARY_SCHEMA = f"{_BOUNDARY_SCHEMA}, earlier binary, after binary"
_CONTEXT_SCHEMA = f"{_BOUNDARY_SCHEMA}, state int"
_REPAIRED_SCHEMA = (
    f"conv_id bigint, segment bigint, segments bigint, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, "
    "audit string, messages array<struct<role: string, text: string>>"
)
_REPORT_SCHEMA = f"conv_id bigint, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, audit string, repaired_sha256 string"


def _partition_and_sort_turns(segments: DataFrame) -> DataFrame:
    """Partition and sort turns by segment, adding the role code (`initial`) and last non-space character (`ending`)."""
    role_code = (
        F.coalesce(
            F.nullif(
                F.array_position(F.lit([*"sua"]), F.left("role", F.lit(1))), F.lit(0)
            ),
            F.lit(4),
        )
        - 1
    )
    derived_columns = {
        "initial": role_code.cast("int"),
        "ending": F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1)),
    }
    return (
        repartition_by_keys(segments, *_SEGMENT_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY, "turn", "role", "text")
        .withColumns(derived_columns)
    )


def _encode_turns(
    turns: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the turn symbols, segment offsets and a mask per fault type. Only a turn's first fault is flagged."""
    offsets = np.append(
        find_run_starts(*(turns[name].to_numpy() for name in _SEGMENT_KEY)), len(turns)
    )
    dedup_keys = [
        offsets_to_segment_ids(offsets),
        *(
            turns[name].dictionary_encode().indices.to_numpy()
            for name in ("role", "text")
        ),
    ]
    sort_order = np.lexsort(dedup_keys)
    is_first = np.zeros(len(turns), dtype=bool)
    is_first[
        sort_order[find_run_starts(*(column[sort_order] for column in dedup_keys))]
    ] = True

    is_blank, is_complete = (
        np.array(pc.is_in(turns["ending"], pa.array(endings)))
        for endings in ([""], [*".!?"])
    )
    is_usable = ~is_blank & is_first & ~np.array(turns["seen"])
    symbols = np.where(
        is_usable,
        turns["initial"].to_numpy() + grammar.TRUNCATED * ~is_complete,
        grammar.UNUSABLE,
    )
    return (
        symbols,
        offsets,
        dict(
            zip(
                FAULT_TYPES,
                (is_blank, ~is_blank & ~is_usable, is_usable & ~is_complete),
            )
        ),
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema) for chunk in batched(rows, 1024)
    )


def _group_by_conversation(batches: Batches) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )


def _summarise_segments(batches: Batches) -> Iterator[dict]:
    tables = BlockTables()
    for turns in rebatch_by_key(batches, _SEGMENT_KEY):
        symbols, offsets, _ = _encode_turns(turns)
        last_turns = turns.select([*_SEGMENT_KEY, "turn", "initial"]).take(
            offsets[1:] - 1
        )
        last_turns = last_turns.rename_columns(
            [*_SEGMENT_KEY, "last_turn", "last_initial"]
        )
        for boundary, (start, stop) in zip(last_turns.to_pylist(), pairwise(offsets)):
            cost_transitions, state_transitions = tables.effect(symbols[start:stop])
            yield boundary | {
                "earlier": cost_transitions.tobytes(),
                "after": state_transitions.tobytes(),
            }


def _propagate_costs_backward(batches: Batches) -> Iterator[dict]:
    """Scan each conversation's summaries from last to first, attaching the cost vector that follows each segment."""
    for _, summaries in _group_by_conversation(batches):
        vector = grammar.AT_END
        for summary in summaries:
            state_transitions = summary["after"][len(grammar.STATES) * vector :][
                : len(grammar.STATES)
            ]
            yield summary | {
                "vector": vector,
                "earlier": None,
                "after": state_transitions,
            }
            vector = summary["earlier"][vector]


def _propagate_states_forward(batches: Batches) -> Iterator[dict]:
    """Scan the summaries from first to last, attaching each segment's initial state and preceding turn."""
    for _, summaries in _group_by_conversation(batches):
        state = grammar.START
        last_turn = None
        last_initial = None
        for summary in summaries:
            yield summary | {
                "state": state,
                "last_turn": last_turn,
                "last_initial": last_initial,
            }
            state = summary["after"][state]
            last_turn = summary["last_turn"]
            last_initial = summary["last_initial"]


def _map_partitions_streaming(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches, streaming the dicts it yields in small batches to bound memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def _segment_long_conversations(turns: DataFrame) -> DataFrame:
    """Split long conversations into segments of `segment_turns` turns and join each turn to its segment's context.

    `seen` is true if an earlier segment contains a turn with the same role and text.
    """
    # A unique tie-breaker lets identical rows be distributed across tasks.
    with_row_id = turns.withColumn("serial", F.monotonically_increasing_id())
    segmented = with_position(
        with_row_id, ["turn", "role", "text", "serial"], ["conv_id"]
    ).selectExpr(
        *turns.drop("segment_turns").columns,
        "position div segment_turns AS segment",
        "(group_size - 1) div segment_turns + 1 AS segments",
        "sha2(text, 256) AS digest",
    )
    # Deduplicate so that a repeated turn contributes only one row per segment.
    distinct_turns = segmented.select(*_SEGMENT_KEY, "role", "digest").distinct()
    first_segments = distinct_turns.groupBy("conv_id", "role", "digest").agg(
        F.min("segment").alias("first")
    )
    seen_flags = distinct_turns.join(
        first_segments, ["conv_id", "role", "digest"]
    ).withColumn("seen", F.expr("segment > first"))
    flagged = stored(
        segmented.join(seen_flags, distinct_turns.columns).drop("digest", "first")
    )

    summaries = _map_partitions_streaming(
        _partition_and_sort_turns(flagged), _summarise_segments, _SUMMARY_SCHEMA
    ).repartition("conv_id")
    with_costs = _map_partitions_streaming(
        summaries.sortWithinPartitions("conv_id", F.desc("segment")),
        _propagate_costs_backward,
        _SUMMARY_SCHEMA,
    )
    return broadcast_join_if_small(
        flagged,
        stored(
            _map_partitions_streaming(
                with_costs.sortWithinPartitions(*_SEGMENT_KEY),
                _propagate_states_forward,
                _CONTEXT_SCHEMA,
            )
        ),
        _SEGMENT_KEY,
    )


def _lag_column(turns: pa.RecordBatch, column: str, starts: np.ndarray) -> pa.Array:
    """Return the previous turn's value of `column`. A segment's first turn takes it from the segment context."""
    indices = np.arange(len(turns)) - 1
    indices[starts] = len(turns) + starts
    return pa.concat_arrays([turns[column], turns[f"last_{column}"]]).take(indices)


def _apply_edits(
    turns: pa.RecordBatch,
    offsets: np.ndarray,
    trace: RepairTrace,
    end_states: np.ndarray,
    closing_inserts: np.ndarray,
) -> dict:
    """Build each segment's audit string and messages. Trailing inserts are treated as preceding a sentinel turn."""
    values_and_sentinels = (
        (np.arange(len(turns)), -1),
        (trace.states, end_states),
        (trace.inserts, closing_inserts),
        (trace.letters, 0),
    )
    rows, states, inserts, edit_codes = (
        np.insert(values, offsets[1:], sentinel)
        for values, sentinel in values_and_sentinels
    )
    step, position, step_starts = expand_ranges(
        np.zeros_like(rows), inserts + (rows >= 0)
    )
    is_inserted = position < inserts[step]
    edits = np.where(is_inserted, ord("I"), edit_codes[step]).astype(np.uint8)
    edit_offsets = np.append(
        step_starts[offsets[:-1] + np.arange(len(end_states))], len(edits)
    )

    is_retained = edits != ord("D")
    source_turns = turns.select(["role", "text"]).take(
        pa.array(rows[step], mask=is_inserted).filter(is_retained)
    )
    expected_roles = pc.if_else(
        ((grammar.EXPECTED_ROLES[states[step]] == grammar.USER) == (position % 2 == 0))[
            is_retained
        ],
        "user",
        "assistant",
    )
    fields = [
        pc.if_else(
            edits[is_retained] == ord("K"), source_turns["role"], expected_roles
        ),
        source_turns["text"].fill_null(""),
    ]
    messages = build_list_array(
        pa.StructArray.from_arrays(fields, ["role", "text"]),
        lengths_to_offsets(is_retained)[edit_offsets],
    )
    return {
        "audit": build_binary_array(edits, edit_offsets).cast(pa.string()),
        "messages": messages,
    }


def _repair_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    tables = BlockTables()
    for turns in rebatch_by_key(batches, _SEGMENT_KEY):
        symbols, offsets, counts = _encode_turns(turns)
        starts = offsets[:-1]
        context = {
            name: turns[name].to_numpy()[starts]
            for name in (*_SEGMENT_KEY, "segments", "state", "vector")
        }
        trace, end_states = tables.trace(
            symbols, offsets, context.pop("state"), context.pop("vector")
        )
        closing_inserts = grammar.CLOSING_INSERTS[end_states] * (
            context["segment"] == context["segments"] - 1
        )

        turn_deltas = (
            pc.subtract(turns["turn"], _lag_column(turns, "turn", starts))
            .fill_null(0)
            .to_numpy()
        )
        previous_roles = _lag_column(turns, "initial", starts).fill_null(-1).to_numpy()
        counts["illegal"] = (previous_roles >= 0) & ~_LEGAL_TRANSITIONS[
            previous_roles, turns["initial"].to_numpy()
        ]
        counts["gaps"], counts["cost"] = np.maximum(turn_deltas, 1) - 1, trace.costs
        totals = {
            name: np.add.reduceat(counts[name], starts, dtype=np.int64)
            for name in COUNT_COLUMNS
        }
        totals["cost"] += grammar.INSERT_COST * closing_inserts
        yield pa.record_batch(
            context
            | totals
            | _apply_edits(turns, offsets, trace, end_states, closing_inserts)
        )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair rows of (conv_id, turn, role, text) and return one row per conversation segment.

    A conversation within SEGMENT_TURNS turns and SEGMENT_BYTES is a single segment. Each row has `conv_id`, a 0-based
    `segment`, the conversation's number of `segments`, the repaired `messages` (role, text), an `audit` string with one
    letter per edit, and the following counts, which are additive across segments:

    * `gaps`: turn numbers missing between the lowest and the highest.
    * `blank`, `duplicate`, `truncated`: turns that contain only ASCII whitespace, repeat the role and text of an
      earlier turn, or do not end in one of `.!?`. A turn counts only towards the first fault that applies.
    * `illegal`: adjacent turns whose roles are not system-user, user-assistant or assistant-user.
    * `cost`: total edit cost. Ties between repairs go to the lexicographically smallest audit string.

    Roles are identified by their first letter. Turns are ordered by `turn` (nulls first), then by role and text. A null
    role or text becomes a single space, a repeated row is a duplicate turn, and long texts are not truncated. Rows
    without a conv_id are dropped, other columns are ignored, and empty input gives empty output.
    """
    string_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
        for name in ("role", "text")
    ]
    id_columns = [F.col(name).cast("long") for name in ("conv_id", "turn")]
    turns = conversations.select(*id_columns, *string_columns).where(
        F.col("conv_id").isNotNull()
    )

    turn_bytes = F.octet_length("role") + F.octet_length("text") + 1
    is_long = (F.count("*") > SEGMENT_TURNS) | (F.sum(turn_bytes) > SEGMENT_BYTES)
    turns_per_segment = F.least(
        F.ceil(SEGMENT_BYTES / F.max(turn_bytes)), F.lit(SEGMENT_TURNS)
    )
    long_convs = stored(
        turns.groupBy("conv_id")
        .agg(F.when(is_long, turns_per_segment).alias("segment_turns"))
        .dropna()
    )

    def as_single_segment(df: DataFrame) -> DataFrame:
        defaults = (
            "0L AS segment",
            "1L AS segments",
            "false AS seen",
            "bigint(null) last_turn",
            "int(null) last_initial",
        )
        return df.selectExpr(
            "*", *defaults, f"{grammar.START} AS state", f"{grammar.AT_END} AS vector"
        )

    if long_convs.isEmpty():
        segments = as_single_segment(turns)
    else:
        short_conv_turns = broadcast_join_if_small(
            turns, long_convs, "conv_id", "left_anti"
        )
        segments = as_single_segment(short_conv_turns).unionByName(
            _segment_long_conversations(
                stored(broadcast_join_if_small(turns, long_convs, "conv_id"))
            )
        )
    return _partition_and_sort_turns(segments).mapInArrow(
        _repair_segments, _REPAIRED_SCHEMA
    )


def _build_report_rows(batches: Batches) -> Iterator[dict]:
    for conv_id, segments in _group_by_conversation(batches):
        counts, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            counts = {name: count + segment[name] for name, count in counts.items()}
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update(separator + segment["lines"])
                separator = b"\n"
        yield {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Aggregate `repair_conversations` output to one row per conversation, with counts, audit and `repaired_sha256`.

    The hash covers the messages formatted as `role:text` lines. SHA-256 must be computed sequentially, so the segments
    of a long conversation are streamed through a single task, which buffers only their audit strings.
    """
    lines = F.array_join(
        F.transform(
            "messages", lambda message: F.concat_ws(":", message.role, message.text)
        ),
        "\n",
    )
    is_single_segment = F.col("segments") == 1
    hash_or_lines = (
        F.when(is_single_segment, F.sha2(lines, 256))
        .otherwise(lines)
        .cast("binary")
        .alias("lines")
    )
    segments = stored(
        repaired.select(
            *_SEGMENT_KEY, "segments", *COUNT_COLUMNS, "audit", hash_or_lines
        )
    )
    single_segment_report = segments.where(is_single_segment).select(
        "conv_id", *COUNT_COLUMNS, "audit", F.expr("string(lines) AS repaired_sha256")
    )
    sorted_segments = (
        segments.where(~is_single_segment)
        .repartition("conv_id")
        .sortWithinPartitions(*_SEGMENT_KEY)
    )
    return single_segment_report.union(
        _map_partitions_streaming(sorted_segments, _build_report_rows, _REPORT_SCHEMA)
    )
