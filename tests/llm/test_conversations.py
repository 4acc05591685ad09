"""Test conversation repair against a reference search over all edit sequences. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from aquifold.llm import conversations
from aquifold.llm.conversations import (
    COUNT_COLUMNS,
    repair_conversations,
    build_repair_report,
)
from aquifold.llm.kernels import block_tables
from aquifold.llm.kernels.block_tables import BlockTables
from aquifold.llm.kernels.text import lengths_to_offsets
from aquifold.runtime import create_local_table
from tests.llm.corpora import collect_by_id
from tests.llm.repairs import min_cost_repair, expected_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
REPORT_COLUMNS = (*COUNT_COLUMNS, "audit", "repaired_sha256")


def random_turns(rng, count):
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        "",
        " \t\x0b",
        None,
        "Yes.",
        "Yes.",
        "Cut off",
        "\xa0",
        "Really?\r\n",
        "Fin。",
        "Done! ",
    ]
    rows = [
        (
            rng.choice([None, *range(-2, 2 * count)]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Turn {i}."] * 12]),
        )
        for i in range(count)
    ]
    return rows + rng.sample(rows, count // 4)


def test_block_tables_match_reference_cost_and_audit_for_short_sequences():
    rng = random.Random(1)
    sequences = [
        symbols
        for length in range(1, 4)
        for symbols in product(range(block_tables.PADDING), repeat=length)
    ]
    sequences += [
        rng.choices(range(block_tables.PADDING), k=rng.randint(4, 14))
        for _ in range(400)
    ]
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    zeros = np.zeros(len(sequences), int)
    trace, end_states = BlockTables().trace(
        np.concatenate(sequences), offsets, zeros, zeros
    )
    for sequence, start, trailing_inserts in zip(
        sequences, offsets, block_tables.CLOSING_INSERTS[end_states]
    ):
        positions = range(start, start + len(sequence))
        audit = (
            "".join("I" * trace.inserts[i] + chr(trace.letters[i]) for i in positions)
            + "I" * trailing_inserts
        )
        turns = [("suax"[symbol % 4], "") for symbol in sequence]
        faults = [(None, "truncated", "blank")[symbol // 4] for symbol in sequence]
        assert (
            trace.costs[positions].sum() + 2 * trailing_inserts,
            audit,
        ) == min_cost_repair(turns, faults)[:2]


def test_repairs_match_reference_search(spark, any_size, many_slices):
    rng = random.Random(12)
    turns_by_id = {
        (i - 3) * 5_000_000_011: random_turns(rng, rng.randint(1, 14))
        for i in range(200)
    }
    turns_by_id[7] = [
        (0, "user", "long " * 400_000),
        (1, "user", "long " * 400_000),
        (9, "assistant", "Short."),
    ]
    rows = [
        (conv_id, *row) for conv_id, turns in turns_by_id.items() for row in turns
    ] + [(None, 0, "user", "No id.")]
    conflicting_cols = (
        f"'other' AS {name}"
        for name in ("segment", "fault", "state", "position", "cost", "digest")
    )
    repaired_df = repair_conversations(
        create_local_table(spark, rows, SCHEMA)
        .repartition(5)
        .selectExpr("*", *conflicting_cols)
    )

    expected = {
        conv_id: expected_report(turns) for conv_id, turns in turns_by_id.items()
    }
    assert collect_by_id(
        build_repair_report(repaired_df), *REPORT_COLUMNS, key="conv_id"
    ) == {conv_id: result[0] for conv_id, result in expected.items()}
    messages = defaultdict(list)
    for segment in repaired_df.orderBy("segment").collect():
        messages[segment.conv_id] += map(tuple, segment.messages)
    assert messages == {conv_id: result[1] for conv_id, result in expected.items()}


def test_repair_report_matches_known_examples(spark):
    turns_by_id = {
        1: ["system:Be brief.", "user:Hello?", "assistant:Hello."],
        2: ["user:One.", "user:Two."],
        3: ["assistant:Alone."],
        4: ["system:Alone."],
        5: ["user:Ask", "assistant: ", "user:Ask"],
    }
    rows = [
        (conv_id, 2 * turn, *message.split(":"))
        for conv_id, turns in turns_by_id.items()
        for turn, message in enumerate(turns)
    ]
    report_df = build_repair_report(
        repair_conversations(create_local_table(spark, rows, SCHEMA))
    )
    assert collect_by_id(report_df, *REPORT_COLUMNS[:-1], key="conv_id") == {
        1: (2, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 0, 0, 1, 2, "KR"),
        3: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 0, 0, 0, 0, 3, "D"),
        5: (2, 1, 1, 1, 0, 9, "DDD"),
    }


def test_repairs_large_conversation_in_bounded_segments(spark):
    num_pairs, num_duplicates = 30_000, 20_000
    turns_df = spark.range(2 * num_pairs).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat(id, '.') AS text",
    )
    duplicates_df = spark.range(num_duplicates).selectExpr("1L", "4L", "'user'", "'4.'")
    repaired_df = repair_conversations(turns_df.filter("turn > 0").union(duplicates_df))
    assert (
        repaired_df.agg(F.max(F.length("audit"))).first()[0]
        <= conversations.SEGMENT_TURNS + 1
    )

    lines = [
        "user:",
        *(
            f"{('user', 'assistant')[turn % 2]}:{turn}."
            for turn in range(1, 2 * num_pairs)
        ),
    ]
    audit = "IKKKK" + "D" * num_duplicates + "K" * (2 * num_pairs - 5)
    digest = hashlib.sha256("\n".join(lines).encode())
    counts = 0, 0, num_duplicates, 0, num_duplicates, 2 + 3 * num_duplicates
    assert build_repair_report(repaired_df).collect() == [
        (1, *counts, audit, digest.hexdigest())
    ]


def test_empty_input_returns_empty_report(spark):
    report_df = build_repair_report(
        repair_conversations(create_local_table(spark, [], SCHEMA))
    )
    assert report_df.columns == ["conv_id", *REPORT_COLUMNS] and report_df.isEmpty()
