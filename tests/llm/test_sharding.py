"""Test that shards are balanced, have contiguous slots and do not depend on input partitioning."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from aquifold.llm import queries
from aquifold.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import collect_by_id, documents, assign_doc_ids


def get_shard_sizes(assignments: dict, num_shards: int) -> list[int]:
    """Return the size of each shard in bytes, after asserting that its slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = [0] * num_shards
    for size, shard, slot in assignments.values():
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shards_are_balanced_with_skewed_duplicates(spark, any_size):
    rng = random.Random(5)
    distinct_texts = [f"{i}" + "é" * rng.randint(0, 10) for i in range(2000)]
    texts = assign_doc_ids(
        [
            None,
            "",
            "z" * 60,
            *distinct_texts,
            *distinct_texts,
            *["the same again"] * 2000,
        ]
    )
    assignments = collect_by_id(
        assign_shards(documents(spark, texts, untidy=True), 7), "size", "shard", "slot"
    )
    assert [assignments[doc_id][0] for doc_id in sorted(assignments)] == [
        len((text or "").encode()) + 1 for text in texts.values()
    ]
    sizes = get_shard_sizes(assignments, 7)
    assert max(abs(size - sum(sizes) / 7) for size in sizes) <= 62

    shards_by_text = defaultdict(set)
    for doc_id, text in texts.items():
        shards_by_text[text].add(assignments[doc_id][1])
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        "the same again"
    ]
    assert (
        collect_by_id(
            assign_shards(documents(spark, texts).coalesce(1), 7),
            "size",
            "shard",
            "slot",
        )
        == assignments
    )


def test_shard_boundaries_match_global_sort(spark, small):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
    }
    rows = queries.balanced_shards(spark, small).orderBy("shard", "slot").collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]

    hashes = dict(
        spark.read.parquet(f"{small}/documents.parquet")
        .selectExpr("doc_id", "xxhash64(text)")
        .collect()
    )
    assert [hashes[row.doc_id] % 2**64 for row in rows] == sorted(
        value % 2**64 for value in hashes.values()
    )
    end_offsets = np.cumsum([row.size for row in rows])
    shard_starts = [i for i, row in enumerate(rows) if i and not row.slot]
    assert (
        np.abs(
            end_offsets[np.subtract(shard_starts, 1)]
            - end_offsets[-1] * np.arange(1, 16) / 16
        ).max()
        <= np.diff(end_offsets).max() / 2
    )


def test_plan_has_one_exchange_and_no_python_udfs(spark, tiny):
    plan = (
        assign_shards(spark.read.parquet(f"{tiny}/documents.parquet"), 4)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1 and "Arrow" not in plan.toString()


def test_sharding_with_few_or_no_documents(spark, tmp_path):
    texts = {1: "x" * 1_000_000, 2: None, 3: "short"}
    write_shards(documents(spark, texts), str(tmp_path / "shards"), 16)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_by_id(written_df, "text") == texts
    assert (
        sum(get_shard_sizes(collect_by_id(written_df, "size", "shard", "slot"), 16))
        == 1_000_008
    )
    assert assign_shards(documents(spark, {}), 16).collect() == []
