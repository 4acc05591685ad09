"""Tokenise documents and pack them into fixed-capacity sequences with minimal padding.

The packing plan is computed from the histogram of piece lengths alone and gives a repeat count for each pattern of
lengths. A piece's sequence and offset are then derived from its rank among pieces of the same length, with one shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifold.kernels.arrays import expand_ranges
from aquifold.llm.frames import stored, select_texts
from aquifold.llm.kernels.batches import Batches, release_memory, iter_text_slices
from aquifold.llm.kernels.patterns import Pattern, plan_packing
from aquifold.llm.kernels.text import build_binary_array, lengths_to_offsets
from aquifold.llm.kernels.tokens import TOKEN_DTYPE, Encoder
from aquifold.llm.vocabularies import read_vocabulary
from aquifold.runtime import create_local_table, choose_partition_count

SEQUENCE_LENGTH = 1024

# Number of text slices whose distinct words are encoded together.
_SLICES_PER_BATCH = 32


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    row, piece, _ = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    stops = token_counts[row] - (piece_counts[row] - piece - 1) * capacity
    starts = np.maximum(stops - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "piece": piece.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": build_binary_array(
                np.insert(token_ids, offsets[1:], end_id),
                lengths_to_offsets(stops - starts) * TOKEN_DTYPE.itemsize,
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 2,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces only if it exceeds `capacity`.

    `tokenizer` is the path to a `tokenizers` file. Returns (doc_id, piece, start, length, ids), where `start` is the
    piece's token offset in the document and `ids` holds little-endian uint32 token ids. Every piece except the first
    is full. A null or empty text produces one piece containing only `end_id`. Rows with a null id are dropped,
    duplicate ids count once, other columns are ignored, and empty input produces empty output.
    """
    encoder = Encoder(read_vocabulary(tokenizer))

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for slices in batched(iter_text_slices(batches), _SLICES_PER_BATCH):
            for batch, encoded in zip(
                slices, encoder.encode([batch["text"] for batch in slices])
            ):
                yield _pieces(batch["doc_id"], *encoded, capacity, end_id)
        release_memory()

    return select_texts(docs).mapInArrow(
        encode_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _places(plan: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield its rank range, pieces per sequence, and first sequence id and offset."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of (doc_id, piece, length), using as few sequences as the plan allows.

    Sequences are numbered from 0 and filled contiguously. Ties on length are broken by doc_id and piece, and duplicate
    rows each get their own position. Other columns are passed through. Pieces with a null or non-positive length are
    dropped, and a piece longer than `capacity` raises a ValueError.
    """
    spark = pieces.sparkSession
    valid_pieces = pieces.drop("sequence_id", "offset").filter(F.col("length") > 0)
    # Half of all pieces may be full length, so rank each length in several hash buckets to avoid skew.
    bucket = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(4 * choose_partition_count(spark))
    )
    bucketed = stored(
        valid_pieces.select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            bucket.alias("lane"),
        )
    )
    bucket_counts = stored(bucketed.groupBy("length", "lane").count())

    histogram = np.zeros(capacity + 2, np.int64)
    for length, count in (
        bucket_counts.groupBy(F.least("length", F.lit(capacity + 1)))
        .sum("count")
        .collect()
    ):
        histogram[length] = count
    if histogram[-1]:
        raise ValueError(
            f"{histogram[-1]} pieces are longer than the capacity of {capacity}"
        )
    # The plan has only a few patterns per length, so the size of this table is bounded by the capacity.
    schema = "length long, low long, high long, each long, first_sequence long, first_offset long"
    placements = create_local_table(
        spark, _places(plan_packing(histogram[:-1])), schema
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    with_offsets = bucketed.join(
        bucket_counts.select("length", "lane", bucket_offset.alias("earlier")),
        ["length", "lane"],
    )
    ranked = with_offsets.withColumn("rank", F.col("earlier") + rank_in_bucket).join(
        F.broadcast(placements), "length"
    )
    return ranked.filter("low <= rank AND rank < high").selectExpr(
        "row.*",
        "first_sequence + (rank - low) div each AS sequence_id",
        "first_offset + (rank - low) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed `tokenize_into_pieces` output into one (sequence_id, ids, doc_ids, lengths) row per sequence."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    metadata_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias(
        "lengths"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids.alias("ids"), *metadata_cols)
    )
