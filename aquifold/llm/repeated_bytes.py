"""Remove repeated byte strings with suffix arrays.

Each block of `passages` gets its own suffix array, built by Lyndon grouping. Duplicate strings are adjacent in it, and
all but the earliest are removed. Heavily duplicated text is pre-aggregated, so a block holds each such passage once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.kernels.arrays import find_run_starts
from aquifold.llm.frames import map_groups, stored, stored_step, select_texts
from aquifold.llm.kernels.lyndon import find_repeated_suffixes, build_suffix_arrays
from aquifold.llm.kernels.text import text_bytes, remove_byte_ranges
from aquifold.llm.passages import (
    BYTE_UNIT,
    SPAN_SCHEMA,
    SPANS_TYPE,
    Spans,
    apply_spans,
    find_candidate_passages,
    windows_to_spans,
    merge_spans,
    repartition_skewed_passages,
)


def _find_repeats_in_blocks(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the repeated spans within each block.

    A block's passages are concatenated in corpus order, so a lower offset means an earlier occurrence.
    """
    data, offsets = text_bytes(passages["text"])
    block_offsets = np.append(
        offsets[find_run_starts(passages["block"].to_numpy())], len(data)
    )
    suffixes = build_suffix_arrays(data, block_offsets)
    fits_in_passage = np.repeat(offsets[1:] - length, np.diff(offsets)) >= np.arange(
        len(data)
    )
    is_repeated = np.zeros(len(data), dtype=bool)
    is_repeated[
        find_repeated_suffixes(data, suffixes[fits_in_passage[suffixes]], length)
    ] = True
    return windows_to_spans(passages, is_repeated, offsets, length)


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each distinct passage, and spans covering the duplicates in full."""
    earliest = passages.groupBy("text").agg(
        F.min(F.struct("doc_id", "start", "block", "role")).alias("earliest")
    )
    distinct = stored(earliest.select("text", "earliest.*").select(*passages.columns))
    spans = passages.select(
        "doc_id", "start", (F.col("start") + F.octet_length("text")).alias("stop")
    )
    return distinct, spans.join(distinct, ["doc_id", "start"], "left_anti")


@stored_step
def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    unskewed, skewed = find_candidate_passages(texts, BYTE_UNIT, length)
    skewed, skewed_duplicates = _deduplicate_passages(skewed)
    rebalanced, rebalanced_duplicates = _deduplicate_passages(
        repartition_skewed_passages(skewed, BYTE_UNIT, length)
    )
    find_repeats = partial(_find_repeats_in_blocks, length=length)
    spans = map_groups(
        unskewed.union(rebalanced),
        "block",
        ("doc_id", "start"),
        find_repeats,
        SPAN_SCHEMA,
    )
    return merge_spans(spans.union(skewed_duplicates).union(rebalanced_duplicates))


def _remove_bytes(batch: pa.RecordBatch, spans: Spans) -> pa.RecordBatch:
    data, offsets = text_bytes(batch["text"])
    doc_offsets = offsets[spans.rows]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": spans.symbols(),
            "spans": spans.lists(),
            "kept": remove_byte_ranges(
                data, offsets, doc_offsets + spans.starts, doc_offsets + spans.stops
            ),
        }
    )


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it is in a document with a smaller id or starts earlier in the same document, overlaps
    included, so the first of a set of identical documents is preserved. Substrings never span documents and are
    matched against the original input, not the text left after removal.

    Returns one row per document: doc_id, n_bytes, n_removed, spans (the maximal removed ranges) and kept (the remaining
    bytes, which may be split mid-character). Null text is treated as empty, text shorter than `length` is unchanged,
    and long text is never truncated.

    Rows with a null id are dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    return apply_spans(
        texts, _find_repeated_spans(texts, length), _remove_bytes, schema
    )
