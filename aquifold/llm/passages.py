"""Co-locate the passages of a corpus that may share a window of words or bytes.

A corpus-wide index does not fit in one task, and comparing all pairs of shards is quadratic. However, identical windows
have the same anchor: their minimum n-gram (minimizer). Windows with a unique anchor are dropped, and the rest are
extracted and routed to a block keyed by the position of the anchor's first occurrence. All copies of a window end up in
the same block, and a long repeat stays contiguous because the first occurrences of its anchors are adjacent.

A very frequent anchor would skew its block. Its passages are marked CROWDED and go through the same steps again, with
each full window as its own anchor.

Hashes are used only for routing. Consumers of a block compare the actual texts, so nothing is removed on a hash alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.kernels.arrays import find_run_starts
from aquifold.llm.fingerprints import find_duplicate_fingerprints
from aquifold.llm.frames import (
    broadcast_join_if_small,
    stored,
    stored_step,
    total_text_bytes,
)
from aquifold.llm.kernels.anchors import find_anchor_runs
from aquifold.llm.kernels.batches import (
    Batches,
    build_list_array,
    flatten_list_array,
    iter_text_slices,
)
from aquifold.llm.kernels.text import (
    Words,
    extract_byte_ranges,
    find_marked_runs,
    lengths_to_offsets,
    offsets_to_segment_ids,
    text_bytes,
)
from aquifold.runtime import repartition_by_keys

# An anchor with more runs than this is treated as a skewed key and marked CROWDED.
MAX_COPIES = 16
# A block covers the anchors that first occur within a range of this many symbols in one document.
BLOCK_SYMBOLS = 2048
CROWDED_BLOCK_SYMBOLS = 128

# A passage's role in its block: REFERENCE may contain first occurrences, READER has none, CROWDED awaits repartitioning.
REFERENCE, READER, CROWDED = range(3)

SPAN_SCHEMA = "doc_id bigint, start int, stop int"
SPANS_TYPE = "array<struct<start: int, stop: int>>"

_RUN_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("first", "<i4"),
        ("windows", "<i4"),
    ]
)


@dataclass(frozen=True)
class SymbolUnit:
    """The unit of a window. Defines how to convert texts to symbols with offsets, and how to slice them by symbol."""

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    cut: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Array]
    usual_bytes: int


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_spaces(texts)
    return words.hashes(), words.offsets


def _slice_words(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    words = Words.between_spaces(texts)
    row_offsets = words.offsets[rows]
    return extract_byte_ranges(
        words.data,
        words.starts[row_offsets + starts],
        words.stops[row_offsets + stops - 1],
    )


def _slice_bytes(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    data, offsets = text_bytes(texts)
    return extract_byte_ranges(data, offsets[rows] + starts, offsets[rows] + stops)


WORD_UNIT = SymbolUnit(_hash_words, _slice_words, usual_bytes=5)
BYTE_UNIT = SymbolUnit(text_bytes, _slice_bytes, usual_bytes=1)


def _find_repeated_runs(
    pieces: DataFrame, unit: SymbolUnit, window: int, gram: int
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> np.ndarray:
        keys, rows, run_starts, window_counts = find_anchor_runs(
            *unit.symbols(batch["text"]), window, gram
        )
        piece_keys = [batch[name].to_numpy()[rows] for name in ("doc_id", "start")]
        return np.rec.fromarrays(
            [keys, *piece_keys, run_starts, window_counts], _RUN_DTYPE
        )

    estimated_runs = (
        total_text_bytes(pieces) / unit.usual_bytes * 2 / (window - gram + 2)
    )
    return find_duplicate_fingerprints(
        pieces, fingerprint_batch, _RUN_DTYPE, estimated_runs
    )


def _extract_passages(
    batch: pa.RecordBatch, unit: SymbolUnit, window: int
) -> pa.RecordBatch:
    """Merge adjacent runs with the same block and role into passages. CROWDED runs stay separate so duplicates match."""
    runs, offsets = flatten_list_array(batch["runs"])
    starts, window_counts, block, role = (field.to_numpy() for field in runs.flatten())
    row = offsets_to_segment_ids(offsets)
    cumulative_gaps = starts - lengths_to_offsets(window_counts)[:-1]
    group_starts = find_run_starts(
        row, block, role, cumulative_gaps, np.cumsum(role == CROWDED)
    )
    row = row[group_starts]
    starts = starts[group_starts]
    stops = starts + np.add.reduceat(window_counts, group_starts) + window - 1
    return pa.record_batch(
        {
            "block": block[group_starts],
            "role": role[group_starts],
            "doc_id": batch["doc_id"].take(row),
            "start": batch["start"].to_numpy()[row] + starts,
            "text": unit.cut(batch["text"], row, starts, stops),
        }
    )


@stored_step
def _route_passages(
    pieces: DataFrame,
    unit: SymbolUnit,
    window: int,
    gram: int,
    role: Column,
    block_symbols: int,
) -> DataFrame:
    """Assign passages to blocks. `role` may reference a run's `place` and its anchor's `earliest` and `copies` columns."""
    position = F.struct("doc_id", (F.col("start") + F.col("first")).alias("symbol"))
    runs = _find_repeated_runs(pieces, unit, window, gram).withColumn("place", position)
    anchor_stats = stored(
        runs.groupBy("key").agg(
            F.count("*").alias("copies"), F.min("place").alias("earliest")
        )
    )

    block = F.xxhash64(
        "earliest.doc_id", F.floor(F.col("earliest.symbol") / block_symbols)
    )
    run = F.struct("first", "windows", block.alias("block"), role.alias("role"))
    routed = (
        runs.join(anchor_stats, "key")
        .select("doc_id", "start", run.alias("run"))
        .repartition("doc_id", "start")
    )
    runs_by_piece = routed.groupBy("doc_id", "start").agg(
        F.sort_array(F.collect_list("run")).alias("runs")
    )

    def extract_from_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _extract_passages(batch, unit, window)
            for batch in iter_text_slices(batches)
        )

    schema = "block bigint, role int, doc_id bigint, start int, text binary"
    return pieces.join(runs_by_piece, ["doc_id", "start"]).mapInArrow(
        extract_from_batches, schema
    )


def find_candidate_passages(
    texts: DataFrame, unit: SymbolUnit, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the passages of (doc_id, text) that may contain a repeated window, as (assigned, skewed) DataFrames.

    Both have columns (block, role, doc_id, start, text), with `start` measured in symbols. Every duplicated window is
    in exactly one passage. A block has at most MAX_COPIES runs for each of BLOCK_SYMBOLS anchors.
    """
    if window < 1:
        raise ValueError("a window must hold at least one symbol")
    pieces = texts.select("doc_id", F.lit(0).alias("start"), "text")
    role = F.when(F.col("copies") > MAX_COPIES, CROWDED).otherwise(REFERENCE)
    # Shorter n-grams would match by chance, and longer ones would need more anchors.
    gram = max(2 * window // 5, 1)
    passages = _route_passages(pieces, unit, window, gram, role, BLOCK_SYMBOLS)
    return passages.filter(F.col("role") != CROWDED), passages.filter(
        F.col("role") == CROWDED
    )


def repartition_skewed_passages(
    skewed_passages: DataFrame, unit: SymbolUnit, window: int
) -> DataFrame:
    """Split skewed passages again, routing each window to the block of its own first occurrence.

    A block has at most CROWDED_BLOCK_SYMBOLS REFERENCE passages. It can have any number of READER passages, which are
    independent of each other.
    """
    if skewed_passages.isEmpty():
        return skewed_passages
    pieces = repartition_by_keys(
        skewed_passages.select("doc_id", "start", "text"), "doc_id", "start"
    )
    role = F.when(F.col("place") == F.col("earliest"), REFERENCE).otherwise(READER)
    return _route_passages(pieces, unit, window, window, role, CROWDED_BLOCK_SYMBOLS)


def windows_to_spans(
    passages: pa.RecordBatch, is_repeated: np.ndarray, offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return SPAN_SCHEMA rows for the windows whose starts `is_repeated` marks in the concatenated passages."""
    starts, stops = find_marked_runs(is_repeated, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    shift = passages["start"].to_numpy()[row] - offsets[row]
    starts = (starts + shift).astype(np.int32)
    stops = (stops + shift + window - 1).astype(np.int32)
    return pa.record_batch(
        {"doc_id": passages["doc_id"].take(row), "start": starts, "stop": stops}
    )


@dataclass(frozen=True)
class Spans:
    """Sorted symbol spans, each with the row index of its document."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    documents: int

    @classmethod
    def of(cls, span_lists: pa.ListArray) -> Spans:
        """Build from one sorted list of spans per document."""
        spans, offsets = flatten_list_array(span_lists)
        return cls(
            offsets_to_segment_ids(offsets),
            *(field.to_numpy() for field in spans.flatten()),
            len(span_lists),
        )

    def merged(self) -> Spans:
        """Merge overlapping or adjacent spans within each document."""
        running_max_stop = np.maximum.accumulate(
            np.concatenate([[-1], (self.rows << 32) + self.stops])
        )
        group_starts = np.flatnonzero(
            (self.rows << 32) + self.starts > running_max_stop[:-1]
        )
        return Spans(
            self.rows[group_starts],
            self.starts[group_starts],
            np.maximum.reduceat(self.stops, group_starts),
            self.documents,
        )

    def symbols(self) -> np.ndarray:
        """Return the number of symbols covered by each document's spans."""
        return np.bincount(self.rows, self.stops - self.starts, self.documents).astype(
            np.int64
        )

    def lists(self) -> pa.ListArray:
        """Return each document's spans as SPANS_TYPE."""
        spans = pa.StructArray.from_arrays([self.starts, self.stops], ["start", "stop"])
        return build_list_array(
            spans, np.searchsorted(self.rows, np.arange(self.documents + 1))
        )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Aggregate SPAN_SCHEMA rows into (doc_id, spans), merging overlapping or adjacent spans."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )

    def merge_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            batch.set_column(1, "spans", Spans.of(batch["spans"]).merged().lists())
            for batch in batches
        )

    return spans_by_doc.mapInArrow(merge_batches, f"doc_id bigint, spans {SPANS_TYPE}")


def apply_spans(
    texts: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[pa.RecordBatch, Spans], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `remove_fn` to every document in `texts`, with its spans from the materialised output of `merge_spans`."""

    def apply_to_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            remove_fn(batch, Spans.of(batch["spans"]))
            for batch in iter_text_slices(batches)
        )

    return broadcast_join_if_small(texts, spans, "doc_id", "left").mapInArrow(
        apply_to_batches, schema
    )
