"""Remove repeated word sequences with suffix automata.

The reference shards are the blocks of `passages`. Each gets a suffix automaton, passages are streamed through it to
compute their matching statistics, and words covered by a match of at least the threshold length are removed.

* A shard with few duplicates processes its passages in corpus order, matching each against the preceding ones.
* A skewed shard (heavily duplicated text) is broadcast, and its reader passages are matched without a shuffle. Only the
  MAX_BROADCAST_SHARDS shards with the most reader bytes are broadcast. The rest are salted and rebuilt once per salt.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.llm.frames import (
    map_groups,
    deduplicate_by_id,
    stored,
    stored_step,
    select_texts,
)
from aquifold.llm.kernels.automaton import SuffixAutomaton
from aquifold.llm.kernels.batches import Batches, iter_text_slices
from aquifold.llm.kernels.text import (
    Words,
    lengths_to_offsets,
    text_bytes,
    remove_byte_ranges,
)
from aquifold.llm.passages import (
    READER,
    REFERENCE,
    SPAN_SCHEMA,
    SPANS_TYPE,
    WORD_UNIT,
    Spans,
    apply_spans,
    find_candidate_passages,
    windows_to_spans,
    merge_spans,
    repartition_skewed_passages,
)
from aquifold.runtime import schema_ddl

# A broadcast shard holds at most `passages.CROWDED_BLOCK_SYMBOLS` runs of windows.
MAX_BROADCAST_SHARDS = 256
READER_BYTES_PER_SALT = 1 << 20

_CORPUS_ORDER = ("role", "doc_id", "start")


def _shards(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, list[tuple[int, list[bytes]]]]]:
    """Yield each block of a sorted batch with the (role, words) of its passages."""
    rows = zip(*(batch[name].to_pylist() for name in ("block", "role", "text")))
    for block, passages in groupby(rows, itemgetter(0)):
        yield block, [(role, text.split()) for _, role, text in passages]


def _match_lengths_to_spans(
    batch: pa.RecordBatch, match_lengths: list[list[int]], window: int
) -> pa.RecordBatch:
    is_window_end = np.fromiter(chain.from_iterable(match_lengths), np.int32) >= window
    return windows_to_spans(
        batch,
        np.roll(is_window_end, 1 - window),
        lengths_to_offsets(list(map(len, match_lengths))),
        window,
    )


def _match_within_blocks(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    match_lengths = []
    for _, passages in _shards(batch):
        automaton = SuffixAutomaton()
        match_lengths += [
            (automaton.stream if role == READER else automaton.add)(words)
            for role, words in passages
        ]
    return _match_lengths_to_spans(batch, match_lengths, window)


def _build_automata(batch: pa.RecordBatch) -> pa.RecordBatch:
    automata = {}
    for block, passages in _shards(batch):
        automaton = SuffixAutomaton()
        for _, words in passages:
            automaton.add(words)
        automata[block] = cloudpickle.dumps(automaton)
    return pa.record_batch(
        {"block": list(automata), "automaton": list(automata.values())}
    )


def _match_by_broadcast(passages: DataFrame, window: int) -> DataFrame:
    references = passages.filter(F.col("role") == REFERENCE)
    automata_df = map_groups(
        references,
        "block",
        _CORPUS_ORDER,
        _build_automata,
        "block bigint, automaton binary",
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    def match_readers(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batch.sort_by("block") for batch in batches):
            match_lengths = []
            for block, readers in _shards(batch):
                automaton = cloudpickle.loads(automata.value[block])
                match_lengths += [automaton.stream(words) for _, words in readers]
            yield _match_lengths_to_spans(batch, match_lengths, window)

    return passages.filter(F.col("role") == READER).mapInArrow(
        match_readers, SPAN_SCHEMA
    )


def _salt_blocks(passages: DataFrame, reader_bytes: DataFrame) -> DataFrame:
    """Salt each block so that every sub-block has all its references and a bounded share of its readers."""
    num_salts = F.ceil(F.coalesce("bytes", F.lit(1)) / READER_BYTES_PER_SALT)
    row_salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salt = F.explode(F.when(F.col("role") == READER, row_salt).otherwise(all_salts))
    salted = passages.join(reader_bytes, "block", "left").withColumn("salt", salt)
    return salted.withColumn("block", F.xxhash64("block", "salt")).select(
        *passages.columns
    )


@stored_step
def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    unskewed, skewed = find_candidate_passages(texts, WORD_UNIT, window)
    rebalanced = repartition_skewed_passages(skewed, WORD_UNIT, window)
    readers = rebalanced.filter(F.col("role") == READER)
    reader_bytes = stored(
        readers.groupBy("block").agg(F.sum(F.octet_length("text")).alias("bytes"))
    )
    broadcast_blocks = (
        reader_bytes.orderBy(F.desc("bytes"), "block")
        .limit(MAX_BROADCAST_SHARDS)
        .collect()
    )
    is_broadcast = F.col("block").isin([row.block for row in broadcast_blocks])

    shuffled = unskewed.union(
        _salt_blocks(rebalanced.filter(~is_broadcast), reader_bytes)
    )
    spans = map_groups(
        shuffled,
        "block",
        _CORPUS_ORDER,
        partial(_match_within_blocks, window=window),
        SPAN_SCHEMA,
    )
    if broadcast_blocks:
        spans = spans.union(
            _match_by_broadcast(rebalanced.filter(is_broadcast), window)
        )
    return merge_spans(spans)


def _remove_words(batch: pa.RecordBatch, spans: Spans) -> pa.RecordBatch:
    """Remove each span with its trailing whitespace, or with its leading whitespace if it ends the text."""
    words, (data, offsets) = Words.between_spaces(batch["text"]), text_bytes(
        batch["text"]
    )
    start_word = words.offsets[spans.rows] + spans.starts
    stop_word = words.offsets[spans.rows] + spans.stops
    at_end = stop_word == words.offsets[spans.rows + 1]
    prev_word_end = np.where(
        spans.starts > 0, words.stops[start_word - 1], offsets[spans.rows]
    )
    starts = np.where(at_end, prev_word_end, words.starts[start_word])
    stops = np.where(at_end, offsets[spans.rows + 1], words.starts[stop_word - at_end])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": spans.symbols(),
            "spans": spans.lists(),
            "text": remove_byte_ranges(data, offsets, starts, stops).view(pa.string()),
        }
    )


def remove_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. An occurrence is earlier if it is in a document with a
    smaller id or starts earlier in the same document, overlaps included, so the first of a set of identical documents
    is preserved. Windows are matched against the original input, not the text left after removal.

    Returns one row per document: doc_id, n_words, n_removed, spans (the maximal removed word ranges) and text (the
    remaining words with their original whitespace). Null text becomes empty, text shorter than a window is unchanged,
    and long text is never truncated.

    Rows with a null id are dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return apply_spans(
        texts, _find_repeated_spans(texts, window), _remove_words, schema
    )


def drop_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated words as `remove_repeated_words` does, preserving all input columns.

    Documents that lose all their words are dropped. Those that lose some have `text` and, if present, `n_chars`
    updated. The rest, including null and empty texts, are unchanged. Rows with a null id are dropped, and ids are
    deduplicated.
    """

    def remove_spans(batch: pa.RecordBatch, spans: Spans) -> pa.RecordBatch:
        changed = pa.array(spans.symbols() > 0)
        text = pc.if_else(changed, _remove_words(batch, spans)["text"], batch["text"])
        return pa.record_batch({"row": batch["row"], "text": text, "changed": changed})

    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    rows = deduplicate_by_id(docs).select(
        "doc_id", passthrough, F.col("text").cast("string")
    )
    schema = f"{schema_ddl(rows.drop('doc_id'))}, changed boolean"
    cleaned = apply_spans(
        rows, _find_repeated_spans(select_texts(docs), window), remove_spans, schema
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(F.col("changed"), length).otherwise(F.col("row.n_chars"))
        )
    return (
        cleaned.filter("NOT changed OR text != ''")
        .select(row.alias("row"))
        .select("row.*")
    )
