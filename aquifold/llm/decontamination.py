"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into overlapping passages, represented as TF-IDF vectors over the benchmark vocabulary
with document frequencies from all corpus passages. A randomised SVD (Halko et al. 2011) of all item and corpus
passages defines the latent space: Spark multiplies the passages by a tall-and-skinny matrix, and only a matrix of that
size is collected. Each corpus passage is then projected into the space. Those with high cosine similarity to an item
passage are verified by word-level longest common subsequence, by the item's answer and by long exact matches.

Cosine similarity alone would miss short items, which are outweighed by the surrounding words, especially in large
benchmarks. Passages that share a word trigram are therefore also verified regardless of similarity, which guarantees
that verbatim copies are found.

The whole benchmark shares one latent space. Chunks (`lots`) only partition the search, and all are searched in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aquifold.kernels.arrays import coalesce_arrays
from aquifold.llm.frames import (
    corpus_settings,
    interim_tables,
    stored,
    total_text_bytes,
    select_texts,
    exclude_doc_ids,
)
from aquifold.llm.kernels import latent
from aquifold.llm.kernels.batches import Batches, iter_text_slices
from aquifold.llm.kernels.latent import PASSAGE_WORDS, PASSAGE_STRIDE, Passages
from aquifold.llm.kernels.text import (
    Words,
    build_binary_array,
    count_values,
    text_bytes,
)
from aquifold.operators.rows import union_all
from aquifold.sources import shelves

# Approximate size of a benchmark chunk. A task holds one chunk in memory at a time.
LOT_BYTES = 1 << 20
# The benchmark vocabulary is broadcast with its weights; exceeding this size raises an error.
MAX_WORDS = 4_000_000

_OVERSAMPLING = 16
# Below this word count, similarity to a containing passage scales with sqrt(length), so the threshold does too.
_FILLING_WORDS = 24
_SEED_WORDS = 3
# Must be at most PASSAGE_STRIDE + 1, so that a quotation fits within one passage wherever it starts.
_QUOTED_WORDS = 13
_CLOSING_WORDS = 4
_ANSWER_REACH = 128
_PASSAGES_AT_ONCE = 512
_PAIRS_AT_ONCE = 4096
_ITEM_PASSAGES_AT_ONCE = 4096

_MATCH = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "first_word": pa.int64(),
        "latent": pa.bool_(),
        "trigram": pa.bool_(),
    }
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """A passage is a candidate if its latent cosine similarity to an item passage reaches `min_cosine` or they share a
    word trigram. It is confirmed if the document contains `min_overlap` of the item passage's words in order, or
    `min_paraphrase_overlap` of them with the item's answer nearby. At least `min_words` words must match, and the
    document must cover the same fraction of the passage's TF-IDF weight. An exact match of 13 consecutive item words
    confirms a candidate regardless of overlap.

    If the benchmark vocabulary exceeds `dimensions`, some words share a dimension (feature hashing, Weinberger et al.
    2009) but remain distinct during verification. With `trigrams` disabled, only cosine similarity generates candidates.
    """

    rank: int = 128
    dimensions: int = 1 << 15
    trigrams: bool = True
    min_cosine: float = 0.5
    min_overlap: float = 0.6
    min_paraphrase_overlap: float = 0.4
    min_words: int = 6


def _materialize_passages(
    texts: DataFrame, vocabulary: np.ndarray, dimensions: np.ndarray
) -> tuple[DataFrame, np.ndarray, int]:
    """Compute one row per passage, the number of passages containing each term, and the passage count in one pass.

    Each row has the dimension indices of its words as `terms`, and a uniform `weight` that sums to 1 over all rows.
    """
    num_terms = len(vocabulary) + 1
    schema = pa.schema(
        {"terms": pa.binary(), "term": pa.int64(), "holders": pa.int64()}
    )

    def extract_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_terms, np.int64)
        for batch in iter_text_slices(batches):
            if count := len(passages := Passages.of(batch["text"], vocabulary)):
                doc_freqs += np.append(
                    latent.holders(matrix := passages.matrix(), num_terms)[:-1], count
                )
                terms = build_binary_array(
                    dimensions[matrix].ravel(), 4 * PASSAGE_WORDS * np.arange(count + 1)
                )
                yield pa.record_batch(
                    [terms, *[pa.nulls(count, pa.int64())] * 2], schema=schema
                )
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            [pa.nulls(len(seen_terms), pa.binary()), seen_terms, doc_freqs[seen_terms]],
            schema=schema,
        )

    passages_and_freqs = stored(
        texts.select("text").mapInArrow(extract_passages, from_arrow_schema(schema))
    )
    totals = (
        passages_and_freqs.dropna(subset="term")
        .groupBy("term")
        .sum("holders")
        .toArrow()
    )
    doc_freqs = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_terms)
    rows = passages_and_freqs.dropna(subset="terms").select(
        "terms", F.lit(1 / max(int(doc_freqs[-1]), 1)).alias("weight")
    )
    return rows, doc_freqs[:-1], int(doc_freqs[-1])


def _compute_idf(holders: np.ndarray, num_passages: int) -> np.ndarray:
    """Compute smoothed IDF weights from document frequencies (`holders`), appending a 0 for the padding term."""
    return np.append(np.log1p((1 + num_passages) / (1 + holders)), 0)


def _aggregate_passage_matrix(
    rows: DataFrame,
    idf: np.ndarray,
    projection: np.ndarray,
    accumulate: Callable,
    height: int,
) -> np.ndarray:
    """Reduce passage batches with `accumulate` into a matrix as wide as `projection`. Spark sums it column by column."""
    term_vectors = (idf[:, None] * projection).astype(np.float32)

    def multiply_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, term_vectors.shape[1]))
        for batch in batches:
            matrix = (
                text_bytes(batch["terms"])[0].view(np.int32).reshape(-1, PASSAGE_WORDS)
            )
            accumulate(total, matrix, batch["weight"].to_numpy(), term_vectors)
        yield pa.record_batch(
            {
                "column": np.arange(total.shape[1]),
                "values": [column.tobytes() for column in total.T],
            }
        )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(height)
        for batch in batches:
            total += (
                text_bytes(batch["values"])[0]
                .view(np.float64)
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch(
            {"column": batch["column"][:1], "values": [total.tobytes()]}
        )

    schema = "column bigint, values binary"
    columns = (
        rows.mapInArrow(multiply_partition, schema)
        .groupBy("column")
        .applyInArrow(sum_partials, schema)
        .collect()
    )
    return np.column_stack([np.frombuffer(values) for _, values in sorted(columns)])


def right_singular_vectors(rows: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Compute the leading right singular vectors of the passage TF-IDF matrix, as columns, in two passes.

    The first pass finds a basis that approximately spans them, and the second decomposes the matrix in that basis.
    """
    random_projection = np.random.default_rng(0).standard_normal(
        (len(idf), min(rank + _OVERSAMPLING, len(idf)))
    )
    basis = np.linalg.qr(
        idf[:, None]
        * _aggregate_passage_matrix(
            rows, idf, random_projection, latent.add_gram_product, len(idf)
        )
    ).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        _aggregate_passage_matrix(
            rows, idf, basis, latent.add_projected_gram, basis.shape[1]
        )
    )
    return (
        basis @ eigenvectors[:, eigenvalues > 1e-9 * eigenvalues[-1]][:, ::-1][:, :rank]
    )


class _LatentSpace(NamedTuple):
    """The hashed benchmark vocabulary, each word's IDF weight and dimension, and each dimension's weighted vector."""

    vocabulary: np.ndarray
    idf: np.ndarray
    dimensions: np.ndarray
    term_vectors: np.ndarray

    def fold_in(self, matrix: np.ndarray) -> np.ndarray:
        """Project rows of term ids to unit vectors in the latent space."""
        return latent.normalize_rows(
            latent.project(self.dimensions[matrix], self.term_vectors)
        )


def _collect_benchmark_vocabulary(items: DataFrame) -> np.ndarray:
    def hash_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                {
                    "word": count_values(Words.normalised(batch["text"]).hashes())[
                        0
                    ].view(np.int64)
                }
            )

    item_texts = items.select(F.concat_ws(" ", "text", "answer").alias("text"))
    word_hashes = (
        item_texts.mapInArrow(hash_words, "word bigint")
        .distinct()
        .limit(MAX_WORDS + 1)
        .toArrow()
    )
    if len(word_hashes) > MAX_WORDS:
        raise ValueError(
            f"expected at most {MAX_WORDS} different words in a benchmark; search for its parts in turn"
        )
    return np.sort(word_hashes["word"].to_numpy().view(np.uint64))


def _fit_latent_space(
    items: DataFrame, texts: DataFrame, settings: DecontaminationSettings
) -> _LatentSpace | None:
    """Fit the space, or return None if the items have no words. Items get the corpus's total weight to stay separable."""
    vocabulary = _collect_benchmark_vocabulary(items)
    num_dimensions = min(len(vocabulary), settings.dimensions)
    dimensions = np.append(
        np.arange(len(vocabulary)) % settings.dimensions, num_dimensions
    ).astype(np.int32)
    with interim_tables():
        item_passages, _, num_item_passages = _materialize_passages(
            items, vocabulary, dimensions
        )
        if not num_item_passages:
            return None
        corpus_passages, doc_freqs, num_passages = _materialize_passages(
            texts, vocabulary, dimensions
        )
        weights = _compute_idf(np.bincount(dimensions[:-1], doc_freqs), num_passages)
        term_vectors = weights[:, None] * right_singular_vectors(
            corpus_passages.union(item_passages), weights, settings.rank
        )
    return _LatentSpace(
        vocabulary,
        _compute_idf(doc_freqs, num_passages),
        dimensions,
        term_vectors.astype(np.float32),
    )


class _PassageBatch(NamedTuple):
    """The term matrix and latent vectors of consecutive passages, starting at index `begin`."""

    begin: int
    matrix: np.ndarray
    vectors: np.ndarray


class _BenchmarkChunk:
    """A chunk of benchmark items, indexed for searching within a task."""

    def __init__(
        self,
        items: pa.RecordBatch,
        space: _LatentSpace,
        settings: DecontaminationSettings,
    ) -> None:
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        self._passages, self._answers = (
            Passages.of(items[name], space.vocabulary) for name in ("text", "answer")
        )
        self._terms, self._lengths = self._passages.matrix(), self._passages.lengths()
        self._vectors, self._weights = (
            space.fold_in(self._terms),
            space.idf[self._terms],
        )
        self._min_cosines = np.float32(
            settings.min_cosine * np.sqrt(np.minimum(self._lengths / _FILLING_WORDS, 1))
        )
        ngram_size = max(min(_SEED_WORDS, settings.min_words), 1)
        padding_id = self._passages.blank
        self._seeds = {
            item_start: latent.NgramIndex(
                self._terms[item_start : item_start + _ITEM_PASSAGES_AT_ONCE],
                ngram_size,
                padding_id,
            )
            for item_start in range(0, len(self._terms), _ITEM_PASSAGES_AT_ONCE)
        }

    def _close_pairs(
        self, passage_batches: list[_PassageBatch]
    ) -> Iterator[np.ndarray]:
        for corpus_start, matrix, vectors in passage_batches:
            for item_start, ngram_index in self._seeds.items():
                cosines = (
                    vectors
                    @ self._vectors[item_start : item_start + _ITEM_PASSAGES_AT_ONCE].T
                )
                shares_ngram = (
                    ngram_index.shared(matrix)
                    if self._settings.trigrams
                    else np.zeros(cosines.shape, dtype=bool)
                )
                candidates = np.flatnonzero(
                    (
                        cosines
                        >= self._min_cosines[
                            item_start : item_start + _ITEM_PASSAGES_AT_ONCE
                        ]
                    )
                    | shares_ngram
                )
                for offset in range(0, len(candidates), _PAIRS_AT_ONCE):
                    rows, columns = np.divmod(
                        indices := candidates[offset : offset + _PAIRS_AT_ONCE],
                        cosines.shape[1],
                    )
                    yield np.rec.fromarrays(
                        [
                            corpus_start + rows,
                            item_start + columns,
                            cosines.take(indices),
                            shares_ngram.take(indices),
                        ]
                    )

    def _candidates(
        self, passage_batches: list[_PassageBatch]
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of corpus passage indices, item passage indices, cosines and shared-trigram flags."""
        for pairs in coalesce_arrays(
            self._close_pairs(passage_batches), _PAIRS_AT_ONCE
        ):
            yield [np.array(pairs[field]) for field in pairs.dtype.names]

    def _answer(self, item: int) -> np.ndarray:
        explicit_answer = self._answers.whole_text(item)
        return (
            explicit_answer
            if len(explicit_answer)
            else self._passages.whole_text(item)[-_CLOSING_WORDS:]
        )

    def confirmed(
        self,
        passages: Passages,
        passage_batches: list[_PassageBatch],
        doc_ids: list[int],
    ) -> Iterator[tuple]:
        """Verify the candidate pairs and yield confirmed matches as tuples following the _MATCH schema."""
        settings = self._settings
        overlap_threshold = min(settings.min_overlap, settings.min_paraphrase_overlap)
        for corpus_rows, item_rows, cosines, shares_ngram in self._candidates(
            passage_batches
        ):
            context = passages.matrix(corpus_rows, PASSAGE_STRIDE)
            terms = self._terms[item_rows]
            is_present = latent.isin_by_row(terms, context, passages.blank)
            weights = self._weights[item_rows]
            is_quoted = is_present.sum(axis=1) >= _QUOTED_WORDS
            term_matches = (
                np.where(is_present[is_quoted], terms[is_quoted], -1)[:, :, None]
                == context[is_quoted][:, None, :]
            )
            is_quoted[is_quoted] = latent.has_common_run(term_matches, _QUOTED_WORDS)
            weighted_overlaps = (weights * is_present).sum(axis=1) / weights.sum(axis=1)
            for pair in np.flatnonzero(
                is_quoted | (weighted_overlaps >= overlap_threshold)
            ):
                length = self._lengths[item_rows[pair]]
                item = self._passages.texts[item_rows[pair]]
                lcs_length = latent.lcs_length(
                    terms[pair, :length].tolist(), context[pair].tolist()
                )
                overlap = min(lcs_length / length, weighted_overlaps[pair])
                if lcs_length < settings.min_words or (
                    overlap < overlap_threshold and not is_quoted[pair]
                ):
                    continue
                answer_found = latent.contains_phrase(
                    passages.matrix(corpus_rows[[pair]], _ANSWER_REACH)[0],
                    self._answer(item),
                )
                if is_quoted[pair] or answer_found or overlap >= settings.min_overlap:
                    doc_index = passages.texts[corpus_rows[pair]]
                    first_word = (
                        passages.starts[corpus_rows[pair]] - passages.offsets[doc_index]
                    )
                    match = (
                        self._item_ids[item],
                        overlap,
                        answer_found,
                        float(cosines[pair]),
                        first_word,
                    )
                    found_by_flags = (
                        cosines[pair] >= self._min_cosines[item_rows[pair]],
                        shares_ngram[pair],
                    )
                    yield doc_ids[doc_index], *match, *map(bool, found_by_flags)


def _search(
    texts: DataFrame,
    lots: Callable[[], Iterable[pa.RecordBatch]],
    space: _LatentSpace,
    settings: DecontaminationSettings,
) -> DataFrame:
    """Search the texts in one pass. Each slice is projected once, then compared with every benchmark chunk in `lots`."""

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        cached_items, chunk = None, None
        for batch in iter_text_slices(batches):
            passages, doc_ids = (
                Passages.of(batch["text"], space.vocabulary),
                batch["doc_id"].to_pylist(),
            )
            starts = range(0, len(passages), _PASSAGES_AT_ONCE)
            matrices = (
                passages.matrix(slice(start, start + _PASSAGES_AT_ONCE))
                for start in starts
            )
            passage_batches = [
                _PassageBatch(start, matrix, space.fold_in(matrix))
                for start, matrix in zip(starts, matrices)
            ]
            for items in lots():
                if items is not cached_items:
                    cached_items = items
                    chunk = _BenchmarkChunk(items, space, settings)
                matches = chunk.confirmed(passages, passage_batches, doc_ids)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_MATCH.names, match)) for match in matches], _MATCH
                )

    return stored(texts.mapInArrow(search_partition, from_arrow_schema(_MATCH)))


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Find all matches. Tasks read chunks from shared storage; if they cannot, or there is only one, each is broadcast."""
    spark = texts.sparkSession
    answer = (
        (F.col("answer") if "answer" in benchmark.columns else F.lit(None))
        .cast("string")
        .alias("answer")
    )
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text", answer)
        .where(F.col("text").isNotNull())
        .distinct()
    )
    with corpus_settings(spark):
        if (space := _fit_latent_space(items, texts, settings)) is None:
            return spark.createDataFrame(_MATCH.empty_table())

    chunk_ids = range(
        total_text_bytes(items.select(F.concat_ws(" ", "text", "answer").alias("text")))
        // LOT_BYTES
        + 1
    )
    chunked_items = items.withColumn(
        "lot", F.pmod(F.xxhash64(*items.columns), len(chunk_ids))
    )
    if len(chunk_ids) == 1 or not shelves.tasks_can_read(spark):
        collected = (
            chunked_items.where(F.col("lot") == chunk_id)
            .toArrow()
            .combine_chunks()
            .to_batches()
            for chunk_id in chunk_ids
        )
        return union_all(
            _search(texts, chunk.copy, space, settings) for chunk in collected if chunk
        )
    _, range_index = shelves.write_with_range_index(
        chunked_items.repartitionByRange(len(chunk_ids), "lot"), ["lot"]
    )

    def read_chunks() -> Iterator[pa.RecordBatch]:
        return (
            pa.concat_batches(chunk)
            for chunk_id in chunk_ids
            if (chunk := list(range_index.read({"lot": (chunk_id, chunk_id)})))
        )

    return _search(texts, read_chunks, space, settings)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Flag each document that contains a passage of a benchmark item (item_id, text and optionally answer).

    Matching ignores case and punctuation. An item without an answer is treated as a completion task, with its last four
    words as the answer. Returns (doc_id, contaminated, item_id, overlap, answer_found, cosine, first_word, found_by).
    Columns after `contaminated` describe the best match, or are null if there is none; overlap ties go to the smaller
    item_id. `found_by` records which retrieval method produced any match for the document: `latent`, `trigram` or `both`.

    A complete item, or any 13 consecutive words of one, is always detected. A paraphrase that shares no word trigram
    with the item is detected only if it is close in the latent space.

    Null and empty texts are clean, and long texts are searched in full. Items that are null or shorter than `min_words`
    never match, duplicate items count once, and an empty benchmark leaves all documents clean. Documents without an id
    are dropped, duplicate ids count once, other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(docs)
    sort_key = F.struct(
        -F.col("overlap"),
        "item_id",
        ~F.col("answer_found"),
        -F.col("cosine"),
        "first_word",
    )
    best_match = F.min_by(F.struct(*_MATCH.names[1:-2]), sort_key).alias("best")
    by_cosine = F.bool_or("latent")
    by_trigram = F.bool_or("trigram")
    found_by = (
        F.when(by_cosine & by_trigram, "both")
        .when(by_cosine, "latent")
        .otherwise("trigram")
        .alias("found_by")
    )
    matches = (
        _find_matches(texts, benchmark, settings)
        .groupBy("doc_id")
        .agg(best_match, found_by)
    )
    joined = texts.select("doc_id").join(matches, "doc_id", "left")
    return joined.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), "best.*", "found_by"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the documents not flagged by `find_contamination`, preserving all columns.

    Rows without an id are dropped, and duplicate ids count once.
    """
    return exclude_doc_ids(
        docs, find_contamination(docs, benchmark).where("contaminated")
    )
