"""Language identification with one unigram model per language over a fixed, public vocabulary of byte-level pieces.

A text's likelihood is marginalized over all segmentations, which avoids bias towards the languages a tokenizer suits
best. Pieces never cross word boundaries, so the likelihood factorizes over words, and each distinct word in a slice
is scored once. Piece probabilities are learned from all training rows by expectation-maximization (Kudo 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.kernels.arrays import group_indices_by_value
from aquifold.llm.frames import stored, select_texts
from aquifold.llm.kernels.batches import Batches, iter_text_slices
from aquifold.llm.kernels.lattice import Vocabulary, iter_lattices, extract_letter_words
from aquifold.llm.kernels.text import offsets_to_segment_ids
from aquifold.llm.vocabularies import read_bpe_tokens
from aquifold.runtime import collect_at_most, create_local_table

UNDETERMINED_LANG = "und"
# Limits the size of the model, which stores one probability per piece and language.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is distributed uniformly, so no piece has zero probability.
_SMOOTHING = 0.01
_SLICE_BYTES = 4 << 20
_LATTICE_LANGUAGES = 8


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language_id, rows in group_indices_by_value(batch["language"].to_numpy()):
            for text_slice in iter_text_slices([batch.take(rows)], _SLICE_BYTES):
                words, word_ids = extract_letter_words(text_slice["text"]).distinct()
                language_ids = np.full(len(words), language_id, np.int32)
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "word": words,
                        "count": np.bincount(word_ids),
                    }
                )


def _compute_expected_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> np.ndarray:
    """Run the E-step over each language's distinct words. Each task emits at most one row per piece and language."""

    def compute_partition_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(weights)
        for batch in batches:
            for language_id, rows in group_indices_by_value(
                batch["language"].to_numpy()
            ):
                language_weights = np.ascontiguousarray(weights[:, language_id])
                word_counts = batch["count"].to_numpy()[rows]
                for word_indices, lattice in iter_lattices(
                    vocabulary, batch["word"].take(rows)
                ):
                    counts[:, language_id] += lattice.expected_counts(
                        language_weights, word_counts[word_indices]
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    totals = (
        word_counts_df.mapInArrow(compute_partition_counts, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros_like(weights)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `probabilities` has shape (pieces, languages), with languages in alphabetical order."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text's words under each language."""
        words = extract_letter_words(texts)
        weights = self.vocabulary.weights(self.probabilities)
        (distinct_words, word_ids), text_ids = words.distinct(), offsets_to_segment_ids(
            words.offsets
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(self.languages), _LATTICE_LANGUAGES):
            block_weights = np.ascontiguousarray(
                weights[:, start : start + _LATTICE_LANGUAGES]
            )
            word_scores = np.empty((block_weights.shape[1], len(distinct_words)))
            for word_indices, lattice in iter_lattices(self.vocabulary, distinct_words):
                word_scores[:, word_indices] = lattice.log_likelihoods(block_weights).T
            for language_id, scores in enumerate(word_scores, start):
                totals[:, language_id] = np.bincount(
                    text_ids, scores.take(word_ids), len(texts)
                )
        return totals

    def identify(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield (doc_id, lang_pred, score) predictions for batches of (doc_id, text); see `identify_languages`."""
        labels = pa.array([*self.languages, UNDETERMINED_LANG])
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            log_joint = self.log_likelihoods(batch["text"]) + np.log(self.priors)
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = np.asarray(
                pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
            )
            predictions = labels.take(
                np.where(has_letter, log_joint.argmax(axis=1), len(self.languages))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": posterior * has_letter,
                }
            )


def fit_language_model(
    docs: DataFrame, pieces: str = "byte_bpe_multi_50k.tiktoken", iterations: int = 3
) -> LanguageModel:
    """Train a model on all (doc_id, text, lang) rows with a non-null id and language, deduplicated by id.

    `pieces` is the path to a tokenizer's rank file. Raises an error if there are more than MAX_LANGUAGES languages.
    """
    labeled_df = select_texts(docs, "lang").filter(F.col("lang").isNotNull())
    doc_counts = dict(
        sorted(
            collect_at_most(
                labeled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    language_ids_df = create_local_table(
        docs.sparkSession, enumerate(doc_counts), "language int, lang string"
    )
    texts_df = labeled_df.join(F.broadcast(language_ids_df), "lang").select(
        "language", "text"
    )
    grouped_counts = texts_df.mapInArrow(
        _count_words, "language int, word binary, count bigint"
    ).groupBy("language", "word")
    word_counts_df = stored(
        grouped_counts.agg(F.sum("count").alias("count")).sortWithinPartitions(
            "language"
        )
    )

    vocabulary = Vocabulary(read_bpe_tokens(pieces))
    probabilities = uniform = np.full(
        (len(vocabulary.pieces), len(doc_counts)), 1 / len(vocabulary.pieces)
    )
    for _ in range(iterations):
        counts = (
            _compute_expected_counts(
                word_counts_df, vocabulary, vocabulary.weights(probabilities)
            )
            + uniform
        )
        probabilities = (1 - _SMOOTHING) * counts / counts.sum(
            axis=0
        ) + _SMOOTHING * uniform
    return LanguageModel(
        vocabulary,
        tuple(doc_counts),
        np.array([*doc_counts.values()]) / sum(doc_counts.values()),
        probabilities,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) with each document's most likely language and its posterior probability.

    Predictions use only the text, which is never truncated. Ties are broken alphabetically. Texts that are null or
    contain no letters get `und` and a score of 0, as do all texts if the model has no languages. Rows with a null id
    are dropped, rows are deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    texts_df = select_texts(docs)
    if not model.languages:
        return texts_df.select(
            "doc_id",
            F.lit(UNDETERMINED_LANG).alias("lang_pred"),
            F.lit(0.0).alias("score"),
        )
    return texts_df.mapInArrow(
        model.identify, "doc_id bigint, lang_pred string, score double"
    )
