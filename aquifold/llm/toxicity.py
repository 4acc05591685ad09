"""Score toxicity with a k-nearest-neighbour classifier over TF-IDF cosine similarity.

Every word and word stem is a feature, weighted by its log term frequency and its inverse document frequency in the
whole corpus. With these weights alone, a text's nearest examples would share its topic regardless of tone, so terms
that discriminate between the labels (Yang and Pedersen 1997) are boosted. Neighbours vote with weights that decrease
with distance, and Platt scaling (Platt 1999), fitted to the examples' leave-one-out votes, converts the votes into a
probability.

The examples' vocabulary is broadcast with their index. Out-of-vocabulary (OOV) terms only affect a text's vector norm,
so they are counted and weighted in Spark, and the cosines are rescaled by that norm after the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.llm.frames import (
    corpus_settings,
    interim_tables,
    shipped,
    stored,
    stored_step,
    select_texts,
    exclude_doc_ids,
)
from aquifold.llm.kernels.batches import (
    Batches,
    build_list_array,
    flatten_list_array,
    release_memory,
    iter_text_slices,
)
from aquifold.llm.kernels.block_max import BlockMaxIndex, SparseVectors
from aquifold.llm.kernels.text import (
    Words,
    count_values,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from aquifold.operators.joins import lookup_join

_STEM_BYTES = 5
# A discriminative term must be at least this many times as common in toxic examples as in non-toxic ones.
_MIN_LIFT = 4
_MIN_LOG_LIKELIHOOD_RATIO = 3  # Number of nearest examples returned as evidence.
_NEIGHBOURS_TYPE = "array<struct<example_id: bigint, toxic: int, cosine: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier settings. The weight of each discriminative term is multiplied by `emphasis`.

    The classifier is trained on a sample of the labelled texts, capped by `examples_per_label` and `bytes_per_label`.
    """

    neighbours: int = 15
    emphasis: float = 8.0
    examples_per_label: int = 4096
    bytes_per_label: int = 32 << 20


class _TermCounts(NamedTuple):
    """Sparse term counts in COO format: the distinct term `hashes`, plus (text index, term index, count) entries."""

    hashes: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TermCounts:
        """Count each text's terms: its lowercased words, plus the first `_STEM_BYTES` bytes of every longer word."""
        words = Words.normalised(texts)
        text_ids = offsets_to_segment_ids(words.offsets)
        has_stem = words.stops - words.starts > _STEM_BYTES
        stems = replace(
            words,
            starts=words.starts[has_stem],
            stops=words.starts[has_stem] + _STEM_BYTES,
        )
        encoded = pc.dictionary_encode(
            np.concatenate([words.hashes(), stems.hashes()]).view(np.int64)
        )
        pairs, counts = count_values(
            np.concatenate([text_ids, text_ids[has_stem]]) << 32
            | encoded.indices.to_numpy()
        )
        return cls(
            encoded.dictionary.to_numpy(), pairs >> 32, pairs & 0xFFFFFFFF, counts
        )

    def places(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the index of each entry's term in a sorted, non-empty vocabulary, or -1 if it is absent."""
        order = np.argsort(self.hashes)
        indices = np.empty(len(self.hashes), np.int32)
        indices[order] = np.searchsorted(vocabulary, self.hashes[order])
        return np.where(
            vocabulary.take(indices, mode="clip") == self.hashes, indices, -1
        )[self.terms]


def _count_vectorize(vocabulary: np.ndarray, texts: pa.Array) -> SparseVectors:
    term_counts = _TermCounts.of(texts)
    in_vocab = (indices := term_counts.places(vocabulary)) >= 0
    offsets = np.searchsorted(term_counts.texts[in_vocab], np.arange(len(texts) + 1))
    return SparseVectors(offsets, indices[in_vocab], term_counts.counts[in_vocab])


@stored_step
def _sample_examples(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample distinct texts per label by hash. Returns doc_id, text, toxic and stands_for (the sample weight)."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").try_cast("int")
    ).filter("toxic IN (0, 1)")
    text = F.coalesce("text", F.lit(""))
    hashed = texts.select(
        "doc_id", F.xxhash64(text).alias("draw"), F.octet_length(text).alias("size")
    )
    majority_label = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    distinct = stored(
        hashed.join(valid_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("doc_id").alias("doc_id"), majority_label)
    )

    eligible = distinct.filter(F.col("size") <= settings.bytes_per_label)
    label_window = Window.partitionBy("toxic")
    label_samples = [
        eligible.filter(f"toxic = {label}")
        .orderBy("draw")
        .limit(settings.examples_per_label)
        for label in (0, 1)
    ]
    sample = DataFrame.union(*label_samples).withColumn(
        "so_far", F.sum("size").over(label_window.orderBy("draw"))
    )
    sample = sample.filter(F.col("so_far") <= settings.bytes_per_label).join(
        distinct.groupBy("toxic").count(), "toxic"
    )
    sample_weight = (F.col("count") / F.count("*").over(label_window)).alias(
        "stands_for"
    )
    return texts.join(
        F.broadcast(sample.select("doc_id", "toxic", sample_weight)), "doc_id"
    )


def _count_doc_frequencies_by_label(batches: Batches) -> Iterator[pa.RecordBatch]:
    """For each term and label, count the texts that contain the term at least once, and at least twice."""
    for batch in iter_text_slices(batches):
        term_counts = _TermCounts.of(batch["text"])
        toxic = batch["toxic"].to_numpy()[term_counts.texts] == 1
        twice = term_counts.counts > 1
        masks = {
            "toxic": toxic,
            "harmless": ~toxic,
            "toxic_twice": toxic & twice,
            "harmless_twice": ~toxic & twice,
        }
        doc_freqs = {
            name: np.bincount(
                term_counts.terms[mask], minlength=len(term_counts.hashes)
            )
            for name, mask in masks.items()
        }
        yield pa.record_batch({"term": term_counts.hashes, **doc_freqs})


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood of `successes` out of `trials` at the observed success rate."""
    return sum(
        F.coalesce(count * F.log(count / trials), F.lit(0.0))
        for count in (successes, trials - successes)
    )


def _build_example_vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples' sorted term hashes and a mask of terms that indicate toxicity by a likelihood-ratio test.

    Both term presence and term repetition are tested. With few examples, an occasional non-toxic occurrence can make
    a term fail the presence test even though only toxic texts repeat it.
    """
    class_sizes = {0: 0, 1: 0} | dict(examples.groupBy("toxic").count().collect())
    total = class_sizes[0] + class_sizes[1]

    def indicates_toxicity(toxic: Column, harmless: Column) -> Column:
        if not all(class_sizes.values()):
            return F.lit(False)
        alt_log_likelihood = _log_likelihood(toxic, class_sizes[1]) + _log_likelihood(
            harmless, class_sizes[0]
        )
        has_min_lift = toxic / class_sizes[1] >= _MIN_LIFT * harmless / class_sizes[0]
        # More examples mean more terms that could pass by chance, so the threshold grows with the sample size.
        return has_min_lift & (
            alt_log_likelihood - _log_likelihood(toxic + harmless, total)
            >= math.log(total)
        )

    schema = "term bigint, toxic bigint, harmless bigint, toxic_twice bigint, harmless_twice bigint"
    is_discriminative = indicates_toxicity(
        F.sum("toxic"), F.sum("harmless")
    ) | indicates_toxicity(F.sum("toxic_twice"), F.sum("harmless_twice"))
    with corpus_settings(examples.sparkSession):
        terms = (
            examples.mapInArrow(_count_doc_frequencies_by_label, schema)
            .groupBy("term")
            .agg(is_discriminative)
            .toArrow()
            .sort_by("term")
        )
    return terms[0].to_numpy(), terms[1].to_numpy()


def _compute_term_weights(
    texts: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, DataFrame]:
    """Return the vocabulary's IDF values and (doc_id, beyond), each document's sum of squared OOV term weights."""

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        for batch in iter_text_slices(batches):
            term_counts = _TermCounts.of(batch["text"])
            is_oov = (indices := term_counts.places(vocabulary)) < 0
            np.add.at(doc_freqs, indices[~is_oov], 1)
            columns = [
                batch["doc_id"].take(term_counts.texts[is_oov]),
                term_counts.hashes[term_counts.terms[is_oov]],
                term_counts.counts[is_oov],
            ]
            yield pa.record_batch(columns, ["doc_id", "term", "count"])
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {
                "doc_id": pa.nulls(len(seen), pa.int64()),
                "term": seen,
                "count": doc_freqs[seen],
            }
        )

    num_docs = texts.count()
    weight = (1 + F.log("count")) * (
        1 + F.log((1 + num_docs) / (1 + F.coalesce("holders", F.lit(1))))
    )
    # Sum as decimals so that the result does not depend on row order.
    oov_squared_norm = (
        F.sum((weight * weight).cast("decimal(18, 10)")).cast("double").alias("beyond")
    )
    with interim_tables() as store_result, corpus_settings(texts.sparkSession):
        # Rows with a null doc_id hold a vocabulary index and that term's document frequency within one task.
        counts = stored(
            texts.mapInArrow(count_terms, "doc_id bigint, term bigint, count bigint")
        )
        doc_freqs = (
            counts.filter("doc_id IS NULL")
            .groupBy("term")
            .sum("count")
            .toArrow()
            .sort_by("term")[1]
            .to_numpy()
        )
        oov_counts = counts.filter("doc_id IS NOT NULL")
        oov_doc_freqs = stored(
            oov_counts.groupBy("term")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        oov_norms = store_result(
            lookup_join(oov_counts, oov_doc_freqs, "term", "doc_id")
            .groupBy("doc_id")
            .agg(oov_squared_norm)
        )
    return 1 + np.log((1 + num_docs) / (1 + doc_freqs)), oov_norms


def _vectorize_examples(
    examples: DataFrame, vocabulary: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Return (doc_id, toxic, terms, counts, squares) sorted by id, where `squares` is the vector's squared norm."""

    def vectorize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            vectors = _count_vectorize(vocabulary, batch["text"])
            lists = [
                build_list_array(values.astype(np.int32), vectors.offsets)
                for values in (vectors.terms, vectors.values)
            ]
            columns = [
                batch["doc_id"],
                batch["toxic"],
                *lists,
                _squared_norms(vectors, weights),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "toxic", "terms", "counts", "squares"]
            )

    schema = (
        "doc_id bigint, toxic int, terms array<int>, counts array<int>, squares double"
    )
    [counts] = (
        examples.mapInArrow(vectorize, schema)
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
        .to_batches()
    )
    release_memory()
    return counts


def _term_frequency(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _squared_norms(counts: SparseVectors, weights: np.ndarray) -> np.ndarray:
    squares = (_term_frequency(counts.values) * weights[counts.terms]) ** 2
    return np.bincount(
        offsets_to_segment_ids(counts.offsets), squares, len(counts)
    ).astype(np.float64)


class _ExampleIndex:
    """A block-max index of the examples, bounded in size by their texts.

    Postings store only term frequencies. The term weights for both sides are applied to the query vector.
    """

    def __init__(
        self,
        examples: pa.RecordBatch,
        vocabulary: np.ndarray,
        weights: np.ndarray,
        k: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._weights = weights
        self._wanted = k
        self._doc_ids, self._toxic = (
            np.array(examples[name]) for name in ("doc_id", "toxic")
        )
        terms, offsets = flatten_list_array(examples["terms"])
        counts = SparseVectors(
            offsets, terms.to_numpy(), examples["counts"].flatten().to_numpy()
        )
        scales = np.maximum(examples["squares"].to_numpy(), 1) ** -0.5
        self._index = BlockMaxIndex(counts, len(vocabulary), scales, _term_frequency)

    def search(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield (doc_id, squares, neighbours) from in-vocabulary terms only. The caller corrects for OOV terms."""
        for batch in iter_text_slices(batches):
            vectors = _count_vectorize(self._vocabulary, batch["text"])
            squared_norms = _squared_norms(vectors, self._weights)
            norms = np.sqrt(squared_norms).repeat(np.diff(vectors.offsets))
            values = (
                _term_frequency(vectors.values)
                * self._weights[vectors.terms] ** 2
                / norms
            )
            cosines, indices = self._index.nearest(
                replace(vectors, values=values), self._wanted
            )
            fields = [
                self._doc_ids[indices[indices >= 0]],
                self._toxic[indices[indices >= 0]],
                cosines[indices >= 0],
            ]
            neighbours = pa.StructArray.from_arrays(
                fields, ["example_id", "toxic", "cosine"]
            )
            neighbours = build_list_array(
                neighbours, lengths_to_offsets((indices >= 0).sum(axis=1))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "squares": squared_norms,
                    "neighbours": neighbours,
                }
            )


def _find_nearest_examples(
    texts: DataFrame,
    examples: DataFrame,
    vocabulary: np.ndarray,
    weights: np.ndarray,
    oov_norms: DataFrame,
    k: int,
) -> DataFrame:
    """Return a materialized table of each text's `neighbours`, with cosines rescaled to account for OOV terms."""
    scale = F.sqrt(
        F.col("squares") / (F.col("squares") + F.coalesce("beyond", F.lit(0.0)))
    )
    rescaled = F.transform(
        "neighbours",
        lambda x: x.withField("cosine", F.least(x.cosine * scale, F.lit(1.0))),
    )
    spark = texts.sparkSession
    schema = f"doc_id bigint, squares double, neighbours {_NEIGHBOURS_TYPE}"
    with shipped(
        spark,
        _ExampleIndex(
            _vectorize_examples(examples, vocabulary, weights), vocabulary, weights, k
        ),
    ) as load_index:
        release_memory()
        matches = texts.mapInArrow(lambda batches: load_index().search(batches), schema)
        return stored(
            matches.join(oov_norms, "doc_id", "left").select(
                "doc_id", rescaled.alias("neighbours")
            )
        )


def _compute_weighted_votes(neighbours: Column, k: int) -> Column:
    """Return the toxic `share` and `strength` of the cosine-weighted votes of the top `k` neighbours.

    The share is smoothed with one full non-toxic vote, so a text far from all examples is not scored on chance matches.
    The strength is 1 if all `k` neighbours are toxic with cosine 1. It distinguishes a toxic text from one with an
    isolated discriminative term.
    """
    top_k = F.slice(neighbours, 1, k)
    toxic_votes = F.aggregate(
        top_k, F.lit(0.0), lambda acc, x: acc + x.toxic * x.cosine
    )
    total_votes = F.aggregate(top_k, F.lit(0.0), lambda acc, x: acc + x.cosine)
    return F.struct(
        (toxic_votes / (total_votes + 1)).alias("share"),
        (toxic_votes / k).alias("strength"),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(
    votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the Platt scaling slopes and intercept, using a fixed bound on the Hessian so that steps cannot overshoot.

    Vote columns with a negative slope are dropped. If none remain, every text is scored at the toxic base rate.
    """
    targets = np.where(
        toxic == 1, 1 - 1 / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    active = np.ones(votes.shape[1] + 1, dtype=bool)
    while True:
        step = (
            4
            * np.linalg.pinv(features.T[active] * weights @ features[:, active])
            @ features.T[active]
            * weights
        )
        coefs = np.zeros(len(active))
        for _ in range(2000):
            coefs[active] += step @ (targets - _sigmoid(features @ coefs))
        if coefs[:-1].min() >= 0:
            return coefs.tolist()
        active[coefs[:-1].argmin()] = False


@stored_step
def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return (doc_id, score, votes, evidence) for every document, training on those in `labels` (doc_id, toxic).

    `score` is the probability of label 1 and depends on a document only through its full text. `votes` holds the
    uncalibrated features, and `evidence` the three nearest examples with their labels and cosines. Cosines equal to 12
    decimals are ties, broken by the smaller example id. A text that is null or shares no term with any example has no
    neighbours and gets the lowest score.

    Labels other than 0 and 1, or for unknown documents, are ignored. Identical texts are merged into one example under
    their smallest id, which is toxic if at least half their labels are. If no example contains a word, every score is
    0. Rows with a null id are dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    examples = _sample_examples(texts, labels, settings)
    vocabulary, is_discriminative = _build_example_vocabulary(examples)
    if not len(vocabulary):
        no_evidence = texts.select(
            "doc_id", F.array().cast(_NEIGHBOURS_TYPE).alias("evidence")
        )
        return no_evidence.select(
            "doc_id",
            F.expr("0D AS score"),
            _compute_weighted_votes(F.col("evidence"), 1).alias("votes"),
            "evidence",
        )

    idf, oov_norms = _compute_term_weights(texts, vocabulary)
    weights = idf * np.where(is_discriminative, settings.emphasis, 1)
    # Fetch one extra neighbour, since each example matches itself.
    nearest = _find_nearest_examples(
        texts, examples, vocabulary, weights, oov_norms, settings.neighbours + 1
    )

    leave_one_out_votes = _compute_weighted_votes(
        F.filter("neighbours", lambda x: x.example_id != F.col("doc_id")),
        settings.neighbours,
    )
    example_votes = nearest.join(
        F.broadcast(examples.drop("text")), "doc_id"
    ).withColumn("votes", leave_one_out_votes)
    calibration_set = (
        example_votes.select("doc_id", "toxic", "stands_for", "votes.*")
        .toArrow()
        .sort_by("doc_id")
    )
    _, toxic, sample_weights, *votes = (column.to_numpy() for column in calibration_set)
    share_coef, strength_coef, intercept = _fit_platt_scaling(
        np.column_stack(votes), toxic, sample_weights
    )
    score = (
        1
        + F.tanh(
            (
                F.col("votes.share") * share_coef
                + F.col("votes.strength") * strength_coef
                + intercept
            )
            / 2
        )
    ) / 2
    with_votes = nearest.withColumn(
        "votes", _compute_weighted_votes(F.col("neighbours"), settings.neighbours)
    )
    return with_votes.select(
        "doc_id",
        score.alias("score"),
        "votes",
        F.slice("neighbours", 1, _MIN_LOG_LIKELIHOOD_RATIO).alias("evidence"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all input columns.

    Rows with a null id are dropped, and ids are deduplicated.
    """
    return exclude_doc_ids(
        docs, score_toxicity(docs, labels).filter(F.col("score") >= threshold)
    )
