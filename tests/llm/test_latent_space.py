"""Test that the latent space is fitted on every passage of the corpus. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aquifold.llm import decontamination
from aquifold.llm.kernels import latent
from aquifold.llm.kernels.text import Words
from aquifold.runtime import create_local_table

ITEM_TEXT = "one two three four five six seven eight"
NUM_PASSAGES = 150 * 999


def long_documents(spark):
    """Return 150 documents of 999 passages each and a single-passage benchmark."""
    docs = spark.range(150, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('one two and six ', 4000) AS text"
    )
    return docs, create_local_table(
        spark, [(1, ITEM_TEXT, None)], "item_id bigint, text string, answer string"
    )


def record_svd_fits(monkeypatch):
    """Spy on the SVD and return a list that records the passage count and total weight of each fit."""
    fits = []
    original_svd = decontamination.right_singular_vectors

    def svd_spy(rows, idf, rank):
        fits.append(tuple(rows.agg(F.count("*"), F.sum("weight")).first()))
        return original_svd(rows, idf, rank)

    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    return fits


def test_svd_is_fitted_on_every_passage_of_large_corpus(spark, monkeypatch):
    fits = record_svd_fits(monkeypatch)
    assert (
        decontamination.find_contamination(*long_documents(spark))
        .filter("NOT contaminated")
        .count()
        == 150
    )
    assert fits == [(NUM_PASSAGES + 1, pytest.approx(2))]


@pytest.mark.parametrize("blank_share", [0, 0.5, 1])
def test_overlapping_passage_products_match_dense_products(blank_share):
    rng = np.random.default_rng(0)
    terms = np.where(
        rng.random(9000) < blank_share, 300, rng.zipf(1.3, 9000) % 300
    ).astype(np.int32)
    matrix = np.lib.stride_tricks.sliding_window_view(terms, latent.PASSAGE_WORDS)[
        :: latent.PASSAGE_STRIDE
    ]
    matrix = matrix[rng.random(len(matrix)) < 0.8]
    vectors = np.vstack([rng.normal(size=(300, 7)), np.zeros(7)])
    weights = rng.random(len(matrix))
    counts = np.array([np.bincount(row, minlength=301) for row in matrix])
    gram_product = np.zeros((301, 7))
    gram = np.zeros((7, 7))
    projected = counts @ vectors
    latent.add_gram_product(gram_product, matrix, weights, vectors)
    latent.add_projected_gram(gram, matrix, weights, vectors)
    assert np.allclose(latent.project(matrix, vectors), projected)
    assert np.allclose(gram_product[:-1], (counts.T * weights @ projected)[:-1])
    assert np.allclose(gram, projected.T * weights @ projected)


@pytest.mark.parametrize("blank", [9, 255, 256, 70_000])
def test_shared_terms_and_ngrams_match_set_intersection(blank):
    def ngrams(row, length):
        return {
            ngram
            for ngram in zip(*(row[offset:] for offset in range(length)))
            if blank not in ngram
        }

    terms, other_terms = np.random.default_rng(0).choice(
        [*range(8), *range(blank - 8, blank + 1)], (2, 40, 12)
    )
    expected = [
        [term != blank and term in other_row for term in row]
        for row, other_row in zip(terms, other_terms)
    ]
    assert latent.isin_by_row(terms, other_terms, blank).tolist() == expected
    for length in (1, 2, 3):
        expected = [
            [bool(ngrams(row, length) & ngrams(other_row, length)) for row in terms]
            for other_row in other_terms
        ]
        assert (
            latent.NgramIndex(terms, length, blank).shared(other_terms).tolist()
            == expected
        )
        assert (
            not latent.NgramIndex(np.full_like(terms, blank), length, blank)
            .shared(other_terms)
            .any()
        )


def test_low_overlap_candidates_do_not_allocate_pairwise_word_matrix():
    item = " ".join(f"w{i}" for i in range(latent.PASSAGE_WORDS))
    items = pa.record_batch({"item_id": [1], "text": [item], "answer": ["w0"]})
    vocabulary = np.sort(Words.normalised(items["text"]).hashes())
    size = latent.PASSAGE_WORDS + 1
    space = decontamination._LatentSpace(
        vocabulary, np.ones(size), np.arange(size), np.zeros((size, 2), np.float32)
    )
    chunk = decontamination._BenchmarkChunk(
        items, space, decontamination.DecontaminationSettings()
    )
    passages = latent.Passages.of(pa.array(["w1 w2 w3"] * 4000 + [item]), vocabulary)
    batch = decontamination._PassageBatch(
        0, passages.matrix(), space.fold_in(passages.matrix())
    )
    tracemalloc.start()
    try:
        actual = [match[0] for match in chunk.confirmed(passages, [batch], range(4001))]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == [4000] and peak_bytes < 4000 * latent.PASSAGE_WORDS * (
        latent.PASSAGE_WORDS + 2 * latent.PASSAGE_STRIDE
    )
