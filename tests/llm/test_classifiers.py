"""Test toxicity scoring and language identification against brute-force references and on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aquifold.llm import queries
from aquifold.llm.language_id import fit_language_model, identify_languages
from aquifold.llm.toxicity import ToxicitySettings, drop_toxic, score_toxicity
from aquifold.runtime import create_local_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    assign_doc_ids,
    random_words,
    words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_toxicity_accuracy_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    true_positives, false_positives = (
        sum(row.predicted for row in rows if row.toxic == label) for label in (1, 0)
    )
    assert true_positives > 0.85 * sum(
        row.toxic for row in rows
    ) and false_positives < 0.01 * len(rows)
    assert sum(row.score for row in rows) == pytest.approx(
        sum(row.toxic for row in rows), rel=0.1
    )


def test_toxicity_with_capped_training_sample_and_edge_case_rows(spark, any_size):
    rng = random.Random(7)
    # Synthetic words are used as placeholders for insults.
    vocabulary = words(rng, 500)
    insults = words(rng, 6)
    doc_tokens = [
        random_words(rng, vocabulary, 60) + rng.sample(insults, 3 * (i % 5 == 0))
        for i in range(500)
    ]
    long_toxic_tokens = random_words(rng, vocabulary, 50_000) + insults * 3
    texts = assign_doc_ids(
        [
            *map(" ".join, doc_tokens),
            " ".join(long_toxic_tokens).upper(),
            None,
            "",
            "?!",
        ]
    )
    expected = {doc_id: int(i % 5 == 0) for i, doc_id in enumerate(texts)}
    train_rows = list(expected.items())[:400]
    labels_df = create_local_table(
        spark,
        [
            *train_rows,
            *train_rows[:9],
            (None, 1),
            (train_rows[1][0], None),
            (train_rows[2][0], 7),
            (5, 1),
        ],
        LABELS_SCHEMA,
    )

    scored_df = score_toxicity(
        documents(spark, texts, untidy=True),
        labels_df,
        ToxicitySettings(examples_per_label=70),
    )
    actual = collect_by_id(scored_df, "score", "evidence")
    assert {
        doc_id: int(score >= 0.5) for doc_id, (score, _) in actual.items()
    } == expected
    for doc_id, (score, evidence) in actual.items():
        assert 0 < score < 1 and len(evidence) == 3 * (
            texts[doc_id] not in (None, "", "?!")
        )
        assert all(
            (example.example_id, expected[doc_id]) in train_rows for example in evidence
        )
    assert len({tuple(evidence) for _, evidence in actual.values()}) == len(texts) - 2


def reference_cosine_similarities(texts, labels, emphasis):
    """Return the cosine similarity of each text to each labelled text, using TF-IDF over words and five-byte stems."""
    tokenized = [text.encode().split() for text in texts]
    term_counts = [
        Counter(tokens + [word[:5] for word in tokens if len(word) > 5])
        for tokens in tokenized
    ]
    terms = sorted(set().union(*term_counts))
    tf = np.array([[counts[term] for term in terms] for counts in term_counts])
    is_toxic = np.array(labels) == 1

    def log_likelihood(hits):
        return sum(
            n * np.log(np.maximum(n, 1) / len(hits))
            for n in (hits.sum(axis=0), (~hits).sum(axis=0))
        )

    def is_discriminative(hits):
        gain = (
            log_likelihood(hits[is_toxic])
            + log_likelihood(hits[~is_toxic])
            - log_likelihood(hits)
        )
        return (hits[is_toxic].mean(axis=0) >= 4 * hits[~is_toxic].mean(axis=0)) & (
            gain >= math.log(len(hits))
        )

    discriminative_mask = is_discriminative(tf[: len(labels)] > 0) | is_discriminative(
        tf[: len(labels)] > 1
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + (tf > 0).sum(axis=0)))
    vectors = (
        (tf > 0)
        * (1 + np.log(np.maximum(tf, 1)))
        * idf
        * np.where(discriminative_mask, emphasis, 1)
    )
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return vectors @ vectors[: len(labels)].T


def test_neighbours_votes_and_scores_match_dense_tf_idf(spark, any_size, many_slices):
    rng = random.Random(3)
    settings = ToxicitySettings(neighbours=7)
    # Synthetic words are used as placeholders for insults. Shuffled copies share their original's vector, creating ties.
    vocabulary = words(rng, 900)
    insults = words(rng, 5)
    unseen_words = words(rng, 60)
    labels = [int(i % 4 == 0) for i in range(600)]
    doc_tokens = [
        random_words(rng, vocabulary[i % 3 :: 3], 40)
        + rng.sample(insults, 2 * labels[i])
        for i in range(560)
    ]
    doc_tokens += [
        rng.sample(doc_tokens[i % 8], len(doc_tokens[i % 8])) for i in range(1, 41)
    ]
    doc_tokens += [
        random_words(rng, vocabulary, 20)
        + random_words(rng, unseen_words, 9)
        + insults[: i % 3]
        for i in range(100)
    ]
    texts = assign_doc_ids(
        [*map(" ".join, doc_tokens), "unheard of", " ".join(doc_tokens[2])]
    )
    doc_ids = list(texts)
    cosines = reference_cosine_similarities(
        list(texts.values()), labels, settings.emphasis
    )

    scored_df = score_toxicity(
        documents(spark, texts),
        create_local_table(spark, zip(doc_ids, labels), LABELS_SCHEMA),
        settings,
    )
    actual = collect_by_id(scored_df, "score", "votes", "evidence")
    leave_one_out_votes = []

    def compute_votes(similarities, neighbours):
        toxic_weight = sum(similarities[i] * labels[i] for i in neighbours[:7])
        return toxic_weight / (similarities[neighbours[:7]].sum() + 1), toxic_weight / 7

    for doc_index, (doc_id, similarities) in enumerate(zip(doc_ids, cosines)):
        nearest = [
            i
            for i in np.argsort(-similarities.round(10), kind="stable")[:8]
            if similarities[i] > 0
        ]
        assert actual[doc_id][2] == [
            (doc_ids[i], labels[i], pytest.approx(similarities[i], abs=1e-9))
            for i in nearest[:3]
        ]
        assert tuple(actual[doc_id][1]) == pytest.approx(
            compute_votes(similarities, nearest), abs=1e-9
        )
        leave_one_out_votes.append(
            (*compute_votes(similarities, [i for i in nearest if i != doc_index]), 1)
        )

    # The scores follow a logistic model whose coefficients maximise the likelihood of the smoothed training labels.
    scores, *features = np.array(
        [(score, *votes, 1) for score, votes, _ in actual.values()]
    ).T
    coefficients = np.linalg.lstsq(
        np.transpose(features), np.log(scores / (1 - scores))
    )[0]
    assert scores == pytest.approx(1 / (1 + np.exp(-coefficients @ features)))
    residuals = 1 / (1 + np.exp(leave_one_out_votes[:600] @ -coefficients)) - np.where(
        labels, 151 / 152, 1 / 452
    )
    assert (residuals @ leave_one_out_votes[:600] / 600)[
        np.abs(coefficients) > 1e-6
    ] == pytest.approx(0, abs=1e-6)


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(9)
    # A synthetic word is used as a placeholder for an insult that also has a benign meaning.
    vocabulary = words(rng, 300)
    occurrences = [4, 1, 1, 0, 0] * 30
    texts = assign_doc_ids(
        [
            " ".join(random_words(rng, vocabulary, 80) + ["zork"] * count)
            for count in occurrences
        ]
    )
    expected = {doc_id: int(count > 1) for doc_id, count in zip(texts, occurrences)}
    labels_df = create_local_table(spark, list(expected.items())[:100], LABELS_SCHEMA)
    scored_df = score_toxicity(documents(spark, texts), labels_df)
    assert {
        row.doc_id: int(row.score >= 0.5) for row in scored_df.collect()
    } == expected


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 0), (3, 1)]])
def test_drop_toxic_keeps_all_documents_without_enough_evidence(spark, labels):
    docs = documents(spark, {1: "one", 2: None, 3: "three"}, untidy=True)
    filtered_df = drop_toxic(docs, create_local_table(spark, labels, LABELS_SCHEMA))
    assert filtered_df.dtypes == docs.dtypes and sorted(
        collect_by_id(filtered_df, "text")
    ) == [1, 2, 3]


def test_language_id_accuracy_on_held_out_documents(spark, small):
    joined_df = queries.language_predictions(spark, small).join(
        spark.read.parquet(f"{small}/documents.parquet"), "doc_id"
    )
    assert (
        joined_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_language_id_with_three_scripts_and_edge_case_rows(spark, any_size):
    rng = random.Random(8)
    alphabets = {
        "aa": "aeilnrst",
        "bb": "aeoukgmz",
        "cc": "абвгдежо",
        "dd": "山川日月水火木金",
    }
    rows = [
        (doc_id, " ".join(words(rng, 40, alphabets[lang])), lang)
        for doc_id, lang in enumerate([*alphabets] * 10)
    ]
    rows += [
        (100, None, "aa"),
        (101, "unlabelled", None),
        (None, "no id", "zz"),
        rows[0],
    ]
    model = fit_language_model(
        create_local_table(spark, rows, "doc_id bigint, text string, lang string")
    )
    assert model.languages == tuple(alphabets) and model.probabilities.sum(
        axis=0
    ) == pytest.approx(1)

    expected = {
        " ".join(words(rng, 4, alphabets[lang])).upper(): lang
        for lang in [*alphabets] * 5
    }
    expected |= {
        "".join(words(rng, 20_000, alphabets["dd"])): "dd",
        None: "und",
        "": "und",
        "12 + \u0301!": "und",
    }
    expected["kumo " * 50 + "дожд " * 5000] = "cc"
    texts = assign_doc_ids(list(expected))
    actual = collect_by_id(
        identify_languages(documents(spark, texts, untidy=True), model),
        "lang_pred",
        "score",
    )
    assert [actual[doc_id][0] for doc_id in texts] == list(expected.values())
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for lang, score in actual.values()
    )


def reference_log_likelihoods(model, text):
    """Compute per-language log-likelihoods with a byte-by-byte forward algorithm in log space."""
    log_probs = dict(zip(model.vocabulary.pieces, np.log(model.probabilities)))
    total = 0
    for word in (b" " + word for word in text.encode().split()):
        forward = [np.zeros(len(model.languages))]
        for stop in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(stop - 64, 0), stop)
                if word[start:stop] in log_probs
            ]
            forward.append(
                np.logaddexp.reduce(
                    [forward[start] + log_probs[word[start:stop]] for start in starts]
                )
            )
        total += forward[-1]
    return total


def test_language_scores_match_forward_algorithm_with_and_without_spaces(spark):
    rng = random.Random(10)
    latin = " ".join(words(rng, 300, "aeinrst"))
    han = "".join(words(rng, 100, "山川日本人民"))
    rows = [
        (1, latin, "bb"),
        (2, latin, "aa"),
        (3, " ".join(words(rng, 300, "aeinrsk")), "cc"),
        (4, han, "dd"),
    ]
    model = fit_language_model(
        create_local_table(spark, rows, "doc_id bigint, text string, lang string")
    )
    unspaced_texts = [
        "".join(words(rng, 1600, "aeinrs")),
        "".join(words(rng, 520, "山川日本人民")),
        "a" * 63,
        "a" * 64,
        "e" * 500,
    ]
    texts = assign_doc_ids(
        [
            *unspaced_texts,
            " ".join(unspaced_texts[2:] + words(rng, 9)),
            "rain",
            "ark",
            "test",
        ]
    )
    expected = np.array(
        [reference_log_likelihoods(model, text) for text in texts.values()]
    )
    assert model.log_likelihoods(pa.array(texts.values())) == pytest.approx(
        expected, rel=1e-9
    )

    posteriors = np.exp(expected - np.logaddexp.reduce(expected, axis=1)[:, None])
    actual = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert list(map(actual.get, texts)) == [
        (model.languages[p.argmax()], pytest.approx(p.max())) for p in posteriors
    ]
    assert actual[max(texts)] == ("aa", pytest.approx(0.5, abs=0.01))


def test_classifiers_handle_empty_input(spark):
    empty_df = documents(spark, {})
    model = fit_language_model(empty_df.selectExpr("*", "'en' AS lang"))
    assert identify_languages(documents(spark, {1: "word"}), model).collect() == [
        (1, "und", 0)
    ]
    assert identify_languages(empty_df, model).collect() == []
    assert (
        score_toxicity(
            empty_df, create_local_table(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
