"""Test that injected benchmark items are detected and clean documents are not flagged. The items are synthetic."""

import random
import re

import numpy as np
import pytest

from aquifold.llm import decontamination
from aquifold.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_contamination,
    right_singular_vectors,
)
from aquifold.runtime import create_local_table
from aquifold.sources import shelves
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    random_words,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string, answer string"


def test_flags_copies_and_paraphrases_but_not_hard_negatives(spark, any_size):
    rng = random.Random(9)
    vocabulary = words(rng, 3000)
    items = [
        (item_id, random_words(rng, vocabulary, 12 + item_id), words(rng, 2))
        for item_id in range(20)
    ]

    def wrap_in_filler(passage, prefix_length=80):
        return " ".join(
            random_words(rng, vocabulary, prefix_length)
            + passage
            + random_words(rng, vocabulary, rng.randint(0, 40))
        )

    expected = {wrap_in_filler([]): None for _ in range(100)} | {None: None, "": None}
    for item_id, question, answer in items:
        question_prefix = question[: len(question) // 4]
        expected[
            wrap_in_filler(question, rng.randint(0, 70)).upper().replace(" ", ",\n")
        ] = item_id
        expected[
            wrap_in_filler(replace_random_words(rng, question, len(question) // 5))
        ] = item_id
        expected[wrap_in_filler(question_prefix + answer)] = expected[
            wrap_in_filler(sorted(question)[::-1][::2])
        ] = None
    _, question, answer = items[-1]
    paraphrase = [
        word if i % 2 == 0 else words(rng, 1)[0] for i, word in enumerate(question)
    ]
    expected |= {
        wrap_in_filler(paraphrase + answer): 19,
        wrap_in_filler(paraphrase): None,
        wrap_in_filler(question, 60_000): 19,
    }

    rows = [
        (item_id, " ".join(question), " ".join(answer))
        for item_id, question, answer in items
    ]
    benchmark = create_local_table(
        spark,
        [*rows, rows[0], (50, None, None), (51, "", "x"), (52, vocabulary[0], None)],
        ITEMS_SCHEMA,
    )
    texts = assign_doc_ids(list(expected))
    actual = collect_by_id(
        find_contamination(documents(spark, texts, untidy=True), benchmark),
        "contaminated",
        "item_id",
    )
    assert [actual[doc_id] for doc_id in texts] == [
        (item_id is not None, item_id) for item_id in expected.values()
    ]


def test_detects_short_items_in_large_benchmark(spark):
    rng = random.Random(12)
    vocabulary = words(rng, 8000)
    items = [rng.sample(vocabulary, 6 + item_id % 15) for item_id in range(4500)]

    def wrap_in_filler(passage, excluded_words=()):
        # The filler repeats a few topic words, which dominate the passage in the latent space.
        topic_words = rng.sample(vocabulary, 5)
        prefix, suffix = (
            rng.choices(topic_words, k=rng.randint(0, 50)) for _ in range(2)
        )
        return " ".join(
            word for word in prefix + passage + suffix if word not in excluded_words
        )

    expected = {wrap_in_filler([]): None for _ in range(100)}
    for item_id in range(0, len(items), 11):
        item = items[item_id]
        expected |= {
            wrap_in_filler(item): item_id,
            wrap_in_filler(item, excluded_words=item[5:]): None,
        }
        if len(item) >= 12:
            expected[
                wrap_in_filler(replace_random_words(rng, item, len(item) // 4))
            ] = item_id

    benchmark = create_local_table(
        spark,
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    texts = assign_doc_ids(list(expected))
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark), "item_id"
    )
    assert [actual[doc_id] for doc_id in texts] == list(expected.values())


def test_detects_13_gram_overlap_at_any_item_offset(spark):
    rng = random.Random(13)
    items = [words(rng, length) for length in (40, 75)]

    def wrap_in_filler(passage):
        return " ".join(
            words(rng, rng.randint(0, 50)) + passage + words(rng, rng.randint(0, 50))
        )

    expected = {}
    for item_id, item in enumerate(items):
        for start in range(len(item) - 12):
            ngram = item[start : start + 13]
            interrupted_ngram = ngram[:7] + words(rng, 1) + ngram[7:]
            expected |= {wrap_in_filler(ngram): item_id, " ".join(ngram): item_id}
            expected |= {
                wrap_in_filler(ngram[:12]): None,
                wrap_in_filler(interrupted_ngram): None,
            }

    rows = [
        (item_id, " ".join(item), " ".join(words(rng, 2)))
        for item_id, item in enumerate(items)
    ]
    texts = assign_doc_ids(list(expected))
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts), create_local_table(spark, rows, ITEMS_SCHEMA)
        ),
        "item_id",
    )
    assert [actual[doc_id] for doc_id in texts] == list(expected.values())


def test_recall_against_exhaustive_passage_comparison(spark, tiny):
    docs, benchmark = (
        spark.read.parquet(f"{tiny}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    rng = random.Random(10)
    source_docs = [row.text.split() for row in docs.collect()]
    items = [row.text.split() for row in benchmark.collect()] * 5
    contaminated_docs = [
        tokens[:50] + replace_random_words(rng, item, len(item) // 4) + tokens[50:99]
        for tokens, item in zip(source_docs, items)
    ]
    corpus = documents(
        spark, assign_doc_ids([" ".join(tokens) for tokens in contaminated_docs])
    )
    retrieved, exhaustive = (
        set(
            collect_by_id(
                find_contamination(corpus, benchmark, settings).filter("contaminated"),
                "item_id",
            )
        )
        for settings in (
            DecontaminationSettings(),
            DecontaminationSettings(min_cosine=-1),
        )
    )
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive) > 170


def lcs_length(item, text):
    """Return the length of the longest common subsequence, using standard dynamic programming."""
    row = [0] * (len(text) + 1)
    for item_word in item:
        previous_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                previous_row[i] + 1
                if item_word == text_word
                else max(previous_row[i + 1], row[i])
            )
    return row[-1]


@pytest.fixture(scope="module")
def reworded(spark, small):
    """Return (docs, benchmark, ground truth) for shuffled sample texts with and without injected items.

    Every third word of an injected item is replaced, so none of its original trigrams remain.
    """
    docs, benchmark = (
        spark.read.parquet(f"{small}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    rng = random.Random(14)
    items = {
        row.item_id: re.findall(r"\w+", row.text.lower()) for row in benchmark.collect()
    }
    source_docs = [
        source_tokens
        for row in docs.collect()
        if len(source_tokens := re.findall(r"\w+", row.text.lower())) > 80
    ]
    doc_tokens = [
        rng.sample(source_tokens[:80], 80) for source_tokens in source_docs[:200]
    ]
    for tokens, item in zip(doc_tokens, [*items.values()] * 3):
        insert_at, replace_offset = rng.randint(0, 80), rng.randrange(3)
        tokens[insert_at:insert_at] = [
            words(rng, 1)[0] if i % 3 == replace_offset else word
            for i, word in enumerate(item)
        ]

    def contains_item(tokens, item):
        return sum(word in tokens for word in item) >= 0.64 * len(item) and lcs_length(
            item, tokens
        ) >= 0.64 * len(item)

    texts = assign_doc_ids([*map(" ".join, doc_tokens)])
    ground_truth = {
        doc_id: item_id
        for doc_id, tokens in zip(texts, doc_tokens)
        for item_id, item in items.items()
        if contains_item(tokens, item)
    }
    return documents(spark, texts), benchmark, ground_truth


def test_latent_search_alone_detects_paraphrases_without_trigram_overlap(
    spark, reworded, monkeypatch
):
    docs, benchmark, ground_truth = reworded

    def compute_recall():
        flagged_df = find_contamination(
            docs, benchmark, DecontaminationSettings(trigrams=False)
        ).filter("contaminated")
        actual = collect_by_id(flagged_df, "item_id", "found_by")
        assert actual == {doc_id: (ground_truth[doc_id], "latent") for doc_id in actual}
        return len(actual) / len(ground_truth)

    assert len(ground_truth) > 100 and compute_recall() >= 0.9
    monkeypatch.setattr(
        decontamination,
        "right_singular_vectors",
        lambda rows, idf, rank: np.zeros((len(idf), rank)),
    )
    assert compute_recall() == 0


def test_benchmark_batching_preserves_results_and_scans_once_with_shared_storage(
    spark, reworded, monkeypatch
):
    (docs, benchmark, _), search_calls, original_search = (
        reworded,
        [],
        decontamination._search,
    )
    monkeypatch.setattr(
        decontamination,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )

    def run_detection():
        search_calls.clear()
        rows = sorted(
            find_contamination(
                docs, benchmark, DecontaminationSettings(dimensions=700)
            ).collect()
        )
        return (
            [(*row[:5], *row[6:]) for row in rows],
            [row.cosine or 0 for row in rows],
            len(search_calls),
        )

    matches, cosines, _ = run_detection()
    assert sum(match[1] for match in matches) > 100
    monkeypatch.setattr(decontamination, "LOT_BYTES", 3500)
    assert run_detection() == (matches, pytest.approx(cosines, abs=1e-5), 1)
    monkeypatch.setattr(shelves, "tasks_can_read", lambda spark: False)
    assert run_detection() == (matches, pytest.approx(cosines, abs=1e-5), 3)


def test_handles_tied_items_and_conflicting_column_names(spark):
    item_text = "one two three four five six seven"
    benchmark = create_local_table(
        spark, [(item_id, item_text, None) for item_id in (8, 3, 5)], ITEMS_SCHEMA
    ).selectExpr("*", "1 AS lot")
    docs = documents(spark, {1: item_text, 2: "clean"}, untidy=True).selectExpr(
        "*", "true AS contaminated", "0 AS item_id"
    )
    assert collect_by_id(
        find_contamination(docs, benchmark), "item_id", "found_by"
    ) == {1: (3, "both"), 2: (None, None)}
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes and collect_by_id(
        clean_df, "contaminated"
    ) == {2: True}


def test_randomised_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(11)
    terms = (10 * rng.integers(0, 5, (600, 1)) + rng.integers(0, 10, (600, 32))).astype(
        np.int32
    )
    idf = np.append(1 + rng.random(50), 0)
    exact_vectors = np.linalg.svd(
        np.array([np.bincount(row, minlength=51) for row in terms]) * idf
    ).Vh[:5]
    terms_df = create_local_table(
        spark, [(row.tobytes(), 1.0) for row in terms], "terms binary, weight double"
    )
    assert np.abs(
        exact_vectors @ right_singular_vectors(terms_df, idf, 5)
    ) == pytest.approx(np.eye(5), abs=0.05)


def test_handles_empty_corpus_or_benchmark(spark):
    docs = documents(spark, {1: "a b c d e f g", 2: None})
    benchmark_rows = [(None, "a b c d e f g", None)]
    assert collect_by_id(
        drop_contaminated(
            docs, create_local_table(spark, benchmark_rows, ITEMS_SCHEMA)
        ),
        "text",
    ) == {2: None}
    assert (
        drop_contaminated(docs, create_local_table(spark, [], ITEMS_SCHEMA)).count()
        == 2
    )
    assert (
        find_contamination(
            documents(spark, {}),
            create_local_table(spark, benchmark_rows, ITEMS_SCHEMA),
        ).collect()
        == []
    )
