"""Test repeated word and byte removal against a brute-force sliding-window scan."""

import hashlib
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from aquifold.llm import queries
from aquifold.llm.repeated_bytes import remove_repeated_bytes
from aquifold.llm.repeated_words import drop_repeated_words, remove_repeated_words
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    words,
)


def brute_force_remove_repeats(sequences: dict, window: int) -> dict:
    """Return the symbol count, removed spans and remaining symbols for each document ID."""
    seen, results = set(), {}
    for doc_id, symbols in sorted(sequences.items()):
        removed_mask = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            if symbols[start : start + window] in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(symbols[start : start + window])
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        remaining = [
            symbol
            for symbol, is_removed in zip(symbols, removed_mask)
            if not is_removed
        ]
        results[doc_id] = (
            len(symbols),
            [(run[0], run[-1] + 1) for run in runs],
            remaining,
        )
    return results


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    article = words(rng, 150)
    boilerplate = words(rng, 30)
    long_doc = words(rng, 40_000)
    token_lists = [
        replace_random_words(rng, article, rng.randint(0, 3)) for _ in range(25)
    ]
    token_lists += [
        words(rng, rng.randint(0, 30))
        + boilerplate[rng.randint(0, 9) :]
        + words(rng, 9)
        for _ in range(40)
    ]
    token_lists += [
        long_doc + long_doc[32_700:32_900],
        long_doc[5000:5019],
        long_doc[6000:6020],
        words(rng, 7) * 4,
        ["la"] * 21,
        ["x"] * 400,
    ]
    corpus = [
        "".join(
            word + rng.choice([" "] * 200 + ["\n", "\t ", "\x0b"]) for word in tokens
        )
        for tokens in token_lists
    ]
    corpus += [
        None,
        "",
        " \n",
        "a" * 101,
        "b" * 100,
        "é" * 3000,
        "c\xa0d " * 30,
        " ".join(article).upper(),
        corpus[0],
    ]
    rng.shuffle(corpus)
    return assign_doc_ids(corpus)


def test_remove_repeated_words_matches_brute_force(spark, texts, any_size):
    expected = brute_force_remove_repeats(
        {
            doc_id: tuple((text or "").encode().split())
            for doc_id, text in texts.items()
        },
        20,
    )
    cleaned_df = remove_repeated_words(documents(spark, texts, untidy=True), 20)
    actual = collect_by_id(cleaned_df, "n_words", "n_removed", "spans", "text")
    assert {
        doc_id: (n, spans, text.encode().split())
        for doc_id, (n, _, spans, text) in actual.items()
    } == expected
    assert all(
        n - n_removed == len(expected[doc_id][2])
        for doc_id, (n, n_removed, _, _) in actual.items()
    )


def test_remove_repeated_bytes_matches_brute_force(spark, texts, any_size):
    expected = brute_force_remove_repeats(
        {doc_id: (text or "").encode() for doc_id, text in texts.items()}, 100
    )
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, texts, untidy=True)),
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    )
    assert {
        doc_id: (n, spans, list(remaining))
        for doc_id, (n, _, spans, remaining) in actual.items()
    } == expected
    assert all(
        n - n_removed == len(remaining)
        for n, n_removed, _, remaining in actual.values()
    )


def test_repeated_byte_removal_query_matches_brute_force(spark, tiny):
    rows = pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    expected = {
        doc_id: (
            n,
            n - len(remaining),
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, (n, spans, remaining) in brute_force_remove_repeats(
            {row["doc_id"]: row["text"].encode() for row in rows}, 100
        ).items()
    }
    result = queries.repeated_byte_removal(spark, tiny)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_drop_repeated_words_preserves_whitespace_and_schema(spark):
    texts = {
        1: "a b c",
        2: " x\na  b c\ty ",
        3: "a b\nc",
        4: "z a b c\n",
        5: None,
        6: "",
        7: "a b c w",
    }
    docs = documents(spark, texts, untidy=True).selectExpr("*", "-1L AS n_chars")
    cleaned_df = drop_repeated_words(docs, 3)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_by_id(cleaned_df, "text", "n_chars") == {
        1: ("a b c", -1),
        2: (" x\ny ", 5),
        4: ("z", 1),
        5: (None, -1),
        6: ("", -1),
        7: ("w", 1),
    }


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_input_and_rejects_zero_window(spark, remove):
    assert remove(documents(spark, {})).collect() == []
    with pytest.raises(ValueError, match="at least one symbol"):
        remove(documents(spark, {}), 0)
