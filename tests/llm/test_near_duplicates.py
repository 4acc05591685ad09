"""Test the Jaccard join against all-pairs comparison, and connected components against label propagation."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from aquifold.llm import near_duplicates
from aquifold.llm.components import connected_components
from aquifold.llm.near_duplicates import JaccardJoin, drop_near_duplicates
from aquifold.runtime import create_local_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    words,
)


def shingles(text, length):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, bool(tokens)))
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    article = words(rng, 130)
    boilerplate = words(rng, 60)
    long_doc = words(rng, 200)
    token_lists = [
        replace_random_words(rng, article, rng.randint(0, 4)) for _ in range(50)
    ]
    token_lists += [boilerplate + words(rng, rng.randint(1, 25)) for _ in range(30)]
    token_lists += [long_doc[start : start + 70] for start in range(0, 90, 3)]
    token_lists += [
        long_doc[100 : 100 + length] for length in (1, 2, 2, 3, 8, 9, 11, 12)
    ]
    corpus = [" ".join(tokens) for tokens in token_lists] + [
        None,
        None,
        "",
        " ",
        "A b",
        "a\nB",
        "É x",
        "é x",
        "so " * 50_000,
    ]
    rng.shuffle(corpus)
    return assign_doc_ids(corpus)


@pytest.mark.parametrize("length, threshold", [(3, 0.9), (5, 0.8)])
def test_pairs_and_components_match_brute_force(
    spark, texts, any_size, length, threshold
):
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    edges = {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }
    representative = label_connected_components(
        shingle_sets, [pair for pair in edges if edges[pair] == 1]
    )
    component = label_connected_components(shingle_sets, edges)
    assert threshold in edges.values()

    join = JaccardJoin(documents(spark, texts, untidy=True), length, threshold)
    actual = collect_by_id(
        join.components(), "n_shingles", "component_id", "representative"
    )
    assert actual == {
        doc_id: (len(shingle_sets[doc_id]), component[doc_id], representative[doc_id])
        for doc_id in shingle_sets
    }
    representative_pairs = [
        (a, b, value)
        for (a, b), value in edges.items()
        if representative[a] == a and representative[b] == b
    ]
    assert sorted(join.pairs().collect()) == sorted(representative_pairs)


def test_avoids_all_pairs_comparison_when_group_leader_is_an_outlier(
    spark, monkeypatch
):
    rng = random.Random(4)
    article = words(rng, 200)
    outlier = article[:170] + words(rng, 30)
    near_copies = [article + words(rng, 1) for _ in range(300)]
    borderline = [
        replace_random_words(rng, article, rng.randint(4, 6)) for _ in range(20)
    ]
    texts = assign_doc_ids(
        [" ".join(tokens) for tokens in (outlier, *near_copies, *borderline)]
    )
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]

    probed_ids = set()
    original_block_pairs = near_duplicates._block_pairs

    def block_pairs_spy(probes, candidates):
        probed_ids.update(row.doc_id for row in probes.collect())
        return original_block_pairs(probes, candidates)

    monkeypatch.setattr(near_duplicates, "_block_pairs", block_pairs_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    assert collect_by_id(
        JaccardJoin(documents(spark, texts)).components(), "component_id"
    ) == label_connected_components(shingle_sets, edges)
    assert len(probed_ids) <= len(borderline)


def test_prunes_candidate_pairs_for_pages_sharing_a_template(spark, monkeypatch):
    rng = random.Random(5)
    template = words(rng, 200)
    pages = [template + words(rng, rng.randint(14, 24)) for _ in range(300)]
    matching_pages = [
        pages[7] + words(rng, 1),
        pages[8][:-1],
        template + words(rng, 7),
        template + words(rng, 8),
    ]
    texts = assign_doc_ids([" ".join(page) for page in pages + matching_pages])
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 10 * len(shingle_sets[a] & shingle_sets[b])
        >= 9 * len(shingle_sets[a] | shingle_sets[b])
    ]

    pair_counts = []
    original_block_pairs = near_duplicates._block_pairs

    def block_pairs_spy(probes, candidates):
        pair_counts.append(
            probes.select("doc_id").distinct().count()
            * candidates.select("doc_id").distinct().count()
        )
        return original_block_pairs(probes, candidates)

    monkeypatch.setattr(near_duplicates, "_block_pairs", block_pairs_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    join = JaccardJoin(documents(spark, texts), 3, 0.9)
    assert collect_by_id(
        join.components(), "component_id"
    ) == label_connected_components(shingle_sets, edges)
    assert len(edges) > 50 and sum(pair_counts) <= 6 * len(texts)
    pair_counts.clear()
    assert sorted(join.pairs().drop("similarity").collect()) == edges and sum(
        pair_counts
    ) <= 12 * len(texts)


def test_drop_near_duplicates_keeps_first_per_group_and_empty_documents(spark):
    docs = documents(
        spark, {1: None, 2: None, 3: "One two", 4: "one  two", 5: "three"}, untidy=True
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_by_id(deduplicated_df, "text") == {
        1: None,
        2: None,
        3: "One two",
        5: "three",
    }


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, {})).components().collect() == []


def test_connected_components_with_chain_star_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (901, 900),
        (900, 901),
    ]
    edges_df = create_local_table(
        spark, [*edges, (7000, 7000), (None, 8000)], "a int, b int"
    )
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        collect_by_id(connected_components(edges_df), "component", key="node")
        == expected
    )
