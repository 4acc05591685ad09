"""Tests for Bayesian network scoring, structure search and inference against direct computation."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from aquifold.queries import networks
from aquifold.runtime import create_local_table
from tests.support import assert_rows_equal, resources


def reference_scores(
    pdf: pd.DataFrame, node: str, parents: tuple
) -> tuple[float, float, int]:
    """Return the K2 score, log-likelihood and number of free parameters for a node given its parents."""
    joint_counts = Counter(map(tuple, pdf[[*parents, node]].to_numpy().tolist()))
    parent_counts = Counter(key[:-1] for key in joint_counts.elements())
    cardinality = pdf[node].nunique()
    k2 = sum(
        math.lgamma(cardinality) - math.lgamma(n + cardinality)
        for n in parent_counts.values()
    )
    k2 += sum(math.lgamma(n + 1) for n in joint_counts.values())
    log_likelihood = sum(
        n * math.log(n / parent_counts[key[:-1]]) for key, n in joint_counts.items()
    )
    return (
        k2,
        log_likelihood,
        (cardinality - 1) * math.prod(pdf[parent].nunique() for parent in parents),
    )


def answers(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/band_surveys.parquet")[
        list(networks.NODES)
    ].dropna()


@pytest.fixture
def pairs(spark):
    return create_local_table(
        spark,
        [(0, 0)] * 3 + [(0, 1), (1, 0)] + [(1, 1)] * 3 + [(None, 1), (5, None)],
        "a int, b int",
    )


def test_candidate_networks_are_validated_and_scored(spark, data_dir):
    surveys, expected = answers(data_dir), []
    for name, edge_rows in pd.read_parquet(f"{data_dir}/network_edges.parquet").groupby(
        "network_name"
    ):
        edges = set(
            map(tuple, edge_rows[["parent_node", "child_node"]].dropna().to_numpy())
        )
        if name in ("feedback", "self_driven", "with_tariff"):
            expected.append((name, len(edges), False, None, None, None))
            continue
        families = [
            (node, tuple(parent for parent, child in edges if child == node))
            for node in surveys
        ]
        _, log_likelihood, num_params = map(
            sum, zip(*[reference_scores(surveys, *family) for family in families])
        )
        expected.append(
            (
                name,
                len(edges),
                True,
                num_params,
                log_likelihood,
                log_likelihood - 0.5 * math.log(len(surveys)) * num_params,
            )
        )
    assert_rows_equal(networks.network_comparison(spark, data_dir), expected)
