"""Bayesian network queries. Networks over the six binned survey variables are fitted on complete surveys only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquifold.bayes import inference
from aquifold.bayes.graph import structure_of
from aquifold.bayes.network import Network
from aquifold.bayes.scores import FamilyScorer, compare_structures
from aquifold.bayes.search import learn_structure
from aquifold.plans.network import (
    learn_and_query,
    learn_network,
    load_network,
    save_network,
    score_reports,
)
from aquifold.sources.outputs import Outputs
from aquifold.sources.tables import read_table

NODES = ("annual", "per_capita", "population", "rain", "irrigation", "shortage")

# Assumed causal structure of a shortage, as (parent, child) edges.
SHORTAGE_EDGES = (
    ("rain", "irrigation"),
    ("irrigation", "per_capita"),
    ("per_capita", "annual"),
    ("population", "annual"),
    ("per_capita", "shortage"),
    ("rain", "shortage"),
)
SHORTAGE_STRUCTURE = structure_of(NODES, SHORTAGE_EDGES)


def _build_scorer(spark: SparkSession, data_dir: str) -> FamilyScorer:
    return FamilyScorer(read_table(spark, data_dir, "band_surveys"), NODES)


def _fit_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.fit(read_table(spark, data_dir, "band_surveys"), SHORTAGE_STRUCTURE)


def _fit_network_and_read_cases(
    spark: SparkSession, data_dir: str
) -> tuple[Network, DataFrame]:
    return _fit_network(spark, data_dir), read_table(spark, data_dir, "evidence_cases")


def network_learn_and_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn and save a network of the base table's binned measures and scarcity; run inference on the first row."""
    return learn_and_query(
        read_table(spark, data_dir, "water_use"), Outputs.at(spark, output_dir)
    )


def network_report_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn and save a scarcity network with its bins, then predict each raw report's scarcity probability."""
    outputs = Outputs.at(spark, output_dir)
    learn_network(read_table(spark, data_dir, "water_use"), outputs)
    return score_reports(read_table(spark, data_dir, "water_reports"), outputs)


def network_k2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the K2 score of every node for every possible parent set."""
    scorer = _build_scorer(spark, data_dir)
    return scorer.table(scorer.all_families()).select(
        "node", "parents", "seen_combinations", "k2_score"
    )


def network_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the network structure by hill climbing and return each node's parents and K2 score."""
    scorer = _build_scorer(spark, data_dir)
    return scorer.table(learn_structure(scorer).items()).select(
        "node", "parents", "k2_score"
    )


def network_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually specified networks and score the valid ones by log-likelihood and BIC."""
    return compare_structures(
        _build_scorer(spark, data_dir), read_table(spark, data_dir, "network_edges")
    )


def network_cpds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the shortage network, then return its conditional probability distributions (CPDs)."""
    outputs = Outputs.at(spark, output_dir)
    save_network(_fit_network(spark, data_dir), outputs)
    return load_network(outputs).readable_cpds()


def case_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fully observed case's log-likelihood under the shortage network.

    Used to detect outliers and zero-probability cases.
    """
    return inference.log_likelihoods(*_fit_network_and_read_cases(spark, data_dir))


def network_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact posterior of each shortage state per case, given the case's other observed variables."""
    posteriors = inference.posterior(
        *_fit_network_and_read_cases(spark, data_dir), "shortage"
    )
    return posteriors.withColumnRenamed("state", "shortage_state")


def network_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing variable of a case with its most probable state."""
    return inference.fill_missing(*_fit_network_and_read_cases(spark, data_dir))


def network_classifier_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the network's shortage predictions on new cases, grouped by the number of observed evidence nodes."""
    return inference.evaluate_classifier(
        *_fit_network_and_read_cases(spark, data_dir), "shortage"
    )
