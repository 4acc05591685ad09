"""Four binary classifier families, and the experiments that tune and evaluate them.

Running every grid search and learning curve takes 669 fits. Run separately, each would scan the table dozens of
times. Instead, each family takes a whole `Experiment` and shares a few scans across all fits and hyperparameters.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from aquifold.classifiers.base import Classifier, read_saved_model

FAMILIES: dict[str, type[Classifier]] = {family.name: family for family in ()}


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a saved classifier of any family from its directory."""
    family_name, fields = read_saved_model(spark, path)
    return FAMILIES[family_name](**fields)
