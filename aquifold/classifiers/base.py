"""Base class and helpers shared by all classifier families."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.classifiers.experiment import Experiment
from aquifold.operators.scaling import Scaling
from aquifold.sources import files

Hyperparameters = dict[str, Any]

OUTCOME_KEYS = ("fit", "setting", "held_out")


def build_param_grid(**param_values: Sequence) -> tuple[Hyperparameters, ...]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return tuple(
        dict(zip(param_values, values)) for values in product(*param_values.values())
    )


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted model. It stores the scaling ranges from training, so it expects unscaled features."""

    name: ClassVar[str]
    grid: ClassVar[tuple[Hyperparameters, ...]]
    default_setting: ClassVar[Hyperparameters]

    setting: Hyperparameters
    scaling: Scaling
    parameters: Sequence = ()
    table: DataFrame | None = None

    @classmethod
    @abstractmethod
    def fit(
        cls, experiment: Experiment, setting: Hyperparameters | None = None
    ) -> Self:
        """Train the model for a single-fit experiment. `setting` overrides the default hyperparameters."""

    @classmethod
    @abstractmethod
    def outcomes(
        cls, experiment: Experiment, settings: Sequence[Hyperparameters]
    ) -> DataFrame:
        """Run every fit with every setting and count the scored rows by OUTCOME_KEYS, actual and predicted.

        `fit` and `setting` are indexes; `held_out` is false for the model's training rows.
        """

    @abstractmethod
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of label 1 to rows with non-null features."""

    @property
    def features(self) -> tuple[str, ...]:
        """The model's feature column names."""
        return self.scaling.columns

    @classmethod
    def completed(cls, setting: Hyperparameters | None) -> Hyperparameters:
        """Merge `setting` over the default hyperparameters, rejecting unknown keys."""
        unknown_keys = set(setting or {}) - set(cls.default_setting)
        if unknown_keys:
            raise ValueError(f"{cls.name} has no setting {sorted(unknown_keys)}")
        return {**cls.default_setting, **(setting or {})}

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `predicted` columns; `predicted` is 1 where the probability exceeds 0.5."""
        return self.with_probability(df).withColumn(
            "predicted", (F.col("probability") > 0.5).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as `model.json`, plus a Parquet `table` if it has one."""
        if self.table is not None:
            self.table.write.parquet(f"{path}/table")
        metadata = {
            "family": self.name,
            "setting": self.setting,
            "scaling": self.scaling.ranges,
            "parameters": self.parameters,
            "table": None if self.table is None else self.table.schema.toDDL(),
        }
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata, indent=1))


def read_saved_model(spark: SparkSession, path: str) -> tuple[str, dict[str, Any]]:
    """Read a saved model and return its family name and constructor fields."""
    metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
    return metadata["family"], {
        "setting": metadata["setting"],
        "scaling": Scaling(
            {column: tuple(bounds) for column, bounds in metadata["scaling"].items()}
        ),
        "parameters": metadata["parameters"],
        "table": (
            spark.read.schema(metadata["table"]).parquet(f"{path}/table")
            if metadata["table"]
            else None
        ),
    }
