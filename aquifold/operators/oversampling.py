"""SMOTE (Chawla et al. 2002): oversample a minority class by interpolating between same-class nearest neighbours."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.columns import SEED
from aquifold.functions.draws import random_fraction, random_key
from aquifold.kernels.kdtree import Distance
from aquifold.operators.neighbours import ResultReducer, SearchSpec, search_neighbours
from aquifold.operators.ordering import with_position
from aquifold.runtime import collect_at_most, create_local_table, schema_ddl

DEFAULT_NEIGHBOURS = 5
MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Growth:
    """A class of `size` rows, made up of the given `parts`, that needs `missing` synthetic rows."""

    parts: tuple[int, ...]
    distance: Distance
    size: int
    missing: int

    @property
    def tickets_per_row(self) -> int:
        """The maximum number of times that one row can be sampled as a source."""
        return math.ceil(self.missing / self.size)

    @property
    def shortlist_share(self) -> float:
        """The sampling fraction that yields `missing` replicated rows with a margin of ten standard deviations."""
        return (self.missing + 10 * math.sqrt(self.missing) + 100) / (
            self.size * self.tickets_per_row
        )


def _sample_source_rows(
    df: DataFrame, deficits: Sequence[Growth], seed: int
) -> DataFrame:
    """Sample exactly `missing` rows per deficit, setting their part to the deficit's index.

    Rows are replicated and those with the lowest random keys are selected. Only a prefiltered subset is sorted.
    """
    sampling_params = [
        (part, index, deficit.tickets_per_row, deficit.shortlist_share, deficit.missing)
        for index, deficit in enumerate(deficits)
        for part in deficit.parts
    ]
    params_df = create_local_table(
        df.sparkSession,
        sampling_params,
        "part int, growth int, tickets bigint, share double, missing bigint",
    )
    # Explode in two steps to keep each array short when a tiny class needs heavy oversampling.
    step = math.isqrt(max(deficit.tickets_per_row for deficit in deficits)) + 1
    last_copy = F.col("tickets") - 1
    replicated = (
        df.join(F.broadcast(params_df), "part")
        .withColumn("first", F.explode(F.sequence(F.lit(0), last_copy, F.lit(step))))
        .withColumn(
            "copy",
            F.explode(
                F.sequence("first", F.least(F.col("first") + step - 1, last_copy))
            ),
        )
        .withColumn(
            "ticket", random_fraction("smote source", "row_id", "copy", seed=seed)
        )
    )
    prefiltered = replicated.filter(F.col("ticket") < F.col("share"))
    ranked = with_position(prefiltered, ["ticket", "row_id", "copy"], ["growth"])
    sampled = ranked.filter(F.col("position") < F.col("missing"))
    return sampled.withColumn("part", F.col("growth")).select(
        (F.col("position") + 1).alias("point_id"), *df.columns
    )


def _select_neighbours(
    answers: pa.Table, keep: Sequence[str], neighbours: int
) -> pa.Table:
    """Return each source's `keep` columns and a `partner`, chosen from its nearest other rows by random key `_lot`."""
    neighbour_lists = answers["neighbours"].combine_chunks()
    flattened = neighbour_lists.flatten()
    sizes = neighbour_lists.value_lengths().to_numpy()
    source_idx = np.repeat(np.arange(len(neighbour_lists)), sizes)
    non_self_idx = np.flatnonzero(
        pc.not_equal(
            flattened.field("row_id"), answers["row_id"].take(source_idx)
        ).fill_null(False)
    )
    counts = np.bincount(source_idx[non_self_idx], minlength=len(neighbour_lists))
    choice = (
        np.cumsum(counts)
        - counts
        + answers["_lot"].to_numpy() % np.maximum(np.minimum(counts, neighbours), 1)
    )
    partner_idx = np.cumsum(sizes) - sizes
    partner_idx[counts > 0] = non_self_idx[choice[counts > 0]]
    return answers.select(keep).append_column(
        "partner", flattened.take(pa.array(partner_idx, mask=sizes == 0))
    )


def synthetic_rows(
    df: DataFrame,
    features: Sequence[str],
    deficits: Sequence[Growth],
    neighbours: int = DEFAULT_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic points from rows with row_id and part.

    Returns (growth, point_id, features, source_id, neighbour_id), where growth is the index into `deficits` and
    point_id starts at 1. Each point is interpolated uniformly between a random source row and a random one of its
    nearest same-class neighbours. A row with no same-class neighbour is duplicated unchanged.
    """
    points = df.select(
        "row_id", "part", *[F.col(name).cast("double") for name in features]
    )
    searches = [
        SearchSpec((index,), deficit.parts, deficit.distance)
        for index, deficit in enumerate(deficits)
    ]
    selection_key = random_key("smote neighbour", "row_id", "point_id", seed=seed)
    sources = _sample_source_rows(points, deficits, seed).withColumn(
        "_lot", selection_key
    )
    candidate_count = deficits[0].size if len(deficits) == 1 else None
    source_df = sources.drop("part", "_lot")
    neighbour_df = points.drop("part")
    schema = f"search int, {schema_ddl(source_df)}, partner struct<distance double, {schema_ddl(neighbour_df)}>"
    reducer = ResultReducer(
        partial(
            _select_neighbours,
            keep=["search", *source_df.columns],
            neighbours=neighbours,
        ),
        schema,
    )
    paired = search_neighbours(
        sources,
        points,
        features,
        searches,
        neighbours + 1,
        carry=features,
        digest=reducer,
        candidate_rows=candidate_count,
    )
    weight = random_fraction("smote step", "row_id", "point_id", seed=seed)
    return paired.select(
        F.col("search").alias("growth"),
        "point_id",
        *[
            (F.col(name) + weight * (F.col("partner")[name] - F.col(name))).alias(name)
            for name in features
        ],
        F.col("row_id").alias("source_id"),
        F.col("partner.row_id").alias("neighbour_id"),
    )


def oversample(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    required: Sequence[int] = (),
    neighbours: int = DEFAULT_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Oversample every class to the size of the majority class. Input rows must be scaled and free of nulls.

    Returns (is_synthetic, point_id, label, features, source_id, neighbour_id). An original row's point_id is its
    row_id; synthetic rows are numbered from 1. Each minority class must have more than `neighbours` rows, including
    `required` classes that are absent from the input.
    """
    null_id = F.lit(None).cast("long")
    originals = df.select(
        F.lit(False).alias("is_synthetic"),
        F.col("row_id").alias("point_id"),
        label,
        *[F.col(name).cast("double") for name in features],
        null_id.alias("source_id"),
        null_id.alias("neighbour_id"),
    )
    sizes = dict.fromkeys(required, 0) | dict(
        collect_at_most(df.groupBy(label).count(), MAX_CLASSES, "classes")
    )
    majority_size = max(sizes.values(), default=0)
    minority_labels = sorted(
        value for value, size in sizes.items() if size < majority_size
    )
    for value in minority_labels:
        if sizes[value] <= neighbours:
            raise ValueError(
                f"class {value} has {sizes[value]} rows, but oversampling needs {neighbours + 1}"
            )
    if not minority_labels:
        return originals

    distance = Distance((1.0,) * len(features))
    deficits = [
        Growth((value,), distance, sizes[value], majority_size - sizes[value])
        for value in minority_labels
    ]
    synthetic = synthetic_rows(
        df.withColumn("part", F.col(label).cast("int")),
        features,
        deficits,
        neighbours,
        seed,
    )
    id_offsets = list(accumulate((deficit.missing for deficit in deficits), initial=0))
    metadata_columns = {
        "is_synthetic": F.lit(True),
        "point_id": F.col("point_id") + F.lit(id_offsets)[F.col("growth")],
        label: F.lit(minority_labels)[F.col("growth")],
    }
    return originals.unionByName(synthetic.withColumns(metadata_columns).drop("growth"))
