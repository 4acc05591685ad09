"""Connected components on DataFrames, using alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.llm.frames import stored, stored_step


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum smaller neighbour and whether it has more than one smaller neighbour."""
    min_neighbour = F.min("low").alias("lowest")
    has_multiple = (F.min("low") != F.max("low")).alias("forks")
    return stored(
        edges.groupBy(F.col("high").alias("node")).agg(min_neighbour, has_multiple)
    )


@stored_step
def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node linked to another node. The component id is its smallest node.

    `links` has two columns of the same orderable type. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored. A chain of n nodes takes about log n iterations, each of which is materialized. Neighbours are
    only ever reduced to their minimum, using partial aggregation, and adaptive query execution splits the skewed joins
    on high-degree nodes.
    """
    src, dst = F.col("first"), F.col("second")
    pairs = links.toDF("first", "second").filter(src != dst)
    edges = stored(
        pairs.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
    )
    if edges.isEmpty():
        return edges.toDF("node", "component")

    while True:
        min_neighbours = _find_min_neighbours(edges)
        min_by_low = min_neighbours.withColumnRenamed("node", "low")
        if (
            min_neighbours.filter("forks").isEmpty()
            and edges.join(min_by_low, "low", "left_semi").isEmpty()
        ):
            roots = (
                min_neighbours.select("lowest").distinct().select("lowest", "lowest")
            )
            return min_neighbours.drop("forks").union(roots).toDF("node", "component")

        # Large-star: replace each edge's lower endpoint with that endpoint's minimum smaller neighbour, if any.
        large_star = stored(
            edges.join(min_by_low, "low", "left").select(
                "high", F.coalesce("lowest", "low").alias("low")
            )
        )
        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        edges_with_min = large_star.join(
            _find_min_neighbours(large_star).withColumnRenamed("node", "high"), "high"
        )
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = stored(
            edges_with_min.select(
                new_high.alias("high"), F.col("lowest").alias("low")
            ).distinct()
        )
