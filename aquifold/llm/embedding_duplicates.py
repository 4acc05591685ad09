"""Find near-duplicate embeddings with a k-NN graph refined by NN-descent (Dong, Charikar and Li 2011).

A link is a pair of vectors whose cosine similarity reaches the threshold.

1. Exact duplicates are grouped, and only one representative per group is processed further.
2. The leaves of a few random projection trees provide each vector's initial neighbours.
3. Each NN-descent iteration compares the neighbours and reverse neighbours of a vector with each other, and each keeps
   its best candidates. Only pairs involving a new neighbour are compared, and iteration stops when no list changes.
4. A neighbour list that contains only links doubles in capacity. A vector that fills the maximum capacity is saturated
   (the `crowded` column). Its list is dropped, it stays connected to every match it is compared with, and its links are
   counted exactly within its connected component.
5. Recall is estimated by comparing a sample against all vectors. While it is below the target, more trees are added
   and NN-descent resumes.

Links are never evicted from a list, pairs among saturated vectors are not enumerated, and every link is verified with a
double-precision cosine similarity.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.kernels.arrays import find_run_starts
from aquifold.llm.components import connected_components
from aquifold.llm.frames import (
    broadcast_join_if_small,
    interim_tables,
    map_groups,
    deduplicate_by_id,
    stored,
    stored_step,
)
from aquifold.llm.kernels.batches import Batches, flatten_list_array
from aquifold.llm.kernels.cosines import (
    LocalJoin,
    pairwise_cosines,
    rescale_vectors,
    hyperplane_codes,
)
from aquifold.llm.kernels.text import offsets_to_segment_ids
from aquifold.operators.joins import lookup_join
from aquifold.operators.ordering import with_position
from aquifold.operators.rows import union_all
from aquifold.operators.tallies import sum_arrays_by_key
from aquifold.runtime import choose_partition_count

# Approximate (min, max) number of vectors on each side of a tile used to count the links of saturated vectors.
TILE_VECTORS = (1024, 16_384)

_MIN_TREES = 8
_TREE_BATCH_SIZE = 4
_ROW_BATCH_SIZE = 512
_EDGE_SCHEMA = "vec_id bigint, other bigint, cosine double"


@dataclass(frozen=True)
class NNDescentSettings:
    """Tuning parameters for NN-descent.

    Neighbour lists grow from `neighbours` to `max_neighbours` entries. The forest starts with `trees` trees of
    `leaf_size` vectors per leaf, and doubles, up to `max_trees`, until the recall estimated on a sample of
    `audit_vectors` vectors reaches `recall`.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    trees: int | None = None
    max_trees: int = 512
    leaf_size: int = 512
    audit_vectors: int = 2048
    recall: float = 0.95

    def first_trees(self, vectors: int, threshold: float) -> int:
        """Return the initial number of trees: `trees` if set, else enough to find an isolated pair at the threshold.

        The default is conservative because links may be too rare to appear in the recall sample. A random hyperplane
        separates two vectors with a probability proportional to their angle (Charikar 2002).
        """
        same_leaf_prob = (1 - math.acos(threshold) / math.pi) ** (
            max(math.log2(vectors / self.leaf_size), 0) + 0.5
        )
        required_trees = math.log1p(-min(self.recall, 0.99)) / math.log1p(
            -min(same_leaf_prob, 0.99)
        )
        return self.trees or max(math.ceil(required_trees), _MIN_TREES)


class NearDuplicates(NamedTuple):
    """The result of a near-duplicate search.

    `vectors` has (vec_id, n_links, component_id, kept, representative) for every vector.

    `edges` has (vec_id, other, cosine) for the links between representatives, with the smaller id first. It includes
    only a subset of the links of a saturated vector. `recall` is the mean fraction of true links found per sampled
    vector, after building `trees` trees and running `steps` NN-descent iterations.
    """

    vectors: DataFrame
    edges: DataFrame
    recall: float
    trees: int
    steps: int


@stored_step
def _classes(rows: DataFrame) -> DataFrame:
    """Group exact duplicates by a 128-bit hash and return (vec_id, representative, copies) for every row.

    Invalid vectors are not hashed and get `copies` = 0.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    hashed = stored(
        rows.select(
            "vec_id",
            F.when(is_finite & F.exists("embedding", lambda x: x != 0), digest).alias(
                "key"
            ),
        )
    )
    groups = (
        hashed.dropna()
        .groupBy("key")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    return lookup_join(
        hashed, stored(groups.where("copies > 1")), "key", "vec_id"
    ).select(
        "vec_id",
        F.coalesce("first", "vec_id").alias("representative"),
        F.coalesce("copies", F.col("key").isNotNull().cast("long")).alias("copies"),
    )


def _generate_candidate_edges(members: DataFrame, join: LocalJoin) -> DataFrame:
    """Run a local join within each bounded group of (group, vec_id, embedding, bar, fresh, known) and return the edges.

    An edge with a null cosine marks a saturated vector.
    """

    def join_groups(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, cutoffs, is_new = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("vec_id", "bar", "fresh")
        )
        vectors, (known_ids, offsets), results = (
            rescale_vectors(batch["embedding"]),
            flatten_list_array(batch["known"]),
            [],
        )
        for start, stop in pairwise(
            [*find_run_starts(batch["group"].to_numpy()).tolist(), len(batch)]
        ):
            group = slice(start, stop)
            neighbour_ids = known_ids[offsets[start] : offsets[stop]].to_numpy()
            pair_mask = is_new[group, None] | is_new[group]
            positions = np.minimum(
                np.searchsorted(ids[group], neighbour_ids), stop - start - 1
            )
            in_group = ids[group][positions] == neighbour_ids
            pair_mask[
                offsets_to_segment_ids(offsets[start : stop + 1])[in_group],
                positions[in_group],
            ] = False
            candidates = join.offers(vectors[group], cutoffs[group], pair_mask)
            results.append(
                (
                    ids[group][candidates.member],
                    ids[group][candidates.other],
                    candidates.cosine,
                )
            )
        src_ids, dst_ids, cosines = map(np.concatenate, zip(*results))
        return pa.record_batch(
            {
                "vec_id": src_ids,
                "other": dst_ids,
                "cosine": pa.array(cosines, from_pandas=True),
            }
        )

    edges = map_groups(members, "group", ["vec_id"], join_groups, _EDGE_SCHEMA)
    deduplicated = edges.groupBy("vec_id", "other", F.isnull("cosine")).agg(
        F.max("cosine").alias("cosine")
    )
    return deduplicated.select(*edges.columns)


@stored_step
def _generate_leaf_candidates(
    vectors: DataFrame, trees: Sequence[int], leaf_size: int, join: LocalJoin
) -> DataFrame:
    """Generate candidate edges from the leaves of the given trees.

    Each leaf is a contiguous range of the vectors sorted by hyperplane code, so leaf sizes stay bounded.
    """

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = rescale_vectors(batch["embedding"])
            for tree in trees:
                columns = [
                    batch["vec_id"],
                    np.full(len(batch), tree),
                    hyperplane_codes(points, tree),
                ]
                yield pa.record_batch(columns, ["vec_id", "tree", "code"])

    codes = vectors.mapInArrow(encode, "vec_id bigint, tree bigint, code bigint")
    ranked = with_position(codes, ["tree", "code", F.xxhash64("tree", "vec_id")])
    tree_size = f"(group_size div {len(trees)})"
    leaf_id = F.xxhash64(
        "tree",
        F.expr(
            f"floor(position % {tree_size} / {tree_size} * ceil({tree_size} / {leaf_size}))"
        ),
    )
    leaves = stored(
        ranked.groupBy("vec_id").agg(F.collect_list(leaf_id).alias("leaves"))
    )
    member_exprs = (
        "explode(leaves) AS group",
        "-1D AS bar",
        "true AS fresh",
        "cast(null AS array<bigint>) AS known",
    )
    return _generate_candidate_edges(
        broadcast_join_if_small(vectors, leaves, "vec_id").selectExpr(
            "vec_id", "embedding", *member_exprs
        ),
        join,
    )


class _NeighbourGraph:
    """The k-NN graph that NN-descent refines.

    `lists` has (vec_id, crowded, bar, neighbours) for each vector with at least one candidate, where `bar` is the cosine
    cutoff for entering its list. `links` accumulates every candidate edge that reached the threshold or marked a
    saturated vector.
    """

    def __init__(self, vectors: DataFrame, join: LocalJoin) -> None:
        self._vectors, self._join = vectors, join
        self.lists: DataFrame | None = None
        self.links: DataFrame | None = None
        self.steps = 0

    def take(self, candidates: DataFrame) -> None:
        """Merge materialised candidate edges into the neighbour lists, doubling any list that contains only links."""
        threshold, min_capacity, max_capacity = self._join
        links = candidates.where(F.isnull("cosine") | (F.col("cosine") >= threshold))
        self.links = links if self.links is None else self.links.union(links)

        edges = candidates.withColumn("fresh", F.lit(True))
        if self.lists is not None:
            existing_edges = self.lists.select("vec_id", F.inline_outer("neighbours"))
            edges = edges.unionByName(existing_edges.withColumn("fresh", F.lit(False)))
        # Map the saturation marker (a null cosine) to infinity so that it sorts before the vector's other edges.
        similarity = F.max(F.coalesce("cosine", F.lit(math.inf))).alias("cosine")
        merged = edges.groupBy("vec_id", "other").agg(
            similarity, F.bool_and("fresh").alias("fresh")
        )
        rank = F.row_number().over(
            Window.partitionBy("vec_id").orderBy(F.desc("cosine"), F.desc("other"))
        )
        top_k = (
            merged.withColumn("rank", rank)
            .where(F.col("rank") <= max_capacity)
            .groupBy("vec_id")
        )
        sorted_edges = F.sort_array(
            F.collect_list(F.struct("cosine", "other", "fresh")), asc=False
        )
        adjacency = top_k.agg(
            sorted_edges.alias("all"),
            F.count_if(F.col("cosine") >= threshold).alias("links"),
        )

        doublings = F.length(F.expr(f"bin(2 * (links div {min_capacity}) + 1)")) - 1
        capacity = F.least(
            F.pow(F.lit(2), doublings) * min_capacity, F.lit(max_capacity)
        ).cast("int")
        is_saturated = (F.col("links") >= max_capacity) | (
            F.col("all")[0].cosine == math.inf
        )
        cutoff = F.when(is_saturated, math.inf).otherwise(
            F.coalesce(F.get("all", capacity - 1).cosine, F.lit(-1.0))
        )
        neighbours = F.slice("all", 1, F.when(is_saturated, 0).otherwise(capacity))
        self.lists = stored(
            adjacency.select(
                "vec_id",
                is_saturated.alias("crowded"),
                cutoff.alias("bar"),
                neighbours.alias("neighbours"),
            )
        )

    def _neighbourhoods(self) -> DataFrame:
        """Return (vec_id, group, fresh) rows, with one local join group per vector that has a new neighbour.

        A group contains the vector itself, its neighbours and a sample of its reverse neighbours.
        """
        edges = self.lists.select("vec_id", F.inline("neighbours"))
        forward = edges.selectExpr("vec_id AS group", "other AS vec_id", "fresh")
        window = Window.partitionBy("other").orderBy(
            ~F.col("fresh"), F.xxhash64("vec_id", "other", F.lit(self.steps))
        )
        sampled = edges.withColumn("turn", F.row_number().over(window)).where(
            F.col("turn") <= self._join.max_neighbours
        )
        bidirectional = forward.union(
            sampled.select("other", "vec_id", "fresh")
        ).repartition("group")
        members = (
            bidirectional.groupBy("group", "vec_id")
            .agg(F.bool_or("fresh").alias("fresh"))
            .groupBy("group")
        )
        groups = members.agg(
            F.collect_list(F.struct("vec_id", "fresh")).alias("members")
        )
        changed = groups.where(
            "size(members) > 1 AND array_contains(members.fresh, true)"
        )
        return changed.selectExpr(
            "group",
            "inline(array_append(members, struct(group AS vec_id, false AS fresh)))",
        )

    def _next_offers(self) -> DataFrame | None:
        """Return the materialised candidate edges of the next iteration, or None if no neighbour list has changed.

        The iteration's temporary copy of the vectors is deleted afterwards.
        """
        with interim_tables() as store_result:
            if (members := stored(self._neighbourhoods())).isEmpty():
                return None
            list_state = self.lists.select(
                "vec_id", "bar", F.col("neighbours.other").alias("known")
            )
            active_vectors = broadcast_join_if_small(
                self._vectors, members.select("vec_id"), "vec_id", "left_semi"
            )
            enriched = stored(
                active_vectors.join(list_state, "vec_id", "left")
                .fillna({"bar": -1.0})
                .drop("copies")
            )
            return store_result(
                _generate_candidate_edges(
                    lookup_join(members, enriched, "vec_id", "group", "inner"),
                    self._join,
                )
            )

    def descend(self) -> None:
        """Run NN-descent iterations until no neighbour list changes."""
        while (candidates := self._next_offers()) is not None:
            self.take(candidates)
            self.steps += 1

    def edges(self) -> DataFrame:
        """Return the links found so far as deduplicated, undirected edges."""
        endpoints = F.least("vec_id", "other").alias("vec_id"), F.greatest(
            "vec_id", "other"
        ).alias("other")
        return (
            self.links.dropna().groupBy(*endpoints).agg(F.max("cosine").alias("cosine"))
        )


def _flag_core_vectors(members: DataFrame, join: LocalJoin) -> DataFrame:
    """Add a `core` flag for saturated vectors that are close to the centroid of their component's saturated vectors.

    The cutoff guarantees that all core vectors of a component are linked to each other.
    """
    scale = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    scaled = members.withColumn("scale", scale).withColumn(
        "point", F.expr("transform(embedding, x -> x / scale)")
    )

    def dot(left: str, right: str) -> Column:
        return F.expr(
            f"aggregate(zip_with({left}, {right}, (x, y) -> nvl(x * y, 0)), 0D, (sum, x) -> sum + x)"
        )

    coordinates = scaled.where("crowded").select("component", F.posexplode("point"))
    sums = coordinates.groupBy("component", "pos").agg(
        F.struct("pos", F.sum("col").alias("sum")).alias("axis")
    )
    centroids = stored(
        sums.groupBy("component").agg(
            F.sort_array(F.collect_list("axis")).sum.alias("centre")
        )
    )
    cosine = F.try_divide(
        dot("point", "centre"), F.sqrt(dot("point", "point") * dot("centre", "centre"))
    )
    is_core = F.col("crowded") & F.coalesce(cosine >= join.core, F.lit(False))
    return lookup_join(scaled, centroids, "component", "vec_id").select(
        *members.columns, is_core.alias("core")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Build the tiles of a per-component cross join of saturated vectors (side 0) and non-core members (side 1)."""
    target_blocks = math.sqrt(choose_partition_count(members.sparkSession))

    def count_blocks(side_filter: Column) -> Column:
        min_blocks, max_blocks = (
            F.count_if(side_filter) / size for size in reversed(TILE_VECTORS)
        )
        return F.ceil(F.greatest(min_blocks, F.least(max_blocks, F.lit(target_blocks))))

    side_filters = F.col("crowded"), ~F.col("core")
    grids = (
        members.groupBy("component")
        .agg(F.array(*map(count_blocks, side_filters)).alias("grid"))
        .where("grid[1] > 0")
    )
    with_grid = lookup_join(members, stored(grids), "component", "vec_id", "inner")

    def assign_tiles(side: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col("grid")[side])
        other_blocks = F.expr(f"sequence(0, grid[{1 - side}] - 1)")
        replicated = with_grid.where(side_filters[side]).withColumn(
            "met", F.explode(other_blocks)
        )
        tile_id = F.xxhash64("component", *(("met", block) if side else (block, "met")))
        return replicated.select(
            tile_id.alias("tile"), F.lit(side).alias("side"), *members.columns
        )

    return assign_tiles(0).union(assign_tiles(1))


@stored_step
def _count_saturated_links(members: DataFrame, join: LocalJoin) -> DataFrame:
    """Count the links with a saturated endpoint in the given components, as partial (vec_id, n_links) rows to be summed.

    Link counts within a core are derived from its size. The remaining pairs are compared in tiles, which return only
    counts.
    """

    def count_links(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = "vec_id", "copies", "side", "core", "crowded"
        ids, copies, sides, is_core, is_saturated = (
            batch[name].to_numpy(zero_copy_only=False) for name in columns
        )
        vectors = rescale_vectors(batch["embedding"])
        counts = np.zeros(len(batch))
        for start, stop in pairwise(
            [*find_run_starts(batch["tile"].to_numpy()).tolist(), len(batch)]
        ):
            right = np.arange(start + np.searchsorted(sides[start:stop], 1), stop)
            for chunk_start in (
                range(start, stop - len(right), _ROW_BATCH_SIZE) if len(right) else ()
            ):
                left = np.arange(
                    chunk_start, min(chunk_start + _ROW_BATCH_SIZE, right[0])
                )
                linked = (
                    pairwise_cosines(vectors[left], vectors[right]) >= join.threshold
                )
                linked = (linked & (ids[left, None] != ids[right])).astype(np.float64)
                counts[left] += linked @ copies[right]
                # A saturated non-core vector counts only its links to the core here; the rest are counted on side 0.
                counts[right] += np.where(
                    is_saturated[right],
                    (copies * is_core)[left] @ linked,
                    copies[left] @ linked,
                )
        return pa.record_batch(
            {"vec_id": ids[counts > 0], "n_links": counts[counts > 0].astype(np.int64)}
        )

    members = stored(_flag_core_vectors(stored(members), join))
    core_members = members.where("core").select("component", "vec_id", "copies")
    core_sizes = stored(
        core_members.groupBy("component").agg(F.sum("copies").alias("size"))
    )
    core_counts = lookup_join(
        core_members, core_sizes, "component", "vec_id"
    ).selectExpr("vec_id", "size - copies AS n_links")
    return core_counts.union(
        map_groups(
            _tiles(members),
            "tile",
            ["side"],
            count_links,
            "vec_id bigint, n_links bigint",
        )
    )


@stored_step
def _summarise_linked_vectors(
    vectors: DataFrame, graph: _NeighbourGraph, join: LocalJoin
) -> DataFrame:
    """Return (vec_id, component, n_links) for each linked representative, weighting links by the neighbour's copies."""
    components = connected_components(graph.links.select("vec_id", "other")).toDF(
        "vec_id", "component"
    )
    saturated = graph.lists.where("crowded").select("vec_id", "crowded")
    nodes = (
        components.join(saturated, "vec_id", "left")
        .fillna(False)
        .join(vectors.select("vec_id", "copies"), "vec_id")
    )
    nodes = stored(nodes)

    unsaturated = nodes.where("NOT crowded")
    edges = graph.edges()
    bidirectional = edges.selectExpr(
        "inline(array(struct(vec_id, other), struct(other AS vec_id, vec_id AS other)))"
    )
    weighted = bidirectional.join(
        unsaturated.selectExpr("vec_id AS other", "copies AS n_links"), "other"
    )
    counts = weighted.join(unsaturated, "vec_id", "left_semi").select(
        "vec_id", "n_links"
    )
    if not saturated.isEmpty():
        members = stored(
            nodes.join(
                nodes.where("crowded").select("component").distinct(), "component"
            )
        )
        counts = counts.union(
            _count_saturated_links(
                broadcast_join_if_small(vectors.drop("copies"), members, "vec_id"), join
            )
        )
    return components.join(
        counts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id"
    )


def _count_links_brute_force(
    vectors: DataFrame, sample_size: int, threshold: float
) -> DataFrame:
    """Compare a sample against all vectors in one scan, and return (vec_id, true_links) for those that have links."""
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
    )
    ids = sample["vec_id"].to_numpy()
    points = rescale_vectors(sample["embedding"].chunk(0))

    def count_links(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            chunk = batch.slice(start, _ROW_BATCH_SIZE)
            linked = (
                pairwise_cosines(points, rescale_vectors(chunk["embedding"]))
                >= threshold
            )
            sample_idx, chunk_idx = np.nonzero(linked)
            copies = chunk["copies"].to_numpy()[chunk_idx] * (
                ids[sample_idx] != chunk["vec_id"].to_numpy()[chunk_idx]
            )
            yield 0, np.bincount(sample_idx, copies, len(ids))

    counts = sum_arrays_by_key(vectors, count_links)[0]
    return vectors.sparkSession.createDataFrame(
        pa.table({"vec_id": ids[counts > 0], "true_links": counts[counts > 0]})
    )


def _estimate_recall(linked: DataFrame, ground_truth: DataFrame) -> float:
    recall_sum = (
        linked.join(F.broadcast(ground_truth), "vec_id")
        .agg(F.sum(F.col("n_links") / F.col("true_links")))
        .first()[0]
    )
    sample_size = ground_truth.count()
    return (recall_sum or 0.0) / sample_size if sample_size else 1.0


def find_near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: NNDescentSettings = NNDescentSettings(),
) -> NearDuplicates:
    """Link rows of (vec_id, embedding) whose cosine similarity is at least `threshold`.

    The search is approximate: it may miss links, but never reports false positives. It warns if the target recall is
    not reached within `max_trees`.

    `n_links` is the number of other vectors directly linked to a vector. `component_id` is the smallest id in its
    connected component, and the vector with that id is marked `kept`. `representative` is the smallest id with an
    identical vector. The threshold is inclusive, and shorter vectors are treated as zero-padded.

    Vectors that are null, empty or all zero, or that contain a null or non-finite element, are never linked. Rows with
    a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    join = LocalJoin(threshold, settings.neighbours, settings.max_neighbours)
    rows = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    exact_groups = _classes(rows)
    representatives = exact_groups.where(
        "vec_id = representative AND copies > 0"
    ).select("vec_id", "copies")
    vectors = stored(broadcast_join_if_small(rows, representatives, "vec_id"))

    def build_result(
        linked: DataFrame, edges: DataFrame, *metrics: float
    ) -> NearDuplicates:
        labelled = lookup_join(
            exact_groups,
            linked.withColumnRenamed("vec_id", "representative"),
            "representative",
            "vec_id",
        )
        links_expr = "greatest(copies - 1, 0) + nvl(n_links, 0)"
        component_expr = "nvl(component, representative)"
        columns = (
            f"{links_expr} AS n_links",
            f"{component_expr} AS component_id",
            f"vec_id = {component_expr} AS kept",
        )
        return NearDuplicates(
            labelled.selectExpr("vec_id", *columns, "representative"), edges, *metrics
        )

    if not (num_vectors := vectors.count()):
        empty_edges = vectors.selectExpr("vec_id", "vec_id AS other", "1D AS cosine")
        return build_result(
            empty_edges.selectExpr("vec_id", "other AS component", "0L AS n_links"),
            empty_edges,
            1.0,
            0,
            0,
        )

    graph = _NeighbourGraph(vectors, join)
    ground_truth = _count_links_brute_force(vectors, settings.audit_vectors, threshold)
    trees, recall = 0, -1.0
    while recall < settings.recall and trees < settings.max_trees:
        # Double the forest each round so that few recall checks are needed, even if a large table requires many trees.
        new_trees = range(
            trees,
            trees := min(
                2 * trees or settings.first_trees(num_vectors, threshold),
                settings.max_trees,
            ),
        )
        graph.take(
            union_all(
                _generate_leaf_candidates(vectors, batch, settings.leaf_size, join)
                for batch in batched(new_trees, _TREE_BATCH_SIZE)
            )
        )
        graph.descend()
        recall = _estimate_recall(
            linked := _summarise_linked_vectors(vectors, graph, join), ground_truth
        )
    if recall < settings.recall:
        warnings.warn(
            f"{trees} trees reach a recall of only {recall:.3f}; raise max_trees or leaf_size",
            stacklevel=2,
        )
    return build_result(linked, graph.edges(), recall, trees, graph.steps)
