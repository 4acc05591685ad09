"""Exact Jaccard similarity self-join on word shingles, using parity sketches to generate candidates.

1. Documents with identical shingle sets form an equivalence class. Only the representative (smallest id) is processed.
2. Sketch parts are counted across the corpus. Similar sets must share one of their rarest parts, so each document
   drops the frequent parts caused by boilerplate. This leaves most documents with no shared parts.
3. Each document is grouped under the leaders of its remaining parts, where a part's leader is the smallest id that has
   it. Similar documents thus share a leader, and each text is shuffled only a few times however many parts match.
4. Each leader's group is verified in tiles of bounded size, first by Hamming distance and then by exact set comparison.
5. In large groups, shingles unique to one member give an upper bound on similarity. This avoids pairwise comparison of
   pages that share a template but fall below the threshold.

Shingles are compared by their 64-bit hashes. Candidates are never capped or sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import sum_or_zero
from aquifold.kernels.arrays import find_run_starts
from aquifold.llm.components import connected_components
from aquifold.llm.fingerprints import find_duplicate_fingerprints
from aquifold.llm.frames import (
    broadcast_join_if_small,
    map_groups,
    stored,
    stored_step,
    select_texts,
    exclude_doc_ids,
)
from aquifold.llm.kernels.batches import Batches, iter_text_slices
from aquifold.llm.kernels.sketches import (
    PART_DTYPE,
    ShingleSets,
    JaccardVerifier,
    build_sketch_parts,
)
from aquifold.llm.kernels.text import build_binary_array, offsets_to_segment_ids
from aquifold.operators.rows import union_all
from aquifold.runtime import choose_partition_count

# Target block size. A tile compares two blocks of the same group.
BLOCK_DOCUMENTS = 96
BLOCK_SHINGLES = 60_000

_MOST_GROWTH = 32
# Up to this many blocks of documents are compared with their whole group without first trying to prune them.
_FEW_BLOCKS = 8
_PAIR = pa.schema(
    [("doc_id", pa.int64()), ("other_id", pa.int64()), ("similarity", pa.float64())]
)


@dataclass(frozen=True)
class _SimilarityKernel:
    """Executor-side batch functions. Probe rows come first in a tile, and each is compared with all later rows."""

    shingle_words: int
    threshold: Fraction

    def profile(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
            digests = build_binary_array(
                shingle_sets.digests().ravel(), 16 * np.arange(len(batch) + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": digests,
                }
            )

    def parts(self, batch: pa.RecordBatch) -> np.ndarray:
        shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
        return build_sketch_parts(
            shingle_sets, batch["doc_id"].to_numpy(), self.threshold
        )

    def sole_holders(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each slice's distinct shingles, with a doc_id that is null if several of its documents share one."""
        for batch in iter_text_slices(batches):
            shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
            shingles, first_indices, doc_counts = np.unique(
                shingle_sets.hashes, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(
                pa.array(
                    offsets_to_segment_ids(shingle_sets.offsets)[first_indices],
                    mask=doc_counts > 1,
                )
            )
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "doc_id": doc_ids}
            )

    def _tiles(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[JaccardVerifier, np.ndarray, int]]:
        shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
        doc_ids = batch["doc_id"].to_numpy()
        is_probe = batch["side"].to_numpy() == 0
        for start, stop in pairwise(
            [*find_run_starts(batch["tile"].to_numpy()).tolist(), len(batch)]
        ):
            n_probes = min(is_probe[start:stop].sum(), stop - start - 1)
            yield JaccardVerifier(
                shingle_sets.take(np.arange(start, stop)), self.threshold
            ), doc_ids[start:stop], n_probes

    def roots(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Label each row with the smallest id it is connected to in its tile, skipping pairs already connected."""
        tile_roots = []
        for verifier, doc_ids, n_probes in self._tiles(batch):
            roots = doc_ids.copy()
            for row in range(n_probes):
                matches, _ = verifier.partners(
                    row, row + np.flatnonzero(roots[row:] != roots[row])
                )
                if len(matches):
                    roots_to_merge = np.append(roots[matches], roots[row])
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
            tile_roots.append(roots)
        return batch.select(["leader", "doc_id", "n_shingles"]).append_column(
            "root", pa.array(np.concatenate(tile_roots))
        )

    def pairs(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        pair_batches = [pa.RecordBatch.from_pylist([], _PAIR)]
        for verifier, doc_ids, n_probes in self._tiles(batch):
            for row in range(n_probes):
                matches, overlap = verifier.partners(
                    row, n_probes + np.flatnonzero(doc_ids[n_probes:] > doc_ids[row])
                )
                similarity = overlap / (
                    verifier.sizes[matches] + verifier.sizes[row] - overlap
                )
                columns = [
                    np.full(len(matches), doc_ids[row]),
                    doc_ids[matches],
                    similarity,
                ]
                pair_batches.append(pa.record_batch(columns, schema=_PAIR))
        return pa.concat_batches(pair_batches)


def _compute_block_counts(
    members: DataFrame, output_col: str, soft_limit: float = math.inf
) -> DataFrame:
    """Count the blocks per group. Blocks grow up to _MOST_GROWTH times in size to keep the count within `soft_limit`."""
    base_count = F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    block_count = F.greatest(
        F.least(base_count, F.lit(soft_limit)), base_count / _MOST_GROWTH
    )
    return members.groupBy("leader").agg(F.ceil(block_count).alias(output_col))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _explode_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _block_pairs(probes: DataFrame, others: DataFrame) -> DataFrame:
    """Build tiles that pair every probe with every row of `others` that has the same leader.

    Each text is replicated once per block of the other side, so the block count is just enough to keep all tasks busy.
    """
    soft_limit = math.sqrt(choose_partition_count(probes.sparkSession))
    block_counts = stored(
        _compute_block_counts(probes, "rows", soft_limit).join(
            _compute_block_counts(others, "columns", soft_limit), "leader"
        )
    )

    def assign_tiles(
        members: DataFrame, side: int, row: Column, column: Column
    ) -> DataFrame:
        assigned = (
            members.join(block_counts, "leader")
            .withColumn("row", row)
            .withColumn("column", column)
        )
        tile = F.xxhash64("leader", "row", "column")
        return assigned.select(
            tile.alias("tile"),
            F.lit(side).alias("side"),
            "leader",
            "doc_id",
            "n_shingles",
        )

    probe_tiles = assign_tiles(
        probes, 0, _assign_block("rows"), _explode_blocks("columns")
    )
    return probe_tiles.union(
        assign_tiles(others, 1, _explode_blocks("rows"), _assign_block("columns"))
    )


def _exclude_largest_component(members: DataFrame) -> DataFrame:
    """Return the members whose `root` is not the most common one in their group."""
    component_sizes = members.groupBy("leader", "root").count()
    largest = stored(
        component_sizes.groupBy("leader").agg(
            F.max_by("root", F.struct("count", "root")).alias("root")
        )
    )
    return stored(members.join(largest, ["leader", "root"], "left_anti"))


class JaccardJoin:
    """Match documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. A null text, or one without words, has no shingles and matches nothing. The threshold is inclusive,
    and long texts are not truncated. Rows with a null id are dropped, duplicate ids count once, other columns are
    ignored, and empty input produces empty output.

    `classes` holds (doc_id, n_shingles, representative) for every document, where the representative is the smallest
    id with the same shingle set.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> None:
        if shingle_words < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must lie between 0.001 and 1"
            )
        self._measure = _SimilarityKernel(
            shingle_words, Fraction(threshold).limit_denominator(10**6)
        )
        self._texts = select_texts(docs)
        self.classes = self._classes()

    @stored_step
    def _classes(self) -> DataFrame:
        profiles = stored(
            self._texts.mapInArrow(
                self._measure.profile, "doc_id bigint, n_shingles bigint, digest binary"
            )
        )
        first_ids = stored(
            profiles.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        representative = F.coalesce("first", "doc_id").alias("representative")
        return profiles.join(first_ids, "digest", "left").select(
            "doc_id", "n_shingles", representative
        )

    @stored_step
    def _followers(self) -> DataFrame:
        """Return (leader, doc_id, n_shingles) for representatives grouped under a leader other than themselves."""
        duplicate_ids = self.classes.filter("doc_id != representative").select("doc_id")
        distinct_texts = broadcast_join_if_small(
            self._texts, duplicate_ids, "doc_id", "left_anti"
        )
        total_shingles = self.classes.agg(sum_or_zero(F.col("n_shingles"))).first()[0]
        parts_per_shingle = (
            min(2.5 * (1 / self._measure.threshold - 1), 1 / self._measure.threshold)
            + 0.1
        )
        parts = find_duplicate_fingerprints(
            distinct_texts,
            self._measure.parts,
            PART_DTYPE,
            total_shingles * parts_per_shingle,
        )

        part_stats = stored(
            parts.groupBy("key").agg(
                F.count("*").alias("holders"), F.min("doc_id").alias("leader")
            )
        )
        sketches = (
            parts.join(part_stats, "key")
            .repartition("doc_id")
            .groupBy("doc_id", "band", "spare")
        )
        shared_parts = sketches.agg(
            F.sort_array(F.collect_list(F.struct("holders", "key", "leader"))).alias(
                "parts"
            )
        )
        rare_part_leaders = F.slice(
            "parts.leader", 1, F.greatest(F.size("parts") - F.col("spare"), F.lit(0))
        )
        followers = shared_parts.select(
            F.explode(F.array_distinct(rare_part_leaders)).alias("leader"), "doc_id"
        ).filter("leader != doc_id")
        return (
            followers.distinct()
            .join(self.classes, "doc_id")
            .select("leader", "doc_id", "n_shingles")
        )

    def _verify(
        self,
        tiles: DataFrame,
        verify_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        return map_groups(
            broadcast_join_if_small(self._texts, stored(tiles), "doc_id"),
            "tile",
            ("side", "doc_id"),
            verify_fn,
            schema,
        )

    @stored_step
    def _roots(self, tiles: DataFrame) -> DataFrame:
        schema = "leader bigint, doc_id bigint, n_shingles bigint, root bigint"
        return self._verify(tiles, self._measure.roots, schema)

    def _with_leaders(self, followers: DataFrame) -> DataFrame:
        leaders = self.classes.select(
            F.col("doc_id").alias("leader"), "doc_id", "n_shingles"
        )
        return followers.union(
            leaders.join(followers.select("leader").distinct(), "leader")
        )

    @stored_step
    def _aloof(self, members: DataFrame) -> DataFrame:
        """Return the ids of dissimilar members: those with too many unique shingles to match one another.

        A shingle is unique if no other member has it. If document a has n shingles, u of them unique, and document b
        has v unique shingles, their similarity is at most (n - u) / (n + v). A member is dissimilar if this bound is
        below the threshold for v = u. For any two such members, the bound of the one with fewer unique shingles rules
        out the pair.
        """
        sizes = stored(members.select("doc_id", "n_shingles").distinct())
        threshold = self._measure.threshold
        texts = broadcast_join_if_small(
            self._texts, sizes.select("doc_id"), "doc_id", "left_semi"
        )
        by_shingle = texts.mapInArrow(
            self._measure.sole_holders, "shingle bigint, doc_id bigint"
        ).groupBy("shingle")
        unique_counts = (
            by_shingle.agg(F.when(F.count("*") == 1, F.max("doc_id")).alias("doc_id"))
            .groupBy("doc_id")
            .count()
        )
        max_overlap = F.col("n_shingles") - F.col("count")
        min_union = F.col("n_shingles") + F.col("count")
        is_dissimilar = (
            max_overlap * threshold.denominator < min_union * threshold.numerator
        )
        return (
            sizes.join(unique_counts, "doc_id").filter(is_dissimilar).select("doc_id")
        )

    def _across_blocks(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Add the missing cross-block `edges` (doc_id, root) for groups that span multiple `blocks`.

        A group's largest component needs no internal comparisons, but the remaining members must be compared with the
        whole group. While many remain, the group is rehashed into blocks with a new salt. This costs one extra pass and
        connects blocks of near-duplicates even if none is similar to the leader. Rehashing stops once a pass no longer
        halves the number of remaining members.
        """
        remaining, prev_n_remaining = _exclude_largest_component(members), math.inf
        for salt in count():
            large_groups = (
                remaining.groupBy("leader")
                .count()
                .filter(F.col("count") > _FEW_BLOCKS * BLOCK_DOCUMENTS)
            )
            n_remaining = large_groups.agg(sum_or_zero(F.col("count"))).first()[0]
            if not 0 < n_remaining <= prev_n_remaining / 2:
                break
            tile = F.xxhash64(
                "leader", F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col("blocks"))
            ).alias("tile")
            to_rehash = members.join(stored(large_groups), "leader", "left_semi")
            roots = self._roots(
                to_rehash.select(
                    tile, F.lit(0).alias("side"), "leader", "doc_id", "n_shingles"
                )
            )
            edges = connected_components(
                edges.union(roots.select(*edges.columns))
            ).toDF(*edges.columns)
            relabelled = members.drop("root").join(edges, "doc_id", "left")
            members = stored(
                relabelled.withColumn("root", F.coalesce("root", "doc_id"))
            )
            remaining, prev_n_remaining = (
                _exclude_largest_component(members),
                n_remaining,
            )

        comparisons = [(remaining, members)]
        if n_remaining:
            dissimilar_ids = self._aloof(
                members.join(stored(large_groups), "leader", "left_semi")
            )
            # Other remaining members probe the whole group, so dissimilar ones need only the rest of the largest component.
            core_members = members.join(
                remaining, ["leader", "doc_id"], "left_anti"
            ).join(dissimilar_ids, "doc_id", "left_anti")
            probe_sets = [
                stored(remaining.join(dissimilar_ids, "doc_id", how))
                for how in ("left_anti", "left_semi")
            ]
            comparisons = zip(probe_sets, [members, stored(core_members)])
        for probes, others in comparisons:
            if not probes.isEmpty():
                edges = edges.union(
                    self._roots(_block_pairs(probes, others)).select(*edges.columns)
                )
        return edges

    def pairs(self) -> DataFrame:
        """Return (doc_id, other_id, similarity) for each matching pair of representatives, with the smaller id first."""
        members = stored(self._with_leaders(self._followers()))
        dissimilar_ids = self._aloof(members)
        schema = "doc_id bigint, other_id bigint, similarity double"
        candidates, dissimilar = (
            stored(members.join(dissimilar_ids, "doc_id", how))
            for how in ("left_anti", "left_semi")
        )
        tile_sets = _block_pairs(candidates, members), _block_pairs(
            dissimilar, candidates
        )
        return union_all(
            self._verify(tiles, self._measure.pairs, schema) for tiles in tile_sets
        ).distinct()

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, representative) for each document.

        A component's id is its smallest doc_id. Pairs are never materialised. Each block of a group is first compared
        internally and with the leader. Only members outside the group's largest component are then compared across
        blocks, so a very large group of near-duplicates takes linear time.
        """
        followers = self._followers()
        block_counts = stored(_compute_block_counts(followers, "blocks"))
        is_leader = F.col("doc_id") == F.col("leader")
        blocks = F.when(is_leader, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
            F.array(_assign_block("blocks"))
        )
        assigned = (
            self._with_leaders(followers)
            .join(block_counts, "leader")
            .withColumn("block", F.explode(blocks))
        )
        tile = F.xxhash64("leader", "block").alias("tile")
        roots = self._roots(
            assigned.select(tile, F.lit(0).alias("side"), *followers.columns)
        )

        edges = roots.select("doc_id", "root")
        multi_block_members = stored(
            roots.join(block_counts.filter("blocks > 1"), "leader").filter(~is_leader)
        )
        if not multi_block_members.filter("root != leader").isEmpty():
            edges = self._across_blocks(multi_block_members, edges)

        component_labels = connected_components(edges).withColumnRenamed(
            "node", "representative"
        )
        component_id = F.coalesce("component", "representative").alias("component_id")
        labelled = self.classes.join(component_labels, "representative", "left")
        return labelled.select("doc_id", "n_shingles", component_id, "representative")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `JaccardJoin` component, preserving all columns.

    Documents without words are always kept. Rows with a null id are dropped, and duplicate ids count once.
    """
    components = JaccardJoin(docs, shingle_words, threshold).components()
    return exclude_doc_ids(docs, components.filter("doc_id != component_id"))
