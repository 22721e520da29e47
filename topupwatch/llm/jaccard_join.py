"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Bitmaps OR-ed over unrelated documents saturate and stop pruning, so a single tree over the whole
corpus would compare all pairs. Spark therefore groups potentially similar documents first:

1. Deduplicate identical shingle sets into equivalence classes, each represented by its minimum id.
2. Filter out classes that have too little overlap with the rest of the corpus.
3. Cluster the remaining sets by their rarest shingles. Two sets are a candidate pair if they are in
   the same cluster, or if each shares a prefix shingle with the other's cluster.
4. Partition each cluster pair into bounded-size tiles, each joined in a task by dual-tree traversal.

No step introduces false negatives. Shingles are compared by 64-bit hashes, and sets by 128-bit
hashes.

A text that is null or has no words has an empty set and matches nothing. All rows are preserved,
including duplicates. Ids are integers; rows with a null id are excluded from matching and get null
results. If rows with the same id differ, the largest set represents them all. Other columns are
ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from topupwatch.llm.jaccard_candidates import (
    SimilarityConfig,
    compute_candidate_shingles,
    fingerprint_shingle_sets,
    build_prefix_index,
    filter_candidates,
)
from topupwatch.llm.signature_tree import join_sets, connected_component_roots
from topupwatch.llm.tasks import list_lengths
from topupwatch.operators.components import connected_components
from topupwatch.operators.joins import lookup_join
from topupwatch.session import Materializer, materialize, scratch_tables

BLOCK_SHINGLES = 1 << 18
# Each set counts as at least this many shingles in a block, which also bounds the pairs per tile.
_MIN_WEIGHT = 256
# Stop trying pivots once a round connects less than this fraction of sets in oversized clusters.
_MIN_GAIN_RATIO = 0.1
_SIZE_CLASS_RATIO = 1.1


class SimilarPairs(NamedTuple):
    """Similarity join result, with exact duplicates grouped instead of expanded into pairs.

    ``members`` has every document's ``doc_id``, ``n_shingles`` and ``class_id``. ``links`` has one
    row per similar pair of classes, with ``left_id < right_id``, ``overlap`` and ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. Output is quadratic in near-duplicate group size."""
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        join = _JaccardJoin(
            docs.select(id_col, text_col), similarity, block_shingles, store
        )
        edges = join.traverse(join.tiles(join.clusters()), spanning=False)
        return SimilarPairs(
            materialize(join.members(), "classes"), materialize(edges, "links")
        )


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the minimum id in the connected component, and ``class_id`` is the minimum
    id with an identical shingle set. Sets already known to be connected aren't compared, so the
    cost of a large near-duplicate group is roughly linear in its size rather than quadratic.
    """
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        join = _JaccardJoin(
            docs.select(id_col, text_col), similarity, block_shingles, store
        )
        clusters = join.merge_connected(join.connect_crowds(join.clusters()))
        pivot_edges = clusters.filter("cluster.connected").selectExpr(
            "cluster.anchor", "doc_id"
        )
        edges = join.traverse(join.tiles(clusters), spanning=True).union(pivot_edges)
        roots = store(connected_components(store(edges), store)).toDF(
            "class_id", "root"
        )
        members_with_roots = lookup_join(store(join.members()), roots, ["class_id"])
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(root, class_id) AS component_id",
            "class_id",
        ]
        return materialize(members_with_roots.selectExpr(*columns), "components")


class _JaccardJoin:
    """Materialized stages of one join. ``cluster`` is an ``(anchor, connected)`` struct column."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_shingles: int,
        store: Materializer,
    ) -> None:
        self._similarity, self._store = similarity, store
        self._n_blocks = ceil(F.sum("weight") / block_shingles).alias("n_blocks")

        texts = docs.toDF("doc_id", "text").withColumn(
            "doc_id", col("doc_id").cast("long")
        )
        self._described = store(fingerprint_shingle_sets(texts, similarity))
        self._set_of_id = (
            self._described.filter("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("doc_id")
            .agg(F.max(struct("n_shingles", "set_key", "set_check")).alias("set"))
            .select("doc_id", "set.*")
        )
        classes = self._set_of_id.groupBy("n_shingles", "set_key", "set_check")
        self._classes = store(classes.agg(F.min("doc_id").alias("doc_id")))
        candidates = store(filter_candidates(texts, self._classes, similarity))
        self._sets = store(compute_candidate_shingles(texts, candidates, similarity))
        self._prefixes = build_prefix_index(self._sets, similarity, store)

    def members(self) -> DataFrame:
        """Return every input row with the id of its equivalence class."""
        classes = self._classes.selectExpr("set_key", "set_check", "doc_id AS class_id")
        doc_classes = lookup_join(self._set_of_id, classes, ["set_key", "set_check"])
        joined = self._described.join(
            doc_classes.select("doc_id", "class_id"), "doc_id", "left"
        )
        return joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"
        )

    def clusters(self) -> DataFrame:
        """Cluster candidates by anchor. ``typical`` is high if a set's prefix is widely shared."""
        cluster = struct("anchor", lit(False).alias("connected")).alias("cluster")
        typicality = (F.sum("n_holders") / col("n_shingles")).alias("typical")
        weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
        by_set = self._prefixes.groupBy("doc_id", "n_shingles", weight, cluster)
        return self._store(by_set.agg(F.max("rank").alias("n_shared"), typicality))

    def connect_crowds(self, clusters: DataFrame) -> DataFrame:
        """Shrink multi-block clusters by moving sets that match a pivot to a connected cluster."""
        while True:
            oversized = self._store(self._crowds(clusters))
            n_sets = oversized.agg(F.sum("n_sets")).first()[0]
            if not n_sets:
                return clusters
            edges = self._store(
                self.traverse(self._pivot_tiles(clusters, oversized), spanning=True)
            )
            assignments = edges.selectExpr("target AS doc_id", "source AS pivot")
            assignments = assignments.union(oversized.selectExpr("pivot", "pivot"))
            clusters = self._store(
                _reassign_to_pivot_cluster(clusters.join(assignments, "doc_id", "left"))
            )
            if edges.count() < _MIN_GAIN_RATIO * n_sets:
                return clusters

    def merge_connected(self, clusters: DataFrame) -> DataFrame:
        """Merge connected clusters with similar pivots, as near-duplicates may span several."""
        pivots = clusters.filter("cluster.connected AND doc_id = cluster.anchor")
        if pivots.count() < 2:
            return clusters
        edges = self._store(self.traverse(self.tiles(pivots), spanning=True))
        if edges.isEmpty():
            return clusters
        assignments = connected_components(edges, self._store).selectExpr(
            "struct(node AS anchor, true AS connected) AS cluster", "root AS pivot"
        )
        return self._store(
            _reassign_to_pivot_cluster(
                lookup_join(clusters, self._store(assignments), ["cluster"])
            )
        )

    def tiles(self, clusters: DataFrame) -> DataFrame:
        """Assign each set to tiles pairing its block with every block of its candidate clusters."""
        candidates = self._store(
            self._within_reach(self._store(self._meetings(clusters)))
        )
        block_counts = self._store(
            candidates.groupBy("cluster", "other").agg(self._n_blocks)
        )
        assignments = lookup_join(candidates, block_counts, ["cluster", "other"])
        other_block_counts = block_counts.toDF("other", "cluster", "n_others")
        assignments = lookup_join(
            assignments, other_block_counts, ["cluster", "other"], "inner"
        )
        assignments = assignments.withColumn(
            "other_block", _explode_range(col("n_others"))
        )
        block = struct("cluster", _assign_block().alias("block"))
        other_block = struct(
            col("other").alias("cluster"), col("other_block").alias("block")
        )
        tile = struct(
            least(block, other_block).alias("left"),
            greatest(block, other_block).alias("right"),
        )
        on_right = when(block != other_block, block > other_block)
        return assignments.select(
            "doc_id", tile.alias("tile"), on_right.alias("on_right")
        )

    def traverse(self, tile_assignments: DataFrame, spanning: bool) -> DataFrame:
        """Join the left and right sets of each ``tile``, or self-join if ``on_right`` is null.

        With ``spanning``, emit only one edge per ``target`` in each tile. Its ``source`` is the
        first set of its connected component within the tile, with left-side sets ordered first.
        """
        ratio = self._similarity.ratio

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("on_right", "ascending"), ("doc_id", "ascending")])
            sets = tile["shingles"].combine_chunks()
            ids = tile["doc_id"].to_numpy()
            on_right = (
                None if tile["on_right"].null_count else tile["on_right"].to_numpy()
            )
            left, right, overlaps, _ = join_sets(sets, on_right, ratio)
            if spanning:
                roots = ids[connected_component_roots(len(ids), left, right)]
                return pa.table(
                    {"source": roots[roots != ids], "target": ids[roots != ids]}
                )
            sizes = list_lengths(sets)
            pair_ids = np.sort([ids[left], ids[right]], axis=0)
            jaccard = overlaps / (sizes[left] + sizes[right] - overlaps)
            names = ["left_id", "right_id", "overlap", "jaccard"]
            return pa.table([*pair_ids, overlaps, jaccard], names)

        pair_schema = "left_id long, right_id long, overlap long, jaccard double"
        tiles = tile_assignments.join(self._sets, "doc_id").groupBy("tile")
        return tiles.applyInArrow(
            join_tile, "source long, target long" if spanning else pair_schema
        )

    def _crowds(self, clusters: DataFrame) -> DataFrame:
        """Find oversized clusters and select a ``pivot`` for each.

        The pivot has the highest ``typical`` score in the cluster's most common size class.
        """
        size_class = floor(log(_SIZE_CLASS_RATIO, "n_shingles"))
        by_size = clusters.filter("NOT cluster.connected").groupBy(
            "cluster", size_class
        )
        by_size = by_size.agg(
            expr("count(*) AS n_sets"),
            expr("sum(weight) AS weight"),
            expr("max(struct(typical, doc_id)).doc_id AS pivot"),
        )
        cluster_stats = by_size.groupBy("cluster").agg(
            self._n_blocks,
            expr("max(struct(n_sets, pivot)).pivot AS pivot"),
            expr("sum(n_sets) AS n_sets"),
        )
        return cluster_stats.filter("n_blocks > 1 AND n_sets > 2")

    def _meetings(self, clusters: DataFrame) -> DataFrame:
        """Pair each set with every cluster (``other``) that may hold a new match, even its own."""
        prefixes = self._prefixes.join(clusters.drop("n_shingles"), "doc_id")
        n_clusters = (
            F.count("*").over(Window.partitionBy("shingle")).alias("n_clusters")
        )
        postings = prefixes.select("shingle", col("cluster").alias("other")).distinct()
        shared_postings = self._store(
            postings.select("*", n_clusters).filter("n_clusters > 1")
        )
        columns = ["doc_id", "n_shingles", "n_shared", "weight", "cluster", "other"]
        inter_cluster = (
            prefixes.join(shared_postings, "shingle")
            .filter("cluster != other")
            .select(*columns)
            .distinct()
        )
        intra_cluster = clusters.filter("NOT cluster.connected").withColumn(
            "other", col("cluster")
        )
        return inter_cluster.union(intra_cluster.select(*columns))

    def _within_reach(self, candidates: DataFrame) -> DataFrame:
        """Prune candidates before tiling, using the other side's signature tree root bound.

        This eliminates large clusters of documents that share a template but each have too many
        unique shingles to be similar.
        """
        min_sizes = candidates.groupBy("cluster", "other").agg(F.min("n_shingles"))
        min_sizes = self._store(min_sizes.toDF("other", "cluster", "least_size"))
        min_union = (
            col("n_shingles") + greatest("least_size", "n_shared") - col("n_shared")
        )
        numerator, denominator = self._similarity.ratio.as_integer_ratio()
        can_match = col("n_shared") * denominator >= min_union * numerator
        return (
            lookup_join(candidates, min_sizes, ["cluster", "other"])
            .filter(can_match)
            .drop("least_size")
        )

    @staticmethod
    def _pivot_tiles(clusters: DataFrame, oversized: DataFrame) -> DataFrame:
        """Build one tile per block of each oversized cluster, with its pivot on the left side."""
        members = lookup_join(clusters, oversized, ["cluster"], "inner").filter(
            "doc_id != pivot"
        )
        members = members.select("doc_id", "pivot", _assign_block().alias("block"))
        pivots = oversized.select("pivot", "pivot", _explode_range(col("n_blocks")))
        return members.union(pivots).selectExpr(
            "doc_id", "struct(pivot, block) AS tile", "doc_id != pivot AS on_right"
        )


def _reassign_to_pivot_cluster(clusters: DataFrame) -> DataFrame:
    """Reassign each set with a non-null ``pivot`` to that pivot's connected cluster."""
    cluster = expr(
        "if(pivot IS NULL, cluster, struct(pivot AS anchor, true AS connected))"
    )
    return clusters.withColumn("cluster", cluster).drop("pivot")


def _assign_block() -> Column:
    return pmod(xxhash64("doc_id"), col("n_blocks"))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))
