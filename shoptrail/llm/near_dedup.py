"""Near-duplicate clustering using a chosen-path similarity join over MinHash tokens.

Only the connected components of the similarity graph are needed, so a duplicate cluster is never expanded
into all of its pairs:

1. Documents with the same shingle set are collapsed, and one representative is inserted into every tree.
2. Each representative is compared with one pivot from its nodes, which already merges most clusters.
3. Nodes that still span several components are sent to tasks in bounded tiles, where they are split further
   and their leaves compared exhaustively. Oversized nodes are split by Spark first.
4. Each component generates a limited number of candidate pairs per iteration. Nodes where a component hit
   the limit are retried with a higher one until none does, so the limit can delay an edge but never drops it.

Every edge is verified against both full shingle sets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.llm import shingles
from shoptrail.llm.batches import limit_batch_size
from shoptrail.llm.chosen_path import ChosenPaths
from shoptrail.llm.columns import text_or_empty, row_struct
from shoptrail.operators.clusters import connected_components
from shoptrail.operators.ordering import top_per_group
from shoptrail.operators.skew import each_below
from shoptrail.workspace import materialize, materialize_result, ship_library

_PAIR_KEY = ["doc_id", "partner_id"]
_MEMBER_KEY = ["node", "doc_id"]
_FIRST_BUDGET, _BUDGET_GROWTH = 4, 128
_MAX_BROADCAST_IDS = 1_000_000
_LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        recall: Probability of finding a pair exactly at the threshold in the densest corpus.
        tile_rows: Approximate maximum number of a node's members in each of a tile's two groups.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.999
    tile_rows: int = 1024
    seed: int = DEFAULT_SEED


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def label_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. The input
    is scanned once per iteration, so it should be materialized.

    Rows with null or blank text, or a null id, match nothing and are kept. Rows that share an id are treated
    as one document, whose edges are verified against the text that sorts first. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )

    def compute_labels() -> DataFrame:
        sketch = partial(shingles.sketch_batches, width=config.shingle_words)
        sketches = materialize(texts.mapInArrow(sketch, shingles.SKETCH_SCHEMA))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        min_exprs = (F.min(name).alias(name) for name in ("doc_id", "tokens"))
        representatives = materialize(
            valid_sketches.groupBy("fingerprint").agg(*min_exprs)
        )
        roots = _SimilarityJoin(texts, valid_sketches, config).components(
            representatives
        )
        fingerprint_key = F.when(
            F.col("doc_id").isNotNull(), F.col("fingerprint")
        ).alias("set")
        return (
            sketches.select("doc_id", "n_shingles", fingerprint_key)
            .join(
                representatives.select("fingerprint", "doc_id").toDF("set", "node"),
                "set",
                "left",
            )
            .join(roots, "node", "left")
            .select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "node", "doc_id").alias("component_id"),
            )
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )

    with limit_batch_size(spark):
        return materialize_result(spark, compute_labels)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the rows that ``label_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    duplicate_ids = (
        label_near_duplicates(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select(row_struct(), "doc_id").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    hashed = rows.withColumn("text_hash", F.xxhash64("row.text"))
    return top_per_group(hashed, ["doc_id", "text_hash"], ["doc_id"], 1).select("row.*")


class _SimilarityJoin:
    """Runs the join's Spark stages. Both sides of skewed joins are materialized so that AQE can split them."""

    def __init__(self, texts: DataFrame, sketches: DataFrame, config: SimilarityConfig):
        self._texts = texts
        self._sketches = sketches.drop("fingerprint")
        self._likeness = config
        self._paths = ChosenPaths(config.min_percent, config.recall)

    def components(self, representatives: DataFrame) -> DataFrame:
        """Return ``(node, root)`` for each ``(doc_id, tokens)`` row whose id is not the smallest in its component."""
        members = self._children(
            representatives.withColumn("node", F.lit(self._likeness.seed).cast("long")),
            self._paths.trees,
            0,
        )
        roots = _find_components(self._confirm(_pair_with_pivots(members)))
        for iteration in count(1):
            mixed = _find_mixed_label_nodes(members, roots)
            if mixed.isEmpty():
                return roots
            # Raise the size limit each iteration so that documents no token can separate are eventually tiled.
            is_oversized = F.col("outsiders") > self._likeness.tile_rows * 2**iteration
            tileable = mixed.filter(~is_oversized)
            oversized = mixed.filter(is_oversized)
            budget = min(_FIRST_BUDGET * _BUDGET_GROWTH ** (iteration - 1), 2**31 - 1)
            candidates = self._propose(tileable, budget)
            pairs = candidates.select(*_PAIR_KEY)
            members = _filter_nodes_by_labels(
                tileable, candidates.filter(F.col("rank") == budget)
            )
            if not oversized.isEmpty():
                children = self._children(
                    self._with_sketches(oversized), self._paths.branches, iteration
                )
                pairs = pairs.union(_pair_with_pivots(children))
                members = members.union(children.select(*_MEMBER_KEY))
            if not pairs.isEmpty():
                roots = _find_components(self._confirm(pairs).union(roots))
            if members.isEmpty():
                return roots

    def _children(self, members: DataFrame, ways: int, iteration: int) -> DataFrame:
        """Return ``(node, doc_id, pivot)`` for the child nodes that contain more than one document."""
        branch = partial(self._paths.branch_batches, ways=ways)
        child_members = materialize(
            members.select(*_MEMBER_KEY, "tokens").mapInArrow(
                branch, "node long, doc_id long"
            )
        )
        pivot = F.min_by("doc_id", F.xxhash64(F.lit(iteration), "doc_id")).alias(
            "pivot"
        )
        shared_nodes = (
            child_members.groupBy("node")
            .agg(pivot, F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        return materialize(
            child_members.join(materialize(shared_nodes.drop("size")), "node")
        )

    def _propose(self, members: DataFrame, budget: int) -> DataFrame:
        """Generate up to ``budget`` candidate pairs per label, numbered by ``rank``."""
        tiles = _assign_tiles(self._with_sketches(members), self._likeness.tile_rows)
        generate_candidates = partial(self._paths.propose_batches, budget=budget)
        by_tile = tiles.repartition("tile").sortWithinPartitions("tile")
        candidates = by_tile.mapInArrow(
            generate_candidates, "label long, partner_id long, doc_id long"
        )
        return materialize(
            top_per_group(
                candidates.distinct(), ["label"], ["partner_id", "doc_id"], budget
            )
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        candidate_texts = _semi_join_on_doc_id(
            self._texts, pairs.select(F.explode(F.array(*_PAIR_KEY)).alias("doc_id"))
        )
        texts = materialize(
            candidate_texts.groupBy("doc_id").agg(F.min("text").alias("text"))
        )
        text_pairs = pairs.join(texts, "doc_id").join(
            texts.toDF("partner_id", "partner_text"), "partner_id"
        )
        config = self._likeness
        verify_pairs = partial(
            shingles.confirm_batches,
            width=config.shingle_words,
            min_percent=config.min_percent,
        )
        return text_pairs.mapInArrow(verify_pairs, "doc_id long, partner_id long")

    def _with_sketches(self, members: DataFrame) -> DataFrame:
        return members.join(
            _semi_join_on_doc_id(self._sketches, members).dropDuplicates(), "doc_id"
        )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each document with the pivot it shares the most nodes with."""
    non_pivots = members.filter(F.col("doc_id") != F.col("pivot"))
    collision_counts = non_pivots.groupBy("doc_id", "pivot").count()
    # A single collision is usually a false positive, which the tile stage rejects without reading the texts.
    candidates = collision_counts.filter(F.col("count") > 1)
    return materialize(
        candidates.groupBy("doc_id").agg(
            F.max_by("pivot", F.struct("count", "pivot")).alias("partner_id")
        )
    )


def _find_mixed_label_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-label nodes, with each node's ``size``, ``major`` label and ``outsiders`` count."""
    with_roots = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labelled = materialize(
        with_roots.select(*_MEMBER_KEY, F.coalesce("root", "doc_id").alias("label"))
    )
    node_stats = (
        labelled.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(
            F.sum("count").alias("size"),
            F.max_by("label", F.struct("count", "label")).alias("major"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return materialize(
        labelled.join(materialize(node_stats.filter(F.col("outsiders") > 0)), "node")
    )


def _assign_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each node's members into groups and create a tile per group pair, unless both have the majority label."""
    is_minority = F.col("label") != F.col("major")
    member_hash = F.xxhash64(*_MEMBER_KEY)
    minority_groups = F.ceil(F.col("outsiders") / tile_rows)
    majority_groups = F.ceil((F.col("size") - F.col("outsiders")) / tile_rows)
    group_id = F.when(is_minority, F.pmod(member_hash, minority_groups)).otherwise(
        minority_groups + F.pmod(member_hash, majority_groups)
    )
    num_partner_groups = F.when(
        is_minority, minority_groups + majority_groups
    ).otherwise(minority_groups)
    replicated = members.select(
        "*", group_id.alias("own"), each_below(num_partner_groups).alias("other")
    ).filter("own <> other")
    tile = F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
    return replicated.select(
        tile.alias("tile"), *_MEMBER_KEY, "label", "n_shingles", "tokens", "parity"
    )


def _filter_nodes_by_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all members of the nodes that contain any of the given labels."""
    nodes = materialize(
        members.join(labels.select("label"), "label", "left_semi")
        .select("node")
        .distinct()
    )
    return materialize(members.select(*_MEMBER_KEY).join(nodes, "node", "left_semi"))


def _semi_join_on_doc_id(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left`` rows whose ``doc_id`` is in ``right``, broadcasting small id sets to avoid a shuffle."""
    ids = materialize(right.select("doc_id").distinct())
    return left.join(
        F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting each partition's edges to stars to save most global iterations."""
    edges = materialize(edges)
    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / _LINKS_PER_TASK)))
    return connected_components(
        coalesced.mapInArrow(_contract_to_stars, "node long, root long")
    )


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    parents = np.arange(len(nodes))
    while np.any(np.not_equal(*(roots := parents[endpoints.reshape(2, -1)]))):
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while np.any(parents != (grandparents := parents[parents])):
            parents = grandparents
    yield pa.record_batch({"node": nodes, "root": nodes[parents]})
