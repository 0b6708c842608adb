"""Cluster items by finding connected components in the item similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.activity import distinct_items
from shoptrail.operators.pairs import PAIR_KEYS
from shoptrail.operators.skew import join_skewed
from shoptrail.operators.strong_pairs import find_similar_pairs
from shoptrail.workspace import materialize, materialize_result


def cluster_items(
    edges: DataFrame, min_cosine: float = 0.3, min_common_users: int = 2
) -> DataFrame:
    """Return each item with its ``cluster_id`` (the smallest item id in the cluster) and ``cluster_size``.

    Two items are linked if they share at least ``min_common_users`` users and have cosine similarity >= ``min_cosine``.
    """
    equivalents = _find_equivalent_items(edges, min_common_users)
    deduped_edges = join_skewed(
        edges, equivalents.select("item_id"), ["item_id"], "left_anti"
    )
    roots = materialize_result(
        edges.sparkSession,
        lambda: connected_components(
            find_similar_pairs(deduped_edges, min_cosine, min_common_users).select(
                *PAIR_KEYS
            )
        ),
    )
    nodes = (
        distinct_items(edges)
        .join(equivalents, "item_id", "left")
        .withColumn("node", F.coalesce("stand_in", "item_id"))
    )
    nodes_with_roots = join_skewed(nodes, roots, ["node"], "left")
    members = materialize(
        nodes_with_roots.select(
            "item_id", F.coalesce("root", "node").alias("cluster_id")
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return join_skewed(members, cluster_sizes, ["cluster_id"]).select(
        "item_id", "cluster_id", "cluster_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in a two-column edge list.

    Alternates large-star and small-star steps until each component is a star rooted at its smallest
    node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count
    never grows, and the number of iterations is polylogarithmic even for a long chain.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    current_edges = materialize(directed_edges.filter(F.col("high") != F.col("low")))
    while not _has_converged(current_edges):
        current_edges = _run_star_contraction(current_edges)
    return current_edges.toDF("node", "root")


def _find_equivalent_items(edges: DataFrame, min_common_users: int) -> DataFrame:
    """Return ``(item_id, stand_in)`` for items with the same user set as an item with a smaller id.

    Equivalent items are linked to each other and have the same neighbors, so one representative can
    replace them without enumerating their pairs. User sets are compared by a 128-bit fingerprint.
    """
    fingerprint_cols = ["users", "left_half", "right_half"]
    hash_aggs = [
        F.bit_xor(F.xxhash64(F.lit(name), "user_id")).alias(name)
        for name in fingerprint_cols[1:]
    ]
    fingerprints = edges.groupBy("item_id").agg(F.count("*").alias("users"), *hash_aggs)
    eligible_items = materialize(
        fingerprints.filter(F.col("users") >= min_common_users)
    )
    representatives = eligible_items.groupBy(*fingerprint_cols).agg(
        F.min("item_id").alias("stand_in")
    )
    matched = join_skewed(eligible_items, representatives, fingerprint_cols).select(
        "item_id", "stand_in"
    )
    return materialize(matched.filter(F.col("item_id") != F.col("stand_in")))


def _find_parents(edges: DataFrame, node_col: str) -> DataFrame:
    """Return each node's smallest neighbor as its ``parent``, omitting nodes with no smaller neighbor."""
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "parent")


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    return materialize_result(
        edges.sparkSession, lambda: _small_star(materialize(_large_star(edges)))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its parent."""
    with_parents = join_skewed(edges, _find_parents(edges, "low"), ["low"], "left")
    return with_parents.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbors to its parent, keeping the node's own edge to the parent."""
    with_parents = join_skewed(edges, _find_parents(edges, "high"), ["high"])
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_parents.select(
        child.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether all components are stars, i.e. every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
