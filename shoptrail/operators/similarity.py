"""Item-to-item similarity based on the users that items have in common.

These operators work on *edges*: one ``(user_id, item_id, interaction_count)`` row per user and item
with at least one non-view event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behavior import is_interaction
from shoptrail.functions.numbers import sum_columns
from shoptrail.operators.activity import distinct_items
from shoptrail.operators.pair_lists import co_count_lists, group_by_pair
from shoptrail.operators.pairs import PAIR_KEYS, join_by_user, count_rows_per_side
from shoptrail.operators.skew import join_skewed, semi_join_skewed
from shoptrail.operators.spread import plan_partitions
from shoptrail.workspace import materialize

EDGE_KEYS = ["user_id", "item_id"]


def count_interactions(events: DataFrame) -> DataFrame:
    """Build edges by counting interactions per user and item."""
    return (
        events.filter(is_interaction())
        .groupBy(*EDGE_KEYS)
        .agg(F.count("*").alias("interaction_count"))
    )


def interaction_edges(events: DataFrame) -> DataFrame:
    """Build and materialize the edges, since the operators scan them several times."""
    return materialize(count_interactions(events))


def item_totals(edges: DataFrame) -> DataFrame:
    """Return each item's interaction count (``item_count``) and distinct user count (``item_users``)."""
    return edges.groupBy("item_id").agg(
        F.sum("interaction_count").alias("item_count"), F.count("*").alias("item_users")
    )


def with_item_totals(edges: DataFrame) -> DataFrame:
    """Add the item's ``item_count`` and ``item_users`` to every edge."""
    return join_skewed(edges, item_totals(edges), ["item_id"]).select(
        *edges.columns, "item_count", "item_users"
    )


def co_counts(
    sources: DataFrame, edges: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Compute ``co_count`` per item pair: the interactions with the other item by the source item's users.

    ``sources`` must have one row per user and item. Any extra columns are item attributes and are preserved.
    ``sizes`` is the materialized ``count_rows_per_side`` result for sources and edges, if already available.
    """
    other_edges = edges.select(
        "user_id", F.col("item_id").alias("other_item_id"), "interaction_count"
    )
    attribute_cols = [name for name in sources.columns if name not in EDGE_KEYS]
    if sizes is None:
        sizes = materialize(count_rows_per_side(sources, other_edges))
    plan = plan_partitions(
        sources.select(*EDGE_KEYS).join(sizes, "user_id"), "item_id", F.col("rights")
    )
    pairs = join_by_user(sources, other_edges, sizes, plan.join_tasks)
    return plan.aggregate(
        pairs,
        ["other_item_id", *attribute_cols],
        F.sum("interaction_count").alias("co_count"),
    )


def directed_similarity() -> Column:
    """Return ``sqrt(co_count / item_count)``, which is asymmetric, is 1 for an item with itself, and can exceed 1."""
    return F.sqrt(F.col("co_count") / F.col("item_count"))


def item_similarity(edges: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Compute the ``similarity`` from each item, or each of ``items``, to every item it co-occurs with."""
    if items is None:
        sources = edges
        sizes = edges.groupBy("user_id").count().select("user_id", "count", "count")
    else:
        sources = materialize(semi_join_skewed(edges, items, ["item_id"]))
        sizes = None
    totals = item_totals(sources).select("item_id", "item_count")
    counts = group_by_pair(co_count_lists(sources, edges, sizes), totals, sources).agg(
        *sum_columns(["co_count"])
    )
    return counts.select(*PAIR_KEYS, "item_count", "co_count").withColumn(
        "similarity", directed_similarity()
    )


def cosine() -> Column:
    """Return the cosine similarity of two items' user sets."""
    return F.col("common_users") / F.sqrt(
        F.col("item_users").cast("double") * F.col("other_users")
    )


def cosine_similarity(edges: DataFrame) -> DataFrame:
    """Compute the symmetric ``cosine`` for every pair of co-occurring items, with the lower id first."""
    edges_with_counts = materialize(
        with_item_totals(edges).select(*EDGE_KEYS, "item_users")
    )
    return (
        join_by_user(
            edges_with_counts,
            edges_with_counts.toDF("user_id", "other_item_id", "other_users"),
        )
        .filter(F.col("item_id") < F.col("other_item_id"))
        .groupBy(*PAIR_KEYS, "item_users", "other_users")
        .agg(F.count("*").alias("common_users"))
        .withColumn("cosine", cosine())
    )


def audience_interactions(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return all interactions of users who interacted with any of ``items``; ``is_watched`` flags those items."""
    interactions = events.filter(is_interaction()).select(
        "user_id", "item_id", "behavior", "epoch_s"
    )
    watched_items = distinct_items(items).withColumn("is_watched", F.lit(True))
    flagged = join_skewed(interactions, watched_items, ["item_id"], "left")
    audience_events = semi_join_skewed(
        flagged, flagged.filter("is_watched"), ["user_id"]
    )
    return audience_events.select(
        *interactions.columns, F.isnotnull("is_watched").alias("is_watched")
    )
