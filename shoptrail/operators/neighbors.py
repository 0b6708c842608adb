"""Item-based nearest neighbors, recommendations and backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.ordering import top_per_group
from shoptrail.operators.pairs import PAIR_KEYS
from shoptrail.operators.similarity import (
    EDGE_KEYS,
    co_counts,
    directed_similarity,
    item_totals,
)
from shoptrail.operators.skew import join_skewed, largest, semi_join_skewed
from shoptrail.operators.spread import plan_partitions
from shoptrail.workspace import materialize

DEFAULT_NUM_NEIGHBORS = 20

# Each heavy user takes one bit of a 64-bit mask. Heavy users beyond this limit are treated as regular users.
_MASK_BITS = 63
_SCORE_DECIMALS = 6


def top_neighbors(edges: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS) -> DataFrame:
    """Return the exact top ``k`` other items per item by ``co_count``, breaking ties by lowest id."""
    user_sizes = materialize(
        edges.groupBy("user_id").agg(
            F.count("*").alias("lefts"), F.count("*").alias("rights")
        )
    )
    heavy_users = _find_heavy_users(user_sizes)
    if heavy_users is None:
        pair_counts = co_counts(edges.select(*EDGE_KEYS), edges, user_sizes)
    else:
        pair_counts = _count_candidate_pairs(edges, user_sizes, heavy_users, k)
    return (
        _top_k_by_co_count(
            pair_counts.filter(F.col("item_id") != F.col("other_item_id")), k
        )
        .join(item_totals(edges), "item_id")
        .select("item_id", "rank", "other_item_id", "item_count", "co_count")
        .withColumn("similarity", directed_similarity())
    )


def recommend(
    edges: DataFrame,
    neighbors: DataFrame,
    count: int = 10,
    k: int = DEFAULT_NUM_NEIGHBORS,
) -> DataFrame:
    """Recommend the top ``count`` unseen items per user, ranked by total similarity to the items in their history.

    ``k`` is the maximum number of neighbors per item and only affects partitioning.
    """
    history = edges.select(*EDGE_KEYS)
    partition_plan = plan_partitions(history, "user_id", F.lit(k + 1))
    candidates = join_skewed(
        history,
        neighbors.select(*PAIR_KEYS, "similarity"),
        ["item_id"],
        tasks=partition_plan.join_tasks,
    )
    # Union in the flagged history so seen items can be filtered out without an anti join over all candidates.
    flagged = candidates.select(
        "user_id", F.col("other_item_id").alias("item_id"), "similarity"
    ).unionByName(
        history.dropna().withColumn("is_own", F.lit(True)), allowMissingColumns=True
    )
    scores = partition_plan.aggregate(
        flagged,
        ["item_id"],
        F.sum("similarity").alias("score"),
        F.max("is_own").alias("is_own"),
    )
    unseen_items = scores.filter(F.isnull("is_own"))
    # Round scores so that floating-point error from summation order does not break ties.
    order_by = [F.round("score", _SCORE_DECIMALS).desc(), "item_id"]
    return top_per_group(unseen_items, ["user_id"], order_by, count).select(
        "user_id", "rank", "item_id", "score"
    )


def backtest(
    train_edges: DataFrame,
    test_edges: DataFrame,
    neighbors: DataFrame,
    ks: Sequence[int],
) -> DataFrame:
    """Compute hits and recall for each ``k``, recommending the top ``k`` neighbors of each user's training items.

    Only users in both ``train_edges`` and ``test_edges`` are evaluated. A user's training items are
    excluded from both suggestions and targets.
    """
    history = materialize(
        semi_join_skewed(train_edges.select(*EDGE_KEYS), test_edges, ["user_id"])
    )
    targets = semi_join_skewed(test_edges.select(*EDGE_KEYS), history, ["user_id"])
    candidates = join_skewed(history, neighbors.select(*PAIR_KEYS, "rank"), ["item_id"])
    outcomes = (
        candidates.select("user_id", F.col("other_item_id").alias("item_id"), "rank")
        .unionByName(
            targets.withColumn("chosen", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*EDGE_KEYS)
        .agg(F.min("rank").alias("rank"), F.max("chosen").alias("chosen"))
        .join(history, EDGE_KEYS, "left_anti")
    )
    metrics = [
        F.struct(
            F.lit(k).alias("k"),
            F.count_if(F.col("rank") <= k).alias("suggestions"),
            F.count_if("chosen").alias("targets"),
            F.count_if((F.col("rank") <= k) & F.col("chosen")).alias("hits"),
        )
        for k in ks
    ]
    user_count = history.agg(F.count_distinct("user_id")).scalar().alias("users")
    return (
        outcomes.agg(F.array(*metrics).alias("tallies"))
        .select(F.inline("tallies"))
        .select(
            "k",
            user_count,
            "suggestions",
            "targets",
            "hits",
            F.try_divide("hits", "targets").alias("recall"),
        )
    )


def _top_k_by_co_count(pair_counts: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        pair_counts, ["item_id"], [F.desc("co_count"), "other_item_id"], k
    )


def _find_heavy_users(user_sizes: DataFrame) -> DataFrame | None:
    """Return ``(user_id, bit)`` for users whose item pairs would dominate the job, or None if there are none."""
    heavy_users = largest(
        user_sizes.filter(
            F.col("lefts") > settings.tile_items(user_sizes.sparkSession)
        ),
        "lefts",
        _MASK_BITS,
    )
    if heavy_users is None:
        return None
    return heavy_users.select(
        "user_id", (F.row_number().over(Window.orderBy("user_id")) - 1).alias("bit")
    )


def _count_candidate_pairs(
    edges: DataFrame, user_sizes: DataFrame, heavy_users: DataFrame, k: int
) -> DataFrame:
    """Compute the exact ``co_count`` of all top-``k`` candidate pairs without enumerating heavy users' item pairs.

    Items with the same set of heavy users (the ``crowd`` bitmask) get identical counts from those users,
    so these are aggregated once per mask instead of once per item. A top-``k`` neighbor either shares a
    regular user with the item or is among the top-ranked items for its mask.
    """
    heavy_broadcast = F.broadcast(heavy_users)
    regular_edges = edges.join(heavy_broadcast, "user_id", "left_anti")
    heavy_edges = edges.join(heavy_broadcast, "user_id").select(
        F.col("bit").alias("user_id"), "item_id", "interaction_count"
    )
    item_masks = materialize(
        heavy_edges.groupBy("item_id").agg(
            F.expr("bit_or(shiftleft(1L, user_id))").alias("crowd")
        )
    )
    mask_users = (
        item_masks.select(F.col("crowd").alias("item_id"))
        .distinct()
        .withColumn("user_id", F.explode(F.sequence(F.lit(0), F.lit(_MASK_BITS - 1))))
        .filter(F.bit_get("item_id", "user_id") == 1)
    )
    mask_counts = materialize(co_counts(mask_users, heavy_edges))

    # Keep k + 1 items per mask, since the item itself may be one of them.
    top_per_mask = _top_k_by_co_count(mask_counts, k + 1).select(
        F.col("item_id").alias("crowd"), "other_item_id", "co_count"
    )
    heavy_candidates = join_skewed(item_masks, top_per_mask, ["crowd"]).select(
        *PAIR_KEYS, "co_count"
    )

    sources = join_skewed(
        regular_edges.select(*EDGE_KEYS), item_masks, ["item_id"], "left"
    ).fillna({"crowd": 0})
    heavy_counts = mask_counts.toDF("crowd", "other_item_id", "boost")
    regular_counts = materialize(
        co_counts(
            sources,
            regular_edges,
            user_sizes.join(heavy_broadcast, "user_id", "left_anti"),
        )
    )
    fan_outs = (
        regular_edges.join(user_sizes, "user_id")
        .select("item_id", "rights")
        .union(item_masks.select("item_id", F.lit(k + 1)))
    )
    partition_plan = plan_partitions(fan_outs, "item_id", F.col("rights"))
    joined_counts = join_skewed(
        regular_counts,
        heavy_counts,
        ["crowd", "other_item_id"],
        "left",
        tasks=partition_plan.join_tasks,
    )
    regular_candidates = joined_counts.select(
        *PAIR_KEYS, (F.col("co_count") + F.zeroifnull("boost")).alias("co_count")
    )
    candidates = regular_candidates.unionByName(heavy_candidates)
    return partition_plan.aggregate(
        candidates, ["other_item_id"], F.max("co_count").alias("co_count")
    )
