"""Find item pairs that meet a cosine threshold without comparing all co-occurring items.

This is prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
An item with ``a`` users must share at least ``cosine**2 * a`` of them with any match. Its most active
users, as long as there are fewer than that, cannot produce a match alone. They form the item's *suffix*
(counted in ``tail_users``), and the rest form its *prefix*. Only prefixes generate candidates, which
skips exactly the users who would generate the most. Suffixes are only checked for candidates that can
still reach the threshold. No qualifying pair is missed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.pairs import PAIR_KEYS, join_by_user
from shoptrail.operators.similarity import EDGE_KEYS, cosine
from shoptrail.operators.skew import join_skewed
from shoptrail.workspace import materialize

_PAIR_WITH_SIZE_COLUMNS = [*PAIR_KEYS, "item_users", "other_users"]


def find_similar_pairs(
    edges: DataFrame, min_cosine: float, min_common: int = 1, min_users: int = 1
) -> DataFrame:
    """Return ``(item_id, other_item_id, common_users, cosine)`` for qualifying pairs, with the lower id first.

    A pair qualifies if both items have at least ``min_users`` users, share at least ``min_common`` of
    them and have a cosine similarity of at least ``min_cosine``.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(
            f"the cosine threshold must be above 0 and at most 1: {min_cosine}"
        )
    min_cosine_sq = Fraction(str(min_cosine)) ** 2

    def meets_thresholds(overlap: Column) -> Column:
        size_product = _to_decimal(F.col("item_users")) * F.col("other_users")
        meets_cosine = (
            _to_decimal(overlap) * overlap * min_cosine_sq.denominator
            >= size_product * min_cosine_sq.numerator
        )
        return (overlap >= min_common) & meets_cosine

    ranked = _add_prefix_cutoffs(edges, min_cosine_sq, min_common, min_users)
    in_prefix = F.col("tier") <= F.col("cut")
    prefixes = ranked.filter(in_prefix).select(
        *EDGE_KEYS, "item_users", "cut", "tail_users"
    )
    other_prefixes = prefixes.drop("tail_users").toDF(
        "user_id", "other_item_id", "other_users", "other_cut"
    )
    # Put the item with the lower cutoff first, so any common user missed by the prefix join is in its suffix.
    candidates = materialize(
        join_by_user(prefixes, other_prefixes)
        .filter(F.struct("cut", "item_id") < F.struct("other_cut", "other_item_id"))
        .filter(meets_thresholds(F.least("item_users", "other_users")))
        .groupBy(*_PAIR_WITH_SIZE_COLUMNS, "tail_users")
        .agg(F.count("*").alias("common_users"))
        .filter(meets_thresholds(F.col("common_users") + F.col("tail_users")))
        .drop("tail_users")
    )
    suffixes = ranked.filter(~in_prefix).select(*EDGE_KEYS)
    suffix_matches = (
        join_skewed(suffixes, candidates.select(*_PAIR_WITH_SIZE_COLUMNS), ["item_id"])
        .join(
            ranked.select(*EDGE_KEYS).toDF("user_id", "other_item_id"),
            ["user_id", "other_item_id"],
            "left_semi",
        )
        .select(*_PAIR_WITH_SIZE_COLUMNS, F.lit(1).alias("common_users"))
    )
    return (
        candidates.unionByName(suffix_matches)
        .groupBy(*_PAIR_WITH_SIZE_COLUMNS)
        .agg(F.sum("common_users").alias("common_users"))
        .filter(meets_thresholds(F.col("common_users")))
        .select(
            F.least(*PAIR_KEYS).alias("item_id"),
            F.greatest(*PAIR_KEYS).alias("other_item_id"),
            "common_users",
            cosine().alias("cosine"),
        )
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that multiplication neither overflows nor loses precision."""
    return count.cast("decimal(19,0)")


def _add_prefix_cutoffs(
    edges: DataFrame, min_cosine_sq: Fraction, min_common: int, min_users: int
) -> DataFrame:
    """Add the user's ``tier`` and the item's prefix cutoff (``cut``) to edges, dropping items that cannot match.

    Users are bucketed into tiers by log2 of their item count. An item's suffix is its users above the cutoff.
    Using tiers instead of a total order avoids sorting all the users of a popular item.
    """
    user_tiers = edges.groupBy("user_id").agg(
        F.floor(F.log2(F.count("*"))).alias("tier")
    )
    tiered_edges = materialize(
        join_skewed(edges.select(*EDGE_KEYS), user_tiers, ["user_id"])
    )
    item_window = Window.partitionBy("item_id")
    item_users = F.col("item_users")
    cumulative_users = F.col("this_busy_or_more")
    cutoffs = (
        tiered_edges.groupBy("item_id", "tier")
        .count()
        .withColumn("item_users", F.sum("count").over(item_window))
        .withColumn(
            "this_busy_or_more",
            F.sum("count").over(item_window.orderBy(F.desc("tier"))),
        )
        .filter((item_users >= min_users) & (cumulative_users >= min_common))
        .filter(
            _to_decimal(cumulative_users) * min_cosine_sq.denominator
            >= _to_decimal(item_users) * min_cosine_sq.numerator
        )
        .groupBy("item_id", "item_users")
        .agg(
            F.max("tier").alias("cut"),
            F.min(cumulative_users - F.col("count")).alias("tail_users"),
        )
    )
    return materialize(join_skewed(tiered_edges, cutoffs, ["item_id"]))
