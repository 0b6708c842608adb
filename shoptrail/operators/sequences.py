"""Sequential pattern mining over purchases."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behavior import is_purchase
from shoptrail.operators.pairs import PAIR_KEYS, join_by_user
from shoptrail.operators.similarity import EDGE_KEYS
from shoptrail.operators.skew import join_skewed
from shoptrail.workspace import materialize


def frequent_sequences(
    events: DataFrame, min_support: float = 0.001, min_buyers: int = 5
) -> DataFrame:
    """Return ``(items, buyers, support)`` for every frequent item sequence purchased at strictly increasing times.

    Each pass extends the sequences by one item, until none is frequent. The only state kept per buyer is the
    earliest time at which they complete a sequence, and a candidate is generated only if it is also
    frequent without its first item. Unlike PrefixSpan, this needs no maximum pattern length and never holds a
    buyer's whole history in one row.
    """
    purchases = (
        events.filter(is_purchase())
        .groupBy(*EDGE_KEYS)
        .agg(F.sort_array(F.collect_set("epoch_s")).alias("times"))
    )
    purchases = materialize(purchases)
    total_buyers = purchases.select("user_id").distinct().count()
    min_count = max(1, min_buyers, math.ceil(Fraction(str(min_support)) * total_buyers))

    def find_frequent(df: DataFrame) -> DataFrame:
        support_counts = df.groupBy("items").agg(F.count("*").alias("buyers"))
        return materialize(support_counts.filter(F.col("buyers") >= min_count))

    levels = [find_frequent(purchases.select(F.array("item_id").alias("items")))]
    frequent_items = levels[0].select(F.col("items")[0].alias("item_id"))
    purchases = materialize(
        join_skewed(purchases, frequent_items, ["item_id"], "left_semi")
    )
    matches = _ordered_pairs(purchases)
    while not (level := find_frequent(matches)).isEmpty():
        levels.append(level)
        candidates = join_skewed(matches, _generate_candidates(level), ["items"])
        matches = materialize(
            _extend_matches(
                candidates.join(purchases, EDGE_KEYS),
                F.array_append("items", F.col("item_id")),
            )
        )
    return reduce(DataFrame.union, levels).withColumn(
        "support", F.try_divide("buyers", F.lit(total_buyers))
    )


def _ordered_pairs(purchases: DataFrame) -> DataFrame:
    first_purchases = purchases.select(*EDGE_KEYS, F.col("times")[0].alias("end_s"))
    return _extend_matches(
        join_by_user(first_purchases, purchases.withColumnRenamed(*PAIR_KEYS)),
        F.array(*PAIR_KEYS),
    )


def _extend_matches(candidates: DataFrame, items: Column) -> DataFrame:
    """Return ``(user_id, items, end_s)``, advancing ``end_s`` to the next of ``times`` and dropping rows with none."""
    next_s = F.get(F.filter("times", lambda time: time > F.col("end_s")), 0)
    extendable = candidates.filter(F.element_at("times", -1) > F.col("end_s"))
    return extendable.select("user_id", items.alias("items"), next_s.alias("end_s"))


def _generate_candidates(sequences: DataFrame) -> DataFrame:
    """Pair each length-k sequence with the last ``item_id`` of every sequence that starts with its last k - 1 items."""
    length = F.size("items")
    suffixes = sequences.select("items", F.slice("items", 2, length).alias("overlap"))
    prefixes = sequences.select(
        F.slice("items", 1, length - 1).alias("overlap"),
        F.element_at("items", -1).alias("item_id"),
    )
    return materialize(suffixes.join(prefixes, "overlap").drop("overlap"))
