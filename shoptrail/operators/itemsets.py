"""Frequent itemsets and association rules, mined from basket entries with parallel FP-growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.text import join_ids
from shoptrail.operators.skew import join_skewed, materialize_if_large, semi_join_skewed
from shoptrail.workspace import materialize

MIN_SUPPORT = 0.2

_BASKET_KEY = ("user_id", "bucket")


def frequent_itemsets(
    entries: DataFrame, min_support: float = MIN_SUPPORT, min_baskets: int = 1
) -> DataFrame:
    """Find all itemsets that meet ``min_support`` and appear in at least ``min_baskets`` baskets.

    Returns ``(items, freq, basket_count, support)`` with the items sorted. Infrequent items are pruned
    before baskets are aggregated into arrays, so even a bot's basket is bounded by the number of
    frequent items, which is at most ``mean basket size / min_support``.
    """
    if not 0 <= min_support <= 1:
        raise ValueError(f"the minimum support must lie between 0 and 1: {min_support}")
    entries = materialize(entries.distinct())
    basket_count = entries.select(*_BASKET_KEY).distinct().count()
    # Use exact arithmetic: in floating point, ceil(0.07 * 100) is 8 instead of 7.
    min_count = max(
        1, min_baskets, math.ceil(Fraction(str(min_support)) * basket_count)
    )

    frequent_items = (
        entries.groupBy("item")
        .count()
        .filter(F.col("count") >= min_count)
        .select("item")
    )
    frequent_entries = join_skewed(
        entries, materialize_if_large(frequent_items), ["item"], "left_semi"
    )
    baskets = materialize(
        frequent_entries.groupBy(*_BASKET_KEY)
        .agg(F.collect_list("item").alias("items"))
        .select("items")
    )
    return _mine_frequent_itemsets(baskets, min_count).select(
        F.sort_array("items").alias("items"),
        "freq",
        F.lit(basket_count).cast("long").alias("basket_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def derive_association_rules(
    itemsets: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Derive the ``antecedent -> consequent`` association rules that meet ``min_confidence``.

    ``confidence`` is P(consequent | antecedent), and ``lift`` is confidence divided by the consequent's support.
    """
    itemsets = materialize(itemsets)
    itemset_size = F.size("items")
    candidates = (
        itemsets.filter(itemset_size > 1)
        .withColumn("consequent", F.explode("items"))
        .select(
            F.array_remove("items", F.col("consequent")).alias("antecedent"),
            "consequent",
            "freq",
        )
    )
    antecedents = itemsets.select(
        F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.filter(itemset_size == 1).select(
        F.get("items", 0).alias("consequent"), "support"
    )
    return (
        join_skewed(
            join_skewed(candidates, consequents, ["consequent"]),
            antecedents,
            ["antecedent"],
        )
        .withColumn("confidence", F.col("freq") / F.col("antecedent_freq"))
        .filter(F.col("confidence") >= min_confidence)
        .withColumn("lift", F.col("confidence") / F.col("support"))
        .select("antecedent", "consequent", "freq", "confidence", "lift")
    )


def recommend_basket_items(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend a rule's consequent to each basket that contains the antecedent but not the consequent.

    Returns ``(user_id, bucket, item_id, rule_count, confidence, rank)``, ranked by highest rule confidence.
    Baskets are filtered to items that appear in a rule, then joined to rules on the first antecedent item.
    """
    rules = materialize(
        rules.select(
            F.get("antecedent", 0).alias("item"),
            "antecedent",
            "consequent",
            "confidence",
        )
    )
    rule_items = rules.select(
        F.explode(F.array_append("antecedent", F.col("consequent"))).alias("item")
    )
    relevant_entries = semi_join_skewed(entries, rule_items, ["item"])
    baskets = materialize(
        relevant_entries.groupBy(*_BASKET_KEY).agg(F.collect_set("item").alias("items"))
    )
    candidates = join_skewed(
        baskets.withColumn("item", F.explode("items")), rules, ["item"]
    )
    rule_applies = (
        F.size(F.array_except("antecedent", "items")) == 0
    ) & ~F.array_contains("items", F.col("consequent"))
    recommendations = (
        candidates.filter(rule_applies)
        .groupBy(*_BASKET_KEY, F.col("consequent").alias("item_id"))
        .agg(F.count("*").alias("rule_count"), F.max("confidence").alias("confidence"))
    )
    basket_window = Window.partitionBy(*_BASKET_KEY).orderBy(
        F.desc("confidence"), "item_id"
    )
    return recommendations.withColumn("rank", F.row_number().over(basket_window))


def format_itemsets(itemsets: DataFrame, output_col: str = "itemset") -> DataFrame:
    """Replace the ``items`` array with a string of its ids in ``output_col`` and its length in ``set_size``."""
    return itemsets.select(
        join_ids(F.col("items")).alias(output_col),
        F.size("items").alias("set_size"),
        "*",
    ).drop("items")


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``(items, freq)`` for itemsets that appear in at least ``min_count`` baskets."""
    basket_count = baskets.count()
    if basket_count == 0:
        return baskets.withColumn("freq", F.lit(0).cast("long"))
    # FPGrowth rounds minSupport * basket_count up; subtracting 0.5 makes the result exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=settings.shuffle_partitions(baskets.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets
