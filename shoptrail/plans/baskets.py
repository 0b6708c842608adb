"""Market basket analysis: daily baskets, frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import join_ids
from shoptrail.jobs.itemsets import mine_itemsets
from shoptrail.operators import itemsets
from shoptrail.operators.baskets import basket_entries, list_baskets
from shoptrail.operators.sequences import frequent_sequences
from shoptrail.plans.shared_sql import DELIVERED_CTE
from shoptrail.sources.tables import behavior_log, table_path
from shoptrail.workspace import scratch_path

# A bundle needs at least 0.1% support, plus a minimum basket count to filter out chance co-occurrences.
BUNDLE_MIN_SUPPORT = 0.001
BUNDLE_MIN_BASKETS = 5


def _daily_entries_cte(item_col: str) -> str:
    return f"""
    entries AS MATERIALIZED (
        SELECT DISTINCT user_id, (epoch_s - (SELECT min(epoch_s) FROM behavior_log)) // 86400 AS bucket,
            {item_col} AS item
        FROM behavior_log
        WHERE behavior <> 'pv' AND {item_col} IS NOT NULL)"""


def _frequent_itemsets_cte(support_denominator: int, min_count: int) -> str:
    """Build the `frequent` CTE by recursively extending itemsets from `entries` one item at a time."""
    is_frequent = f"""count(*) OVER (PARTITION BY grown) >= greatest({min_count}, basket_count / {support_denominator})"""
    return f"""
    occurrences AS (
        SELECT user_id, bucket, [item] AS grown, count(DISTINCT (user_id, bucket)) OVER () AS basket_count
        FROM entries
        QUALIFY {is_frequent}
        UNION ALL
        SELECT * FROM (
            SELECT user_id, bucket, list_append(grown, item) AS grown, basket_count
            FROM occurrences JOIN entries USING (user_id, bucket)
            WHERE item > occurrences.grown[-1])
        QUALIFY {is_frequent}),
    frequent AS (
        SELECT grown AS items, array_to_string(grown, ' ') AS itemset, len(grown)::INT AS set_size,
            count(*) AS freq, basket_count, count(*) / basket_count AS support
        FROM occurrences
        GROUP BY grown, basket_count)"""


def _mine_bundles(spark: SparkSession, data_dir: str, item_col: str) -> DataFrame:
    entries = basket_entries(behavior_log(spark, data_dir), item_col)
    return itemsets.frequent_itemsets(entries, BUNDLE_MIN_SUPPORT, BUNDLE_MIN_BASKETS)


def daily_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct items from non-view events per user and 24-hour window."""
    return list_baskets(basket_entries(behavior_log(spark, data_dir)))


DAILY_BASKETS_SQL = f"""
    WITH {_daily_entries_cte("item_id")}
    SELECT user_id, bucket, string_agg(item, ' ' ORDER BY item) AS basket, count(*)::INT AS basket_size
    FROM entries
    GROUP BY user_id, bucket"""


def frequent_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with at least 20% support from the behavior files."""
    store = mine_itemsets(
        spark, table_path(data_dir, "behavior_lines"), scratch_path(spark, "itemsets")
    )
    return itemsets.format_itemsets(store.read("itemsets")).drop("support")


FREQUENT_ITEMSETS_JOB_SQL = f"""
    WITH RECURSIVE {DELIVERED_CTE},
    windows AS (
        SELECT unnest(range((max(epoch_s) - min(epoch_s)) // 84600)) AS bucket, min(epoch_s) AS first_s
        FROM delivered),
    entries AS MATERIALIZED (
        SELECT DISTINCT user_id, bucket, item_id AS item
        FROM delivered JOIN windows ON epoch_s BETWEEN first_s + bucket * 84600 AND first_s + (bucket + 1) * 84600
        WHERE behavior <> 'pv'),
    {_frequent_itemsets_cte(5, 1)}
    SELECT itemset, set_size, freq, basket_count FROM frequent"""


def frequent_itemsets_low_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product bundles from the event log's daily baskets."""
    return itemsets.format_itemsets(_mine_bundles(spark, data_dir, "item_id")).drop(
        "basket_count"
    )


FREQUENT_ITEMSETS_LOW_SUPPORT_SQL = f"""
    WITH RECURSIVE {_daily_entries_cte("item_id")}, {_frequent_itemsets_cte(1000, 5)}
    SELECT itemset, set_size, freq, support FROM frequent"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sets of categories that frequently co-occur in daily baskets."""
    return itemsets.format_itemsets(
        _mine_bundles(spark, data_dir, "category_id"), "category_set"
    ).drop("basket_count")


FREQUENT_CATEGORY_SETS_SQL = f"""
    WITH RECURSIVE {_daily_entries_cte("category_id")}, {_frequent_itemsets_cte(1000, 5)}
    SELECT itemset AS category_set, set_size, freq, support FROM frequent"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive item association rules with at least 50% confidence."""
    rules = itemsets.derive_association_rules(_mine_bundles(spark, data_dir, "item_id"))
    return rules.withColumn("antecedent", join_ids(F.col("antecedent")))


ASSOCIATION_RULES_SQL = f"""
    WITH RECURSIVE {_daily_entries_cte("item_id")}, {_frequent_itemsets_cte(1000, 5)}
    SELECT others.itemset AS antecedent, consequent, whole.freq, whole.freq / others.freq AS confidence,
        confidence / alone.support AS lift
    FROM (SELECT items, freq, unnest(items) AS consequent FROM frequent) AS whole
    JOIN frequent AS others ON others.items = [item FOR item IN whole.items IF item <> consequent]
    JOIN frequent AS alone ON alone.items = [consequent]
    WHERE confidence >= 0.5"""


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with at least 1% support in daily baskets. Few items qualify, so exact mining is fast."""
    frequent = itemsets.frequent_itemsets(
        basket_entries(behavior_log(spark, data_dir)), 0.01, BUNDLE_MIN_BASKETS
    )
    return itemsets.format_itemsets(frequent.select("items", "support"))


APPROX_FREQUENT_ITEMSETS_SQL = f"""
    WITH RECURSIVE {_daily_entries_cte("item_id")}, {_frequent_itemsets_cte(100, 5)}
    SELECT itemset, set_size, support FROM frequent"""


def basket_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items for each daily basket using association rules."""
    rules = itemsets.derive_association_rules(_mine_bundles(spark, data_dir, "item_id"))
    return itemsets.recommend_basket_items(
        basket_entries(behavior_log(spark, data_dir)), rules
    )


BASKET_COMPLETIONS_SQL = f"""
    WITH {_daily_entries_cte("item_id")},
    rules AS (
        SELECT string_split(antecedent, ' ')::BIGINT[] AS held, consequent, confidence
        FROM ({ASSOCIATION_RULES_SQL}))
    SELECT user_id, bucket, consequent AS item_id, count(*) AS rule_count, max(rules.confidence) AS confidence,
        row_number() OVER (PARTITION BY user_id, bucket ORDER BY max(rules.confidence) DESC, consequent)::INT AS rank
    FROM (SELECT user_id, bucket, list(item) AS items FROM entries GROUP BY user_id, bucket)
    JOIN rules ON list_has_all(items, held) AND NOT list_contains(items, consequent)
    GROUP BY user_id, bucket, consequent"""


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential purchase patterns shared by at least 0.1% of buyers, with a minimum of five buyers."""
    sequences = itemsets.format_itemsets(
        frequent_sequences(behavior_log(spark, data_dir)), "item_sequence"
    )
    return sequences.withColumnRenamed("set_size", "sequence_length")
