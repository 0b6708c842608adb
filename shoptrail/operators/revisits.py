"""Metrics for how often buyers revisit what they purchased.

A *follow-up* of a purchase is any event by the same user on the same item, from one second after the
purchase to the end of the horizon. Joining purchases to their follow-ups would be quadratic for a
heavy user, so they are counted as a difference instead: the events after the purchase minus the
events after the end of its horizon. Both counts come from one reverse-chronological scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.functions.behavior import is_purchase
from shoptrail.functions.numbers import ratio_or_zero
from shoptrail.operators.activity import distinct_items
from shoptrail.operators.ordering import scan_in_order
from shoptrail.operators.skew import (
    HotKeys,
    find_hot_keys,
    fits_broadcast,
    materialize_if_large,
    repeat_rows,
    semi_join_skewed,
)
from shoptrail.workspace import materialize

# Follow-ups are counted for four weeks. MEAN_OFFSET is added to the mean revisit count so that an item
# exactly at the mean still gets a nonzero score.
HORIZON_S = 28 * clock.DAY_S
MEAN_OFFSET = 0.001

_USER_ITEM_KEYS = ("user_id", "item_id")


def purchase_followups(events: DataFrame, horizon_s: int = HORIZON_S) -> DataFrame:
    """Return one row per purchase with its follow-up count and the delay until the first follow-up."""
    purchases = repeat_rows(
        _followups_per_purchase_second(events, _USER_ITEM_KEYS, horizon_s), "buys"
    )
    return purchases.select(
        *_USER_ITEM_KEYS, "buy_s", "followup_count", "first_delay_s"
    )


def bought_item_revisits(
    events: DataFrame, horizon_s: int = HORIZON_S, items: DataFrame | None = None
) -> DataFrame:
    """Return ``(item_id, buy_count, revisit_count)`` for purchased items, optionally restricted to ``items``.

    An event that follows two purchases counts twice.
    """
    purchases = _followups_per_purchase_second(
        events, _USER_ITEM_KEYS, horizon_s, items
    )
    return purchases.groupBy("item_id").agg(
        F.sum("buys").alias("buy_count"), _sum_followup_pairs().alias("revisit_count")
    )


def item_revisits(
    events: DataFrame, horizon_s: int = HORIZON_S, items: DataFrame | None = None
) -> DataFrame:
    """Left join ``items`` (all items by default) to ``bought_item_revisits``, with zeros for unpurchased items."""
    counts = bought_item_revisits(events, horizon_s, items)
    target_items = distinct_items(events) if items is None else items
    return target_items.join(counts, "item_id", "left").fillna(
        0, ["buy_count", "revisit_count"]
    )


def revisit_scores(counts: DataFrame, batch: str | None = None) -> DataFrame:
    """Add ``buy_share`` and ``score`` to the result of ``item_revisits``.

    The score is the item's share of purchases times the absolute deviation of its revisit count from
    the mean over purchased items, L2-normalized so that the squared scores sum to 1. It highlights
    items that sell well and have unusually many or few revisits. If ``batch`` names a column that
    partitions the items into small groups, each group is scored independently.
    """
    if batch is None:
        counts = materialize(counts)

    def compute_total(df: DataFrame, value: Column) -> Column:
        if batch is None:
            return df.agg(F.sum(value)).scalar()
        return F.sum(value).over(Window.partitionBy(batch))

    buys = F.col("buy_count")
    revisits = F.col("revisit_count")
    raw_score = F.col("_raw")
    mean = (
        ratio_or_zero(
            compute_total(counts, revisits),
            compute_total(counts, (buys > 0).cast("long")),
        )
        + MEAN_OFFSET
    )
    shares = counts.withColumn(
        "buy_share", ratio_or_zero(buys, compute_total(counts, buys))
    )
    weighted = shares.withColumn("_raw", F.col("buy_share") * F.abs(revisits - mean))
    return weighted.withColumn(
        "score",
        ratio_or_zero(
            raw_score, F.sqrt(compute_total(weighted, raw_score * raw_score))
        ),
    ).drop("_raw")


def category_revisits(events: DataFrame, horizon_s: int = HORIZON_S) -> DataFrame:
    """Count purchases, category revisits, revisits to other items, and revisited purchases per category."""
    events = events.filter(F.col("category_id").isNotNull())
    category_counts = (
        _followups_per_purchase_second(events, ["user_id", "category_id"], horizon_s)
        .groupBy("category_id")
        .agg(
            F.sum("buys").alias("buy_count"),
            _sum_followup_pairs().alias("revisit_count"),
            F.sum(F.when(F.col("followup_count") > 0, F.col("buys"))).alias(
                "revisited_buys"
            ),
        )
    )
    same_item_counts = (
        _followups_per_purchase_second(
            events, [*_USER_ITEM_KEYS, "category_id"], horizon_s
        )
        .groupBy("category_id")
        .agg(_sum_followup_pairs().alias("same_item_revisits"))
    )
    other_item_revisits = (F.col("revisit_count") - F.col("same_item_revisits")).alias(
        "other_item_revisits"
    )
    return (
        events.select("category_id")
        .distinct()
        .join(category_counts, "category_id", "left")
        .join(same_item_counts, "category_id", "left")
        .select(
            "category_id",
            "buy_count",
            "revisit_count",
            other_item_revisits,
            "revisited_buys",
        )
        .fillna(0)
    )


def _sum_followup_pairs() -> Column:
    return F.sum(F.col("buys") * F.col("followup_count"))


def _followups_per_purchase_second(
    events: DataFrame,
    keys: Sequence[str],
    horizon_s: int,
    items: DataFrame | None = None,
) -> DataFrame:
    """Return ``buy_s``, ``buys``, ``followup_count`` and ``first_delay_s`` per key and purchase second."""
    buy_s, sign = F.col("buy_s"), F.col("sign")
    purchase_events = events.filter(is_purchase())
    if items is not None:
        purchase_events = semi_join_skewed(purchase_events, items, ["item_id"])
    purchases = materialize_if_large(
        purchase_events.groupBy(*keys, F.col("epoch_s").alias("buy_s")).agg(
            F.count("*").alias("buys")
        )
    )
    hot_keys = find_hot_keys(events, keys)
    event_counts = _count_events_for_purchased_keys(events, purchases, hot_keys)
    # Two probe rows per purchase capture the event counts after the purchase and after its horizon.
    horizon_bounds = F.array(
        F.struct(buy_s.alias("epoch_s"), F.lit(1).alias("sign")),
        F.struct(
            clock.add_seconds(buy_s, horizon_s).alias("epoch_s"),
            F.lit(-1).alias("sign"),
        ),
    )
    probes = purchases.select("*", F.inline(horizon_bounds)).select(
        *keys, "epoch_s", F.struct("buy_s", "buys", "sign").alias("probe")
    )
    # Bitwise NOT reverses the time order. Probes sort first within a second, so they exclude that second's events.
    timeline = probes.unionByName(event_counts, allowMissingColumns=True).select(
        *keys,
        F.bitwise_not("epoch_s").alias("backwards"),
        F.isnull("probe").alias("is_event"),
        "probe",
        "events"
    )
    scanned = scan_in_order(
        timeline,
        hot_keys,
        ["backwards", "is_event"],
        totals={"later_events": F.zeroifnull("events")},
        previous={"next_s": F.when(F.col("is_event"), F.bitwise_not("backwards"))},
    )
    return (
        scanned.filter(~F.col("is_event"))
        .select(*keys, "probe.*", "later_events", "next_s")
        .groupBy(*keys, "buy_s", "buys")
        .agg(
            F.sum(sign * F.col("later_events")).alias("followup_count"),
            F.min("next_s").alias("next_s"),
        )
        .withColumn(
            "first_delay_s",
            F.when(F.col("followup_count") > 0, F.col("next_s") - buy_s),
        )
        .drop("next_s")
    )


def _count_events_for_purchased_keys(
    events: DataFrame, purchases: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Count ``events`` per key and second, keeping only keys with a purchase so that other events are never sorted."""
    event_times = events.select(*hot_keys.keys, "epoch_s")
    purchased_keys = purchases.select(*hot_keys.keys)
    if fits_broadcast(purchased_keys):
        matched = event_times.join(
            F.broadcast(purchased_keys), hot_keys.keys, "left_semi"
        )
    else:
        matched = hot_keys.deal(event_times).join(
            hot_keys.copy(purchased_keys.distinct()).hint("shuffle_hash"),
            hot_keys.dealt_keys,
            "left_semi",
        )
    event_counts = matched.groupBy(*hot_keys.keys, "epoch_s").agg(
        F.count("*").alias("events")
    )
    # Sharding hot keys takes several passes, so materialize to avoid rescanning the event log.
    return materialize(event_counts) if hot_keys else event_counts
