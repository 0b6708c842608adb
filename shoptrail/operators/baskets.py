"""Build baskets from each user's non-view interactions within a time bucket.

Buckets are aligned to the earliest event in the log, including views. Baskets are stored as *entries*
``(user_id, bucket, item)``, which may contain duplicates, so that no basket has to fit in a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.functions.behavior import is_interaction
from shoptrail.functions.text import join_ids


def basket_entries(
    events: DataFrame,
    item: str = "item_id",
    width_s: int = clock.DAY_S,
    *,
    share_boundaries: bool = False,
    keep_unfinished: bool = True,
) -> DataFrame:
    """Return one basket entry per interaction and matching time bucket.

    Args:
        item: Name of the column holding the basket items. Rows where it is null are dropped.
        share_boundaries: Whether to assign an event on a bucket boundary to both adjacent buckets
            instead of only the later one.
        keep_unfinished: Whether to keep the final bucket, which the log covers only partially.
    """
    if width_s <= 0:
        raise ValueError(f"the period must be positive: {width_s}")
    event_time = F.col("epoch_s")
    first_s, last_s = events.agg(
        F.zeroifnull(F.min(event_time)), F.zeroifnull(F.max(event_time))
    ).first()
    bucket = clock.bucket_since(event_time, first_s, width_s)
    if share_boundaries:
        is_on_boundary = (F.pmod(event_time, width_s) == first_s % width_s) & (
            event_time > first_s
        )
        bucket = F.explode(F.sequence(bucket - is_on_boundary.cast("long"), bucket))
    entries = events.filter(is_interaction() & F.col(item).isNotNull()).select(
        "user_id", bucket.alias("bucket"), F.col(item).alias("item")
    )
    return (
        entries
        if keep_unfinished
        else entries.filter(F.col("bucket") < (last_s - first_s) // width_s)
    )


def list_baskets(entries: DataFrame) -> DataFrame:
    """Return one row per user and time bucket with the ``basket`` string and its ``basket_size``."""
    return entries.groupBy("user_id", "bucket").agg(*basket_aggregates("item"))


def basket_aggregates(item: str) -> list[Column]:
    """Return aggregate expressions for ``basket`` (distinct ids, ascending, as a string) and ``basket_size``."""
    items = F.collect_set(item)
    return [
        join_ids(F.sort_array(items)).alias("basket"),
        F.size(items).alias("basket_size"),
    ]
