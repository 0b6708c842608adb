"""Streaming purchase and revisit totals per item.

A stream-stream join would emit every (purchase, revisit) pair, which is quadratic for a highly active
user. Instead, recent events are stored in a table and each batch computes a delta: the counts over the
new events and the stored events with the same user and item, minus the counts over those stored events alone.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.numbers import sum_columns
from shoptrail.operators.revisits import HORIZON_S, bought_item_revisits
from shoptrail.operators.skew import semi_join_skewed
from shoptrail.sources.store import Commit, Store
from shoptrail.streaming.arrivals import MAX_DELAY_S, validate_with_watermark
from shoptrail.streaming.runner import FileStreamSource, start_idempotent_query
from shoptrail.workspace import materialize

TOTALS_TABLE = "item_totals"
RECENT_EVENTS_TABLE = "recent_events"

_USER_ITEM_KEYS = ["user_id", "item_id"]
_COUNTERS = ("buy_count", "revisit_count")


def start_revisits(
    spark: SparkSession,
    inbox: FileStreamSource,
    output: str,
    horizon_s: int = HORIZON_S,
    max_delay_s: int = MAX_DELAY_S,
) -> list[StreamingQuery]:
    """Start a stream that maintains purchase and revisit counts in ``item_totals`` and quarantines rejected lines."""
    process_batch = partial(
        _process_batch, horizon_s=horizon_s, max_delay_s=max_delay_s
    )
    return [
        start_idempotent_query(
            inbox.lines(spark), inbox, Store(spark, output), "revisits", process_batch
        )
    ]


def _process_batch(
    lines: DataFrame, commit: Commit, horizon_s: int, max_delay_s: int
) -> None:
    event_time = F.col("epoch_s")
    events, _ = validate_with_watermark(lines, commit, max_delay_s)
    new_events = events.select(*_USER_ITEM_KEYS, "behavior", event_time)
    first_s = new_events.agg(F.min(event_time)).first()[0]
    if first_s is None or not commit.store.has_table(RECENT_EVENTS_TABLE):
        commit.append(RECENT_EVENTS_TABLE, new_events)
        commit.increment(
            TOTALS_TABLE, bought_item_revisits(new_events, horizon_s), ["item_id"]
        )
        return

    stored_events = commit.store.read(RECENT_EVENTS_TABLE)
    retention_cutoff_s = first_s - max_delay_s - horizon_s
    retained_events = stored_events.filter(event_time >= retention_cutoff_s)
    matched_events = materialize(
        semi_join_skewed(retained_events, new_events, _USER_ITEM_KEYS)
    )
    updated_counts = bought_item_revisits(
        matched_events.unionByName(new_events), horizon_s
    )
    negated_prior_counts = bought_item_revisits(matched_events, horizon_s).withColumns(
        {name: -F.col(name) for name in _COUNTERS}
    )
    commit.increment(
        TOTALS_TABLE,
        updated_counts.unionByName(negated_prior_counts)
        .groupBy("item_id")
        .agg(*sum_columns(_COUNTERS)),
        ["item_id"],
    )

    # Evict expired events, which no later batch can match, once per horizon rather than in every batch.
    if stored_events.filter(event_time < retention_cutoff_s - horizon_s).isEmpty():
        commit.append(RECENT_EVENTS_TABLE, new_events)
    else:
        commit.replace(RECENT_EVENTS_TABLE, retained_events.unionByName(new_events))
