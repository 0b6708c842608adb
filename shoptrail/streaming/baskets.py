"""Streaming aggregation of events into daily baskets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions import clock
from shoptrail.functions.behavior import is_interaction
from shoptrail.functions.numbers import sum_columns
from shoptrail.operators.baskets import basket_aggregates
from shoptrail.operators.skew import semi_join_skewed
from shoptrail.sources.store import Commit, Store
from shoptrail.streaming.arrivals import MAX_DELAY_S, validate_batch
from shoptrail.streaming.runner import FileStreamSource, start_idempotent_query

BASKETS_TABLE = "baskets"
ENTRIES_TABLE = "basket_entries"

_BASKET_KEYS = ["user_id", "day_no"]


def start_baskets(
    spark: SparkSession,
    inbox: FileStreamSource,
    output: str,
    max_delay_s: int = MAX_DELAY_S,
) -> list[StreamingQuery]:
    """Start a stream that upserts one row per user and UTC day into ``baskets``.

    Rejected lines go to ``quarantine``. Item counts are stored in ``basket_entries``, partitioned by day,
    so each batch reads only its own range of days. Days are never finalized, so files may arrive in any order.
    """
    process_batch = partial(_process_batch, max_delay_s=max_delay_s)
    return [
        start_idempotent_query(
            inbox.lines(spark),
            inbox,
            Store(spark, output),
            BASKETS_TABLE,
            process_batch,
        )
    ]


def _process_batch(lines: DataFrame, commit: Commit, max_delay_s: int) -> None:
    interactions = validate_batch(lines, commit, max_delay_s).filter(is_interaction())
    day_no = clock.day_no(F.col("epoch_s")).alias("day_no")
    item_counts = interactions.groupBy("user_id", day_no, "item_id").agg(
        F.count("*").alias("event_count")
    )
    commit.append(ENTRIES_TABLE, item_counts, partition_by=["day_no"])
    entries = commit.read_back(ENTRIES_TABLE)
    if commit.store.has_table(ENTRIES_TABLE):
        in_batch_day_range = F.col("day_no").between(
            *entries.agg(F.min("day_no"), F.max("day_no")).first()
        )
        existing_entries = commit.store.read(ENTRIES_TABLE).filter(in_batch_day_range)
        entries = entries.unionByName(
            semi_join_skewed(existing_entries, entries, _BASKET_KEYS)
        )
    commit.upsert(
        BASKETS_TABLE,
        entries.groupBy(*_BASKET_KEYS).agg(
            *basket_aggregates("item_id"), *sum_columns(["event_count"])
        ),
        _BASKET_KEYS,
    )
