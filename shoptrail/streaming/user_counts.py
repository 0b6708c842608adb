"""Streaming per-user behavior counts over an append-only event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.behavior import behavior_counts
from shoptrail.sources.store import Commit, Store
from shoptrail.streaming.runner import FileStreamSource, start_idempotent_query

USER_COUNTS_TABLE = "user_counts"


def start_user_counts(
    spark: SparkSession, inbox: FileStreamSource, output: str
) -> list[StreamingQuery]:
    """Start a stream that upserts each user's behavior counts and ``last_s`` into ``user_counts``.

    There is no watermark, because events are counted regardless of lateness. The state is one row per user.
    """
    counts = (
        inbox.events(spark)
        .groupBy("user_id")
        .agg(*behavior_counts(), F.max("epoch_s").alias("last_s"))
    )
    return [
        start_idempotent_query(
            counts, inbox, Store(spark, output), USER_COUNTS_TABLE, _upsert, "update"
        )
    ]


def _upsert(changed: DataFrame, commit: Commit) -> None:
    commit.upsert(USER_COUNTS_TABLE, changed, ["user_id"])
