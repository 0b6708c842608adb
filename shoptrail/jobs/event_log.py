"""Maintain an append-only event log table partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.jobs.intake import merge_new_files
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.store import Commit, Store

EVENTS = "events"


def create_log(events: DataFrame, output: str) -> Store:
    """Create the ``events`` table from an event log if it does not exist. Initial rows have a null ``file_name``."""
    store = Store(events.sparkSession, output)
    if not store.has_table(EVENTS):
        with store.commit("create") as commit:
            _append_events(
                events.withColumn("file_name", F.lit(None).cast("string")), commit
            )
    return store


def append_to_log(spark: SparkSession, input_path: str, output: str) -> Store:
    """Append new behavior files to the ``events`` table, loading each file exactly once.

    Events are partitioned by event date, no matter how late they arrive. Existing files are never rewritten.
    """
    store = Store(spark, output)
    merge_new_files(store, input_path, EVENTS, _append_events)
    return store


def summarize_by_day(events: DataFrame) -> DataFrame:
    """Count initially loaded events, appended events and distinct users per day in an ``events`` table."""
    return events.groupBy("day_no").agg(
        F.count_if(F.isnull("file_name")).alias("stored_events"),
        F.count("file_name").alias("new_events"),
        F.count_distinct("user_id").alias("user_count"),
    )


def _append_events(events: DataFrame, commit: Commit) -> None:
    events_with_day = events.select(
        *EVENT_SCHEMA.names, "file_name", clock.day_no(F.col("epoch_s")).alias("day_no")
    )
    # Rebalance so that a small day partition is written as one file and a skewed one is split across tasks.
    commit.append(
        EVENTS, events_with_day.hint("rebalance", "day_no"), partition_by=["day_no"]
    )
