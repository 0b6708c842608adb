"""Streaming ingestion of behavior files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.jobs.intake import QUARANTINE
from shoptrail.sources.behavior_csv import parse_and_materialize
from shoptrail.sources.lines import add_split_order
from shoptrail.sources.store import Commit, Store
from shoptrail.streaming.arrivals import MAX_DELAY_S, is_future_dated, is_late
from shoptrail.streaming.runner import FileStreamSource, start_idempotent_query

EVENTS_TABLE = "events"


def start_ingest(
    spark: SparkSession, inbox: FileStreamSource, output: str
) -> list[StreamingQuery]:
    """Start a stream that appends every behavior line to ``events`` or ``quarantine``, regardless of lateness."""
    return [
        start_idempotent_query(
            inbox.lines(spark), inbox, Store(spark, output), "ingest", _process_batch
        )
    ]


def delivery_report(store: Store, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Return the loaded, rejected, late and future-dated line counts and event time range of each ingested file."""
    rejected = store.read(QUARANTINE).select("file_name", "reason")
    lines = store.read(EVENTS_TABLE).unionByName(rejected, allowMissingColumns=True)
    return lines.groupBy("file_name").agg(
        F.count("epoch_s").alias("loaded_rows"),
        F.count("reason").alias("rejected_lines"),
        F.count_if(is_late(max_delay_s)).alias("late_rows"),
        F.count_if(is_future_dated()).alias("future_rows"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
    )


def _process_batch(lines: DataFrame, commit: Commit) -> None:
    parsed = parse_and_materialize(add_split_order(lines))
    commit.append(EVENTS_TABLE, parsed.events)
    commit.append(QUARANTINE, parsed.rejects)
