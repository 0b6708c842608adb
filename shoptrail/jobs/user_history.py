"""Build each user's complete timeline from the event log and newer behavior files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.intake import LINE_KEY, QUARANTINE
from shoptrail.jobs.user_buckets import write_bucketed_by_user, read_user_rows
from shoptrail.operators.sessions import ACTION_FIELDS, SESSION_GAP_S, sessionize
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.behavior_csv import read_behavior_files
from shoptrail.sources.store import Store

TIMELINES = "timelines"


def write_histories(
    events: DataFrame, input_path: str, output: str, gap_s: int = SESSION_GAP_S
) -> Store:
    """Union an event log with behavior files and number each user's events, recording session and source line.

    Writes ``timelines``, ``counts`` and ``quarantine``. ``is_lone`` flags events in zero-duration
    sessions, which the session profiles exclude.
    """
    store = Store(events.sparkSession, output)
    source = read_behavior_files(store.spark, input_path)
    all_events = events.select(*EVENT_SCHEMA.names).unionByName(
        source.numbered_events, allowMissingColumns=True
    )
    sessionized = sessionize(all_events, gap_s, step_order=[*ACTION_FIELDS, *LINE_KEY])
    is_zero_duration = (F.col("session_start_s") == F.col("session_end_s")).alias(
        "is_lone"
    )
    timelines = sessionized.select(
        "user_id",
        "step_no",
        *EVENT_SCHEMA.names[1:],
        *LINE_KEY,
        "session_no",
        is_zero_duration
    )
    with store.commit() as commit:
        commit.replace(QUARANTINE, source.rejects)
        write_bucketed_by_user(commit, TIMELINES, timelines, all_events)
    return store


def fetch_history(spark: SparkSession, output: str, user_id: int) -> DataFrame:
    """Return one user's ordered timeline from the output of ``write_histories``."""
    return read_user_rows(Store(spark, output), TIMELINES, user_id).orderBy("step_no")
