"""Maintain a sessions table by merging in new and late-arriving events.

Zero-duration sessions are kept, since a later event may extend them. ``new_events`` counts the events
merged into a session, and ``stored_sessions`` counts the sessions from the initial load that it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.intake import merge_new_files
from shoptrail.operators.sessions import (
    SESSION_GAP_S,
    sessionize_spans,
    merge_spans,
    aggregate_time_cells,
)
from shoptrail.operators.skew import semi_join_skewed
from shoptrail.sources.store import Commit, Store
from shoptrail.workspace import materialize, create_local_df

SESSIONS = "sessions"

_KEY = ["user_id", "start_s"]
_COUNTERS = ("steps", "buy_count", "new_events", "stored_sessions")


def create_sessions(
    events: DataFrame, output: str, gap_s: int = SESSION_GAP_S
) -> Store:
    """Create the ``sessions`` table from an event log if it does not exist. Later merges reuse ``gap_s``."""
    spark = events.sparkSession
    store = Store(spark, output)
    if not store.has_table(SESSIONS):
        sessions = merge_spans(
            sessionize_spans(aggregate_time_cells(events, gap_s), gap_s),
            ["steps", "buy_count"],
        )
        initial_counters = {
            "new_events": F.lit(0).cast("long"),
            "stored_sessions": F.lit(1).cast("long"),
        }
        with store.commit("create") as commit:
            commit.replace("settings", create_local_df(spark, [(gap_s,)], "gap_s long"))
            commit.replace(
                SESSIONS, sessions.drop("session_no").withColumns(initial_counters)
            )
    return store


def merge_sessions(spark: SparkSession, input_path: str, output: str) -> Store:
    """Merge new behavior files into the ``sessions`` table, extending and combining sessions as needed.

    Existing sessions already summarize their events, so the event log is not rescanned.
    """
    store = Store(spark, output)
    merge_new_files(store, input_path, SESSIONS, _merge_sessions)
    return store


def _merge_sessions(events: DataFrame, commit: Commit) -> None:
    gap_s = commit.store.read("settings").first().gap_s
    existing = semi_join_skewed(commit.store.read(SESSIONS), events, ["user_id"])
    cells = aggregate_time_cells(events, gap_s).withColumns(
        {"new_events": F.col("steps"), "stored_sessions": F.lit(0)}
    )
    spans = existing.withColumn("is_new", F.lit(False)).unionByName(
        cells.select(*existing.columns).withColumn("is_new", F.lit(True))
    )
    sessionized = materialize(sessionize_spans(spans, gap_s))
    changed = merge_spans(
        sessionized, _COUNTERS, F.max("is_new").alias("is_new")
    ).filter("is_new")
    superseded = sessionized.filter(
        ~F.col("is_new") & (F.col("start_s") != F.col("session_start_s"))
    )
    commit.upsert(SESSIONS, changed.select(*existing.columns), _KEY, deleted=superseded)
