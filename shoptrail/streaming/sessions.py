"""Streaming sessionization. A session is emitted once the watermark guarantees it can no longer change."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions import clock
from shoptrail.functions.behavior import COUNT_COLUMNS
from shoptrail.operators.sessions import (
    SESSION_GAP_S,
    sessionize_spans,
    merge_spans,
    aggregate_time_cells,
)
from shoptrail.sources.store import Commit, Store
from shoptrail.streaming.arrivals import MAX_DELAY_S, validate_with_watermark
from shoptrail.streaming.runner import FileStreamSource, start_idempotent_query
from shoptrail.workspace import materialize

SESSIONS_TABLE = "sessions"

_OPEN_SPANS_TABLE = "open_spans"
_COUNTERS = ("steps", *COUNT_COLUMNS)


def start_sessions(
    spark: SparkSession,
    inbox: FileStreamSource,
    output: str,
    gap_s: int = SESSION_GAP_S,
    max_delay_s: int = MAX_DELAY_S,
) -> list[StreamingQuery]:
    """Start a stream that appends completed sessions of positive duration to ``sessions``.

    Rejected lines go to ``quarantine``. Each batch is pre-aggregated into time cells before it is merged
    with the open sessions, so a bot's events are not all shuffled to one task.
    """
    process_batch = partial(_process_batch, gap_s=gap_s, max_delay_s=max_delay_s)
    return [
        start_idempotent_query(
            inbox.lines(spark),
            inbox,
            Store(spark, output),
            SESSIONS_TABLE,
            process_batch,
        )
    ]


def read_open_sessions(store: Store) -> DataFrame:
    """Return the sessions that are still open as of the stream's latest batch."""
    return _compute_session_features(store.read(_OPEN_SPANS_TABLE))


def read_all_sessions(store: Store) -> DataFrame:
    """Return both completed and open sessions. The stream must have caught up and stopped."""
    return store.read(SESSIONS_TABLE).unionByName(read_open_sessions(store))


def _process_batch(
    lines: DataFrame, commit: Commit, gap_s: int, max_delay_s: int
) -> None:
    events, watermark_s = validate_with_watermark(lines, commit, max_delay_s)
    spans = aggregate_time_cells(events, gap_s).drop("cell")
    if commit.store.has_table(_OPEN_SPANS_TABLE):
        spans = spans.unionByName(commit.store.read(_OPEN_SPANS_TABLE))
    sessions = materialize(
        merge_spans(sessionize_spans(spans, gap_s), _COUNTERS).drop("session_no")
    )
    is_complete = clock.add_seconds(F.col("end_s"), gap_s) < watermark_s
    commit.append(
        SESSIONS_TABLE, _compute_session_features(sessions.filter(is_complete))
    )
    commit.replace(_OPEN_SPANS_TABLE, sessions.filter(~is_complete))


def _compute_session_features(spans: DataFrame) -> DataFrame:
    duration = (F.col("end_s") - F.col("start_s")).alias("duration_s")
    features = spans.select("user_id", "start_s", "end_s", duration, *_COUNTERS)
    return features.filter(F.col("duration_s") > 0)
