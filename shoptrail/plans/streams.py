"""Queries that backfill the streaming jobs by replaying stored tables to completion."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.jobs.page_prediction import PREDICTIONS, train_on_files
from shoptrail.plans.shared_sql import (
    BEHAVIOR_COUNT_EXPRS,
    COSINES_CTE,
    DAY_NO_EXPR,
    DELIVERED_CTE,
    ON_TIME_CTE,
    revisits_cte,
    sessions_cte,
)
from shoptrail.sources.store import Store
from shoptrail.sources.tables import behavior_log, read_line_archive, table_path
from shoptrail.streaming import (
    baskets,
    cooccurrence,
    ingest,
    page_scoring,
    revisits,
    sessions,
    user_counts,
)
from shoptrail.streaming.replay import replay
from shoptrail.streaming.runner import FileStreamSource
from shoptrail.workspace import scratch_path

StreamStarter = Callable[
    [SparkSession, FileStreamSource, str], Sequence[StreamingQuery]
]


def _replay_behavior_files(
    spark: SparkSession, data_dir: str, start_stream: StreamStarter
) -> Store:
    output_path = scratch_path(spark, "stream")
    lines = read_line_archive(spark, data_dir, "behavior_lines")
    replay(
        lines,
        F.unix_seconds("delivered_at"),
        lambda source: start_stream(spark, source, output_path),
    )
    return Store(spark, output_path)


def _replay_behavior_log(
    spark: SparkSession, data_dir: str, start_stream: StreamStarter
) -> Store:
    output_path = scratch_path(spark, "stream")
    replay(
        behavior_log(spark, data_dir),
        F.col("epoch_s"),
        lambda source: start_stream(spark, source, output_path),
    )
    return Store(spark, output_path)


def stream_behavior_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, rejected, late and future-dated lines per streamed behavior file."""
    return ingest.delivery_report(
        _replay_behavior_files(spark, data_dir, ingest.start_ingest)
    )


STREAM_BEHAVIOR_INGEST_SQL = f"""
    WITH {DELIVERED_CTE}
    SELECT file_name, count(loaded_s) AS loaded_rows, count(reason) AS rejected_lines,
        count(*) FILTER (epoch(delivered_at) - loaded_s > 259200) AS late_rows,
        count(*) FILTER (loaded_s > epoch(delivered_at)) AS future_rows,
        min(loaded_s) AS first_s, max(loaded_s) AS last_s
    FROM (SELECT *, if(reason IS NULL, epoch_s, NULL) AS loaded_s FROM parsed)
    GROUP BY file_name"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the streamed behavior files and return both closed and open sessions."""
    return sessions.read_all_sessions(
        _replay_behavior_files(spark, data_dir, sessions.start_sessions)
    )


STREAM_SESSIONS_SQL = f"""
    WITH {ON_TIME_CTE}, {sessions_cte("timely")}
    SELECT user_id, start_s, end_s, duration_s, steps, pv_count, buy_count, cart_count, fav_count
    FROM sessions
    WHERE duration_s > 0"""


def stream_daily_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket per user and UTC day from the streamed behavior files."""
    return _replay_behavior_files(spark, data_dir, baskets.start_baskets).read(
        baskets.BASKETS_TABLE
    )


STREAM_DAILY_BASKETS_SQL = f"""
    WITH {ON_TIME_CTE}
    SELECT user_id, {DAY_NO_EXPR} AS day_no, array_to_string(list_sort(list(DISTINCT item_id)), ' ') AS basket,
        count(DISTINCT item_id)::INT AS basket_size, count(*) AS event_count
    FROM timely
    WHERE behavior <> 'pv'
    GROUP BY user_id, day_no"""


def stream_purchase_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and revisits per purchased item in the streamed behavior files."""
    return _replay_behavior_files(spark, data_dir, revisits.start_revisits).read(
        revisits.TOTALS_TABLE
    )


STREAM_PURCHASE_REVISITS_SQL = f"""
    WITH {ON_TIME_CTE}, {revisits_cte("timely")}
    SELECT * FROM revisits WHERE buy_count > 0"""


def stream_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's behavior counts and latest event time from the streamed log."""
    return _replay_behavior_log(spark, data_dir, user_counts.start_user_counts).read(
        user_counts.USER_COUNTS_TABLE
    )


STREAM_USER_COUNTS_SQL = f"""
    SELECT user_id, {BEHAVIOR_COUNT_EXPRS}, max(epoch_s) AS last_s FROM behavior_log GROUP BY user_id"""


def stream_item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count common users per item pair in the streamed log."""
    return _replay_behavior_log(spark, data_dir, cooccurrence.start_cooccurrence).read(
        cooccurrence.PAIRS_TABLE
    )


STREAM_ITEM_COOCCURRENCE_SQL = (
    f"WITH {COSINES_CTE} SELECT item_id, other_item_id, common_users FROM cosines"
)


def stream_page_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model on the labeled files and classify the streamed new pages."""
    model_path = scratch_path(spark, "model")
    output_path = scratch_path(spark, "stream")
    train_on_files(
        spark, table_path(data_dir, "page_lines"), model_path, family="logistic"
    )
    replay(
        read_line_archive(spark, data_dir, "new_page_lines"),
        F.hash("file_name"),
        lambda source: page_scoring.start_page_scoring(
            spark, source, model_path, output_path
        ),
    )
    return Store(spark, output_path).read(PREDICTIONS).drop("prediction")
