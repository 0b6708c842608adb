"""Build a report on events, users and items from raw behavior files."""

from pyspark.sql import SparkSession

from shoptrail.jobs.intake import ingest_events
from shoptrail.operators.activity import (
    LOG_VIEW,
    describe_columns,
    table_counts,
    user_behavior_counts,
)
from shoptrail.operators.revisits import HORIZON_S, item_revisits, revisit_scores
from shoptrail.sources.store import Store


def write_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    horizon_s: int = HORIZON_S,
    view: str = LOG_VIEW,
) -> Store:
    """Compute totals, per-user behavior counts and item revisit scores from behavior files.

    Writes ``schema``, ``counts``, ``user_counts``, ``item_scores`` and ``quarantine``. The parsed events
    are registered as the temporary view ``view`` for the rest of the Spark session.
    """
    store = Store(spark, output)
    with store.commit() as commit:
        events = ingest_events(commit, input_path)
        events.createOrReplaceTempView(view)
        commit.replace("schema", describe_columns(events))
        commit.replace("counts", table_counts(events))
        commit.replace("user_counts", user_behavior_counts(events))
        commit.replace("item_scores", revisit_scores(item_revisits(events, horizon_s)))
    return store
