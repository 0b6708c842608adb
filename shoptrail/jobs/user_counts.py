"""Maintain a table of per-user behavior counts, updated incrementally from new files.

``change`` is a row's status relative to the initial load: ``inserted``, ``updated`` or
``unchanged``. It does not depend on how the files were batched into merges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.behavior import COUNT_COLUMNS
from shoptrail.jobs.intake import merge_new_files
from shoptrail.operators.activity import user_behavior_counts
from shoptrail.operators.skew import semi_join_skewed
from shoptrail.sources.store import Commit, Store

USER_COUNTS = "user_counts"


def create_user_counts(events: DataFrame, output: str) -> Store:
    """Create the ``user_counts`` table from an event log if it does not exist."""
    store = Store(events.sparkSession, output)
    if not store.has_table(USER_COUNTS):
        with store.commit("create") as commit:
            commit.replace(
                USER_COUNTS,
                user_behavior_counts(events).withColumn("change", F.lit("unchanged")),
            )
    return store


def merge_user_counts(spark: SparkSession, input_path: str, output: str) -> Store:
    """Merge new behavior files into the ``user_counts`` table, upserting only the rows that change."""
    store = Store(spark, output)
    merge_new_files(store, input_path, USER_COUNTS, _merge_user_counts)
    return store


def _merge_user_counts(events: DataFrame, commit: Commit) -> None:
    deltas = user_behavior_counts(events).alias("gains")
    existing = semi_join_skewed(
        commit.store.read(USER_COUNTS), events, ["user_id"]
    ).alias("stored")
    is_new = F.isnull("change")
    has_increase = F.greatest(*(f"gains.{name}" for name in COUNT_COLUMNS)) > 0
    changed = deltas.join(existing, "user_id", "left").filter(is_new | has_increase)
    upserts = changed.select(
        "user_id",
        *(
            (F.col(f"gains.{name}") + F.zeroifnull(f"stored.{name}")).alias(name)
            for name in COUNT_COLUMNS
        ),
        F.when(is_new | (F.col("change") == "inserted"), "inserted")
        .otherwise("updated")
        .alias("change"),
    )
    commit.upsert(USER_COUNTS, upserts, ["user_id"])
