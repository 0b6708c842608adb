"""Streaming item co-occurrence counts over an append-only event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.behavior import is_interaction
from shoptrail.operators.pairs import PAIR_KEYS, join_by_user
from shoptrail.operators.similarity import EDGE_KEYS
from shoptrail.operators.skew import semi_join_skewed
from shoptrail.sources.store import Commit, Store
from shoptrail.streaming.runner import FileStreamSource, start_idempotent_query
from shoptrail.workspace import materialize

PAIRS_TABLE = "pairs"

_EDGES_TABLE = "edges"
_USER_BUCKETS = 32


def start_cooccurrence(
    spark: SparkSession, inbox: FileStreamSource, output: str
) -> list[StreamingQuery]:
    """Start a stream that maintains the ``common_users`` count of each item pair in ``pairs``.

    Only a user's first interaction with an item affects the counts. User-item ``edges`` are stored in a
    table rather than in streaming state, so one user's edges are not confined to a single task. Each batch
    reads only the buckets containing its users, and increments ``pairs`` without reading that table.
    """
    interactions = inbox.events(spark).filter(is_interaction()).select(*EDGE_KEYS)
    return [
        start_idempotent_query(
            interactions, inbox, Store(spark, output), "cooccurrence", _process_batch
        )
    ]


def _process_batch(interactions: DataFrame, commit: Commit) -> None:
    bucket = F.pmod(F.xxhash64("user_id"), _USER_BUCKETS)
    batch_edges = materialize(interactions.distinct())
    known_edges = batch_edges.filter(F.lit(False))
    if commit.store.has_table(_EDGES_TABLE):
        batch_buckets = [
            row[0] for row in batch_edges.select(bucket).distinct().collect()
        ]
        bucket_edges = (
            commit.store.read(_EDGES_TABLE)
            .filter(F.col("user_bucket").isin(batch_buckets))
            .select(*EDGE_KEYS)
        )
        known_edges = materialize(
            semi_join_skewed(bucket_edges, batch_edges, ["user_id"])
        )
    edges_to_append = batch_edges.join(known_edges, EDGE_KEYS, "left_anti").withColumn(
        "user_bucket", bucket
    )
    commit.append(
        _EDGES_TABLE,
        edges_to_append.hint("rebalance", "user_bucket"),
        partition_by=["user_bucket"],
    )
    new_edges = commit.read_back(_EDGES_TABLE).select(*EDGE_KEYS)
    user_edges = new_edges.withColumn("is_known", F.lit(False)).unionByName(
        known_edges.withColumn("is_known", F.lit(True))
    )
    pair_deltas = (
        join_by_user(
            new_edges, user_edges.withColumnRenamed("item_id", "other_item_id")
        )
        # Avoid double counting: the join emits new-new pairs twice, but new-known pairs only once.
        .filter(F.col("is_known") | (F.col("item_id") < F.col("other_item_id")))
        .select(
            F.least(*PAIR_KEYS).alias("item_id"),
            F.greatest(*PAIR_KEYS).alias("other_item_id"),
        )
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("common_users"))
    )
    commit.increment(PAIRS_TABLE, pair_deltas, PAIR_KEYS)
