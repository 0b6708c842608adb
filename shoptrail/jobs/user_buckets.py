"""Tables hash-bucketed by user, so a user lookup reads one bucket without needing a file per user."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.activity import table_counts
from shoptrail.sources.store import Commit, Store

COUNTS = "counts"

_EVENTS_PER_BUCKET = 5_000_000
_MIN_BUCKETS = 4
_MAX_BUCKETS = 16_384


def write_bucketed_by_user(
    commit: Commit,
    table: str,
    df: DataFrame,
    events: DataFrame,
    file_format: str = "parquet",
) -> None:
    """Write the event ``counts`` and ``df`` partitioned by user bucket, scaling the bucket count to ``events``."""
    commit.replace(COUNTS, table_counts(events))
    num_buckets = _bucket_count(commit.read_back(COUNTS))
    df = df.withColumn("user_bucket", _bucket_id(F.col("user_id"), num_buckets))
    if num_buckets > _MIN_BUCKETS:
        # Rebalance so that each task does not write a small file to every bucket.
        df = df.hint("rebalance", "user_bucket")
    commit.replace(table, df, ["user_bucket"], file_format)


def read_user_rows(store: Store, table: str, user_id: int) -> DataFrame:
    """Read one user's rows from a table written by ``write_bucketed_by_user``."""
    user_id_lit = F.lit(user_id).cast("long")
    in_bucket = F.col("user_bucket") == _bucket_id(
        user_id_lit, _bucket_count(store.read(COUNTS))
    )
    return (
        store.read(table)
        .filter(in_bucket & (F.col("user_id") == user_id_lit))
        .drop("user_bucket")
    )


def _bucket_count(counts: DataFrame) -> int:
    return min(
        max(math.ceil(counts.first().row_count / _EVENTS_PER_BUCKET), _MIN_BUCKETS),
        _MAX_BUCKETS,
    )


def _bucket_id(user_id: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(user_id), num_buckets)
