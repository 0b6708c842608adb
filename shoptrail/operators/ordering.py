"""Running totals, previous values and top-k for groups of any size.

A standard window sorts each group in a single task. Here, large groups are range-partitioned by sort
key into *shards*. The window runs per shard, and its results are then combined with the totals and
last non-null values of the preceding shards in the same group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.skew import HotKeys
from shoptrail.workspace import materialize


def scan_in_order(
    df: DataFrame,
    groups: HotKeys | Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and previous non-null values within each group, ordered ascending with nulls first.

    Args:
        groups: For high-cardinality keys, a ``HotKeys``; only hot groups are sharded. For low-cardinality
            keys, the grouping columns (empty for a global ordering); all groups are sharded.
        totals: Maps each output column to a non-null expression to sum up to and including the current row.
        previous: Maps each output column to an expression whose last preceding non-null value it takes.
    """
    totals, previous = totals or {}, previous or {}
    num_partitions = settings.shuffle_partitions(df.sparkSession)
    if not isinstance(groups, HotKeys):
        group_by = list(groups)
        sharded = all_rows = _range_partition(df, [*group_by, *order_by])
    elif groups:
        group_by = groups.keys
        hot_rows, regular_rows = groups.separate(df)
        # Use a fixed shard count, since AQE underestimates the size of highly compressible data.
        sharded = _range_partition(hot_rows, [*group_by, *order_by], num_partitions)
        all_rows = sharded.unionByName(
            regular_rows.withColumn("_shard", F.pmod(F.hash(*group_by), num_partitions))
        )
    else:
        return _add_window_columns(df, groups.keys, order_by, totals, previous)

    shard_key = [*group_by, "_shard"]
    # Small enough to broadcast: at most one row per sharded group plus one per partition.
    shard_offsets = _compute_shard_offsets(
        sharded, group_by, order_by, totals, previous
    )
    # Partition by shard id, since hash partitioning could put several shards of a hot group in one task.
    partitioned = all_rows.repartitionById(num_partitions, "_shard")
    return (
        _add_window_columns(partitioned, shard_key, order_by, totals, previous)
        .join(F.broadcast(shard_offsets), shard_key, "left")
        .select(
            *df.columns,
            *(
                (F.col(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
                for name in totals
            ),
            *(F.coalesce(name, f"_carried_{name}").alias(name) for name in previous),
        )
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a one-based ``rank``.

    Spark applies the limit in every task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no single task receives an entire hot group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the global top ``k`` rows with a one-based ``rank``, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def _range_partition(
    df: DataFrame, sort_key: Sequence[str], num_shards: int | None = None
) -> DataFrame:
    """Range-partition ``df`` and materialize it, since Spark resamples the boundaries on every evaluation."""
    # Include the source partition id so that rows with equal sort keys can be split across shards.
    tagged = df.withColumn("_source", F.spark_partition_id())
    range_cols = [*sort_key, "_source"]
    partitioned = (
        tagged.repartitionByRange(num_shards, *range_cols)
        if num_shards
        else tagged.repartitionByRange(*range_cols)
    )
    return materialize(
        partitioned.select(*df.columns, F.spark_partition_id().alias("_shard"))
    )


def _add_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        *(
            F.sum(amount).over(cumulative_window).alias(name)
            for name, amount in totals.items()
        ),
        *(
            F.last(value, ignorenulls=True).over(preceding_window).alias(name)
            for name, value in previous.items()
        ),
    )


def _compute_shard_offsets(
    sharded: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    sort_key = F.struct(*order_by)
    shard_summaries = sharded.groupBy(*group_by, "_shard").agg(
        *(F.sum(amount).alias(name) for name, amount in totals.items()),
        *(
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in previous.items()
        ),
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return shard_summaries.select(
        *group_by,
        "_shard",
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in totals
        ),
        *(
            F.last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(f"_carried_{name}")
            for name in previous
        ),
    )
