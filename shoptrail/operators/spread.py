"""Partition planning for aggregating the output of a high fan-out join in tasks of bounded size.

The session's shuffle partition count suits the input, not the much larger join output, so the output rows are
counted up front and the partition counts are scaled to match. Aggregation happens only after the shuffle: few rows
share a group within the task that produces them, so map-side aggregation would hold nearly all of them in memory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.skew import MAX_HOT_KEYS, HotKeys, largest

# Aggregation holds a row in two hash tables and a sort, whereas the join only holds it in the shuffle buffer.
_GROUPED_ROWS_PER_TASK = 500_000
_JOINED_ROWS_PER_TASK = 4 * _GROUPED_ROWS_PER_TASK


@dataclass(frozen=True)
class PartitionPlan:
    """Partition counts for a join and its downstream aggregation, plus the keys with too many rows for one task."""

    join_tasks: int
    group_tasks: int
    hot: HotKeys

    def aggregate(
        self, rows: DataFrame, group_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by key and ``group_cols``. A non-hot key stays in one partition, allowing a local top-k."""
        salted_keys = self.hot.dealt_keys
        partitioned = self.hot.deal_by(rows, group_cols).repartition(
            self.group_tasks, *salted_keys
        )
        return (
            partitioned.groupBy(*salted_keys, *group_cols)
            .agg(*aggregates)
            .drop("_part")
        )


def plan_partitions(rows: DataFrame, key: str, fan_out: Column) -> PartitionPlan:
    """Plan the partitioning by ``key`` for a join that produces at most ``fan_out`` rows per input row."""
    min_partitions = settings.shuffle_partitions(rows.sparkSession)
    num_buckets = F.ceil(F.col("load") / settings.hot_key_rows(rows.sparkSession))
    # The rollup adds a grand total row. It has a null key and the largest load, so it sorts first.
    loads = rows.rollup(key).agg(F.sum(fan_out).alias("load"))
    top_loads = largest(
        loads.filter(F.isnull(key) | (num_buckets > 1)), "load", MAX_HOT_KEYS
    )
    if top_loads is None:
        return PartitionPlan(min_partitions, min_partitions, HotKeys([key], None))
    total_rows = top_loads.first().load
    hot_key_table = top_loads.dropna().select(key, num_buckets.alias("_parts"))
    return PartitionPlan(
        join_tasks=max(min_partitions, math.ceil(total_rows / _JOINED_ROWS_PER_TASK)),
        group_tasks=max(min_partitions, math.ceil(total_rows / _GROUPED_ROWS_PER_TASK)),
        hot=HotKeys([key], None if hot_key_table.isEmpty() else hot_key_table),
    )
