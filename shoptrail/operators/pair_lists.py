"""Item co-occurrence counts packed into arrays to reduce shuffle size.

Shuffling a pair as its own row costs several times as much as shuffling it in an array, so pairs are shuffled by
``item_id`` as *pair lists*: rows whose ``other_item_id`` and ``co_count`` are arrays. They are exploded only in
the task that aggregates them. The output is clustered by item, which also reduces file size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.pairs import join_lists_by_user
from shoptrail.operators.skew import HotKeys, each_below, find_hot_keys

_LIST_COLUMNS = ("other_item_id", "co_count")
_EDGES_PER_TASK = 100_000


def co_count_lists(
    sources: DataFrame, edges: DataFrame, user_sizes: DataFrame | None = None
) -> DataFrame:
    """Return pair lists of the user's co-occurrence contributions for each ``(user_id, item_id)`` in ``sources``.

    ``user_sizes`` is passed through to ``join_lists_by_user``.
    """
    other_items = edges.select("user_id", "item_id", "interaction_count").toDF(
        "user_id", *_LIST_COLUMNS
    )
    return join_lists_by_user(
        sources.select("user_id", "item_id"), other_items, user_sizes
    ).drop("user_id")


def pack_pair_lists(pairs: DataFrame) -> DataFrame:
    """Pack consecutive pairs with the same ``item_id`` into a pair list. Extra columns must be constant per item."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            item_ids = batch["item_id"].to_numpy()
            run_starts = np.flatnonzero(np.append(True, item_ids[1:] != item_ids[:-1]))
            offsets = pa.array(np.append(run_starts, len(item_ids)), pa.int32())
            yield pa.record_batch(
                {
                    name: (
                        pa.ListArray.from_arrays(offsets, batch[name])
                        if name in _LIST_COLUMNS
                        else batch[name].take(run_starts)
                    )
                    for name in batch.schema.names
                }
            )

    ddl_fields = (
        f"{name} array<{dtype}>" if name in _LIST_COLUMNS else f"{name} {dtype}"
        for name, dtype in pairs.dtypes
    )
    return pairs.mapInArrow(pack_batches, ", ".join(ddl_fields))


def group_by_pair(
    pair_lists: DataFrame, items: DataFrame, edges: DataFrame
) -> GroupedData:
    """Join pair lists to ``items``, explode them, and group by pair and item columns in a single shuffle.

    ``items`` must have one row per item. ``edges``, the source of the pair lists, only affects partitioning.
    """
    hot_keys = find_hot_keys(edges, ["item_id"])
    num_partitions = max(
        settings.shuffle_partitions(pair_lists.sparkSession),
        edges.count() // _EDGES_PER_TASK,
    )
    join_keys = hot_keys.dealt_keys
    partitioned = (
        _salt_hot_items(pair_lists, hot_keys) if hot_keys else pair_lists
    ).repartition(num_partitions, *join_keys)
    enriched = partitioned.join(hot_keys.copy(items).hint("merge"), join_keys)
    pairs = enriched.select(
        *enriched.drop(*_LIST_COLUMNS).columns, F.inline(F.arrays_zip(*_LIST_COLUMNS))
    )
    return pairs.groupBy(*join_keys, "other_item_id", *items.drop("item_id").columns)


def _salt_hot_items(pair_lists: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Split hot items' pair lists into single-pair rows and salt them by the hash of ``other_item_id``."""
    is_hot = F.isnotnull("_parts")
    list_size = F.size("other_item_id")
    exploded = pair_lists.join(
        F.broadcast(hot_keys.table), "item_id", "left"
    ).withColumn("_piece", each_below(F.when(is_hot, list_size).otherwise(1)))
    sliced_cols = {
        name: F.when(is_hot, F.array(F.get(name, "_piece"))).otherwise(F.col(name))
        for name in _LIST_COLUMNS
    }
    salt = F.pmod(F.hash(F.get("other_item_id", 0)), F.coalesce("_parts", F.lit(1)))
    return exploded.withColumns(sliced_cols).select(
        *pair_lists.columns, salt.alias("_part")
    )
