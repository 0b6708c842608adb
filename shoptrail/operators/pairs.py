"""The sparse matrix product behind item co-occurrence.

Two items co-occur if the same user interacted with both, so counting co-occurrences is a join on the
user. The work per user is quadratic in their item count, so for heavy users the join is split into
*tiles* of bounded size that are distributed across all tasks. No user or item is dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.skew import MAX_HOT_KEYS, each_below, largest

PAIR_KEYS = ["item_id", "other_item_id"]


def join_by_user(
    left: DataFrame,
    right: DataFrame,
    sizes: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``(user_id, item_id, ...)`` rows to ``(user_id, other_item_id, ...)`` rows of the same user.

    Both sides must have one row per user and item. They are read twice unless the result of ``count_rows_per_side``
    is passed as ``sizes``. ``num_partitions`` defaults to the session's shuffle partition count.
    """
    left, right, join_keys = _prepare_tiled_join(left, right, sizes, num_partitions)
    return left.join(right, join_keys).drop("_row", "_column")


def join_lists_by_user(
    left: DataFrame, right: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Join like ``join_by_user``, but collect each tile's right-side rows into one array per column.

    Pass the result of ``count_rows_per_side`` as ``sizes`` to save a scan. It only needs to cover the heavy users.
    """
    value_cols = [name for name in right.columns if name != "user_id"]
    tiled_left, right, join_keys = _prepare_tiled_join(left, right, sizes)
    lists = right.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct(*value_cols))).alias("_list")
    )
    return tiled_left.join(lists, join_keys).select(
        *left.columns, *(F.col("_list")[name].alias(name) for name in value_cols)
    )


def count_rows_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``user_id`` with its left and right row counts, in that order."""
    sides = left.select("user_id", F.lit(True).alias("is_left")).union(
        right.select("user_id", F.lit(False))
    )
    is_left = F.col("is_left")
    return sides.groupBy("user_id").agg(
        F.count_if(is_left).alias("lefts"), F.count_if(~is_left).alias("rights")
    )


def heavy_user_sizes(edges: DataFrame, **subsets: Column) -> DataFrame:
    """Collect a small table of the users who need tiling, with their total ``items`` and a count per subset."""
    subset_counts = (
        F.count_if(condition).alias(name) for name, condition in subsets.items()
    )
    sizes = edges.groupBy("user_id").agg(F.count("*").alias("items"), *subset_counts)
    heavy_users = largest(
        sizes.filter(F.col("items") > settings.tile_items(edges.sparkSession)),
        "items",
        MAX_HOT_KEYS,
    )
    return sizes.limit(0) if heavy_users is None else heavy_users


def _prepare_tiled_join(
    left: DataFrame,
    right: DataFrame,
    sizes: DataFrame | None,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Tile both sides if needed, repartition the left side, and return both with the join keys."""
    spark = left.sparkSession
    join_keys = ["user_id"]
    grids = _compute_tile_grids(
        count_rows_per_side(left, right) if sizes is None else sizes,
        settings.tile_items(spark),
    )
    if grids is not None:
        left = _replicate_to_tiles(left, grids, "item_id", own="_row", across="_column")
        right = _replicate_to_tiles(
            right, grids, "other_item_id", own="_column", across="_row"
        )
        join_keys += ["_row", "_column"]
    # An explicit partition count stops AQE from coalescing partitions that are only small before the join.
    return (
        left.repartition(
            num_partitions or settings.shuffle_partitions(spark), *join_keys
        ),
        right,
        join_keys,
    )


def _compute_tile_grids(sizes: DataFrame, tile_items: int) -> DataFrame | None:
    """Return the tile grid dimensions for the users with the largest join output, or None if none need tiling."""
    sizes = sizes.toDF("user_id", "lefts", "rights")

    def count_axis_tiles(size_col: str) -> Column:
        return F.ceil(F.greatest(size_col, F.lit(1)) / tile_items).cast("int")

    grids = sizes.select(
        "user_id",
        count_axis_tiles("lefts").alias("_rows"),
        count_axis_tiles("rights").alias("_columns"),
    )
    num_tiles = F.col("_rows").cast("long") * F.col("_columns")
    return largest(grids.filter(num_tiles > 1), num_tiles, MAX_HOT_KEYS)


def _replicate_to_tiles(
    df: DataFrame, grids: DataFrame, item_col: str, own: str, across: str
) -> DataFrame:
    """Hash each row to an index on the ``own`` axis of its user's grid and replicate it along the ``across`` axis."""
    num_buckets, num_replicas = (
        F.coalesce(f"{axis}s", F.lit(1)) for axis in (own, across)
    )
    return df.join(F.broadcast(grids), "user_id", "left").select(
        *df.columns,
        F.pmod(F.hash(item_col), num_buckets).alias(own),
        each_below(num_replicas).alias(across),
    )
