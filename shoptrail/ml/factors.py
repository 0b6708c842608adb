"""Latent factors for users and items, and exact top-k recommendations by dot product."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.operators.ordering import scan_in_order, top_per_group
from shoptrail.operators.skew import each_below, join_skewed
from shoptrail.workspace import (
    materialize,
    shared_folder,
    ship_library,
    create_local_df,
)

DEFAULT_NUM_FACTORS = 16

_SCORE_SCHEMA = pa.schema(
    [("user_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64())]
)
_USERS_PER_TASK = 50_000
_MIN_USERS_PER_TASK = 15_000
_USERS_PER_BATCH = 512
_SHARDS_PER_GROUP = 32
_EDGES_PER_BLOCK = 2_000_000
_MAX_EDGES_PER_BLOCK = 10_000_000
_ROUNDING_TOLERANCE = 1e-9


def fit_factors(
    edges: DataFrame, n_factors: int = DEFAULT_NUM_FACTORS, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Fit implicit-feedback ALS and return the ``(user_id, vector)`` and ``(item_id, vector)`` factors.

    Confidence grows with the log of the interaction count, so repeated bot activity does not dominate the fit.
    """
    spark = edges.sparkSession
    edge_count = edges.count()
    if edge_count == 0:
        raise ValueError("there are no interactions to learn from")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    # ALS only supports 32-bit ids.
    user_index, item_index = (
        materialize(
            scan_in_order(
                edges.select(key).distinct(), [], [key], totals={index_column: F.lit(1)}
            )
        )
        for key, index_column in (("user_id", "user"), ("item_id", "item"))
    )
    indexed_edges = join_skewed(
        join_skewed(edges, user_index, ["user_id"]), item_index, ["item_id"]
    )
    ratings = materialize(
        indexed_edges.select(
            "user", "item", F.log1p("interaction_count").alias("rating")
        )
    )
    # Each iteration shuffles a vector to every block that needs it, so only exceed the core count to fit in memory.
    max_blocks = max(
        2,
        spark.sparkContext.defaultParallelism,
        math.ceil(edge_count / _MAX_EDGES_PER_BLOCK),
    )
    n_blocks = min(
        settings.shuffle_partitions(spark),
        max_blocks,
        1 + math.ceil(edge_count / _EDGES_PER_BLOCK),
    )
    als = ALS(rank=n_factors, implicitPrefs=True, alpha=10.0, regParam=0.1, seed=seed)
    model = als.setNumBlocks(n_blocks).fit(ratings)

    def restore_ids(
        vectors: DataFrame, id_mapping: DataFrame, index_column: str
    ) -> DataFrame:
        return id_mapping.join(vectors.toDF(index_column, "vector"), index_column).drop(
            index_column
        )

    return restore_ids(model.userFactors, user_index, "user"), restore_ids(
        model.itemFactors, item_index, "item"
    )


def recommend_top_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int = 10,
    shard_items: int = 4096,
) -> DataFrame:
    """Return each user's top ``k`` items by dot product as ``(user_id, rank, item_id, score)``.

    User-item pairs in ``seen`` are excluded. Items are sharded by descending vector norm, and all users are
    scored against the first shard. A later shard is scored for a user only if its largest norm could still
    beat their k-th score. This prunes the long tail of unpopular items without changing the result.

    Later shards are shuffled in groups, identified by the ``shelf`` column. A user is sent to each group at
    most once, and a group is replicated only as many times as its number of candidate users requires.
    """
    spark = users.sparkSession
    ship_library(spark)
    with_negated_norm = items.withColumn("shortness", -_vector_norm())
    ranked_by_norm = scan_in_order(
        with_negated_norm, [], ["shortness", "item_id"], totals={"nth": F.lit(1)}
    )
    shard = F.floor((F.col("nth") - 1) / shard_items).cast("int")
    shard_group = F.ceil(shard / _SHARDS_PER_GROUP).cast("int")
    items = materialize(
        ranked_by_norm.select(
            "item_id", "vector", shard.alias("shard"), shard_group.alias("shelf")
        )
    )
    max_norms = [
        norm
        for _, norm in sorted(
            items.groupBy("shelf").agg(F.max(_vector_norm())).collect()
        )
    ]
    seen_with_group = join_skewed(
        seen.select("user_id", "item_id"), items.select("item_id", "shelf"), ["item_id"]
    )
    seen_by_group = materialize(
        seen_with_group.groupBy("user_id", "shelf").agg(
            F.collect_list("item_id").alias("seen")
        )
    )

    def score_groups(probes: DataFrame) -> DataFrame:
        parallelism = spark.sparkContext.defaultParallelism
        block_counts = [
            (
                shard_group,
                max(
                    math.ceil(n_users / _USERS_PER_TASK),
                    min(parallelism, n_users // _MIN_USERS_PER_TASK),
                ),
            )
            for shard_group, n_users in probes.groupBy("shelf").count().collect()
        ]
        block_counts_df = F.broadcast(
            create_local_df(spark, block_counts, "shelf int, blocks int")
        )
        probe_blocks = probes.join(block_counts_df, "shelf").withColumn(
            "block", F.pmod(F.hash("user_id"), "blocks")
        )
        probes_with_seen = probe_blocks.join(
            seen_by_group, ["user_id", "shelf"], "left"
        )
        replicated_items = items.join(block_counts_df, "shelf").select(
            *items.columns, each_below(F.col("blocks")).alias("block")
        )
        cogrouped = probes_with_seen.groupBy("shelf", "block").cogroup(
            replicated_items.groupBy("shelf", "block")
        )
        return cogrouped.applyInArrow(
            partial(_score_shard_group, k=k), "user_id long, item_id long, score double"
        )

    def select_top_k(scores: DataFrame) -> DataFrame:
        return top_per_group(scores, ["user_id"], [F.desc("score"), "item_id"], k)

    initial_scores = materialize(
        select_top_k(
            score_groups(
                users.withColumns({"shelf": F.lit(0), "floor": F.lit(-math.inf)})
            )
        )
    )
    lower_bounds = initial_scores.filter(F.col("rank") == k).select(
        "user_id", F.col("score").alias("floor")
    )
    users_with_bounds = users.join(lower_bounds, "user_id", "left").withColumns(
        {
            "floor": F.coalesce("floor", F.lit(-math.inf)),
            "reach": _vector_norm() * (1 + _ROUNDING_TOLERANCE),
        }
    )
    is_candidate_group = (F.col("shelf") > 0) & (
        F.col("longest") * F.col("reach") > F.col("floor")
    )
    probes = users_with_bounds.select(
        "*",
        F.posexplode(F.lit(max_norms).cast("array<double>")).alias("shelf", "longest"),
    )
    remaining_scores = score_groups(
        materialize(
            probes.filter(is_candidate_group).select(
                "user_id", "vector", "shelf", "floor"
            )
        )
    )
    return select_top_k(
        remaining_scores.unionByName(initial_scores.drop("rank"))
    ).select("user_id", "rank", "item_id", "score")


def _vector_norm() -> Column:
    return F.sqrt(
        F.aggregate(
            F.col("vector").cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
    )


def _score_shard_group(users: pa.Table, items: pa.Table, *, k: int) -> pa.Table:
    """Return each shard's top items that meet the user's lower bound.

    The bound starts at ``floor`` and tightens as each shard is scored.
    """
    score_tables = [_SCORE_SCHEMA.empty_table()]
    if not items.num_rows:
        return score_tables[0]
    items = items.sort_by([("shard", "ascending"), ("item_id", "ascending")])
    item_ids = items["item_id"].to_numpy()
    item_vectors = _to_matrix(items["vector"])
    shard_starts = np.unique(items["shard"].to_numpy(), return_index=True)[1]
    max_norms = np.maximum.reduceat(np.linalg.norm(item_vectors, axis=1), shard_starts)
    id_order = np.argsort(item_ids)
    for batch in filter(len, users.to_batches(_USERS_PER_BATCH)):
        user_ids = batch["user_id"].to_numpy()
        user_vectors = _to_matrix(batch["vector"])
        user_norms = np.linalg.norm(user_vectors, axis=1) * (1 + _ROUNDING_TOLERANCE)
        seen_item_idx = id_order[
            np.searchsorted(
                item_ids, batch["seen"].flatten().to_numpy(), sorter=id_order
            )
        ]
        seen_user_idx = pc.list_parent_indices(batch["seen"]).to_numpy()
        top_scores = np.repeat(batch["floor"].to_numpy()[:, None], k, axis=1)
        for start, end, max_norm in zip(
            shard_starts, [*shard_starts[1:], len(item_ids)], max_norms
        ):
            is_active = user_norms * max_norm > top_scores[:, 0]
            active_idx = np.flatnonzero(is_active)
            if not len(active_idx):
                break
            scores = user_vectors[active_idx] @ item_vectors[start:end].T
            is_excluded = (
                is_active[seen_user_idx]
                & (start <= seen_item_idx)
                & (seen_item_idx < end)
            )
            scores[
                np.searchsorted(active_idx, seen_user_idx[is_excluded]),
                seen_item_idx[is_excluded] - start,
            ] = -np.inf
            meets_bound = scores.max(axis=1) >= top_scores[active_idx, 0]
            active_idx = active_idx[meets_bound]
            scores = scores[meets_bound]
            shard_k = min(k, end - start)
            top_idx = np.argpartition(scores, -shard_k, axis=1)[:, -shard_k:]
            scores = np.take_along_axis(scores, top_idx, axis=1)
            top_scores[active_idx] = np.sort(
                np.hstack([top_scores[active_idx], scores]), axis=1
            )[:, -k:]
            hit_idx = np.nonzero(scores >= top_scores[active_idx, :1])
            columns = [
                user_ids[active_idx[hit_idx[0]]],
                item_ids[start + top_idx[hit_idx]],
                scores[hit_idx],
            ]
            score_tables.append(pa.table(columns, schema=_SCORE_SCHEMA))
    return (
        pa.concat_tables(score_tables)
        .filter(pc.field("score") > -np.inf)
        .combine_chunks()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
