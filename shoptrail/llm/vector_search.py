"""Exact top-k search by inner product, with one KD-tree per shard of the vectors."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.llm import kd_tree
from shoptrail.operators.ordering import top_per_group
from shoptrail.operators.skew import each_below
from shoptrail.workspace import materialize, ship_library

_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_MIN_SHARD_SIZE = 512
_QUERIES_PER_TRAVERSAL = 2048


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, returning null if any component is null or non-finite."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    leaf_size: int = 128,
    task_components: int = 4_000_000,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``(vec_id, vector)`` and ``queries`` has ``(query_id, vector)``, with integer
    components. Each query first searches one shard. Its k-th result there becomes the lower bound for
    all other shards, which prunes KD-tree nodes early and keeps lower-ranked results out of the
    shuffle. Nothing is broadcast: each task cogroups one shard with one block of queries, each holding
    up to roughly ``task_components`` vector components.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores
    that overflow 64 bits are clamped. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored. Ties go to the smaller ``vec_id``. A query returns fewer than
    ``k`` rows only if there are fewer than ``k`` candidates.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    vectors, queries = _clean_vectors(vectors, "vec_id"), _clean_vectors(
        queries, "query_id"
    )
    (n_vectors, vector_width), (n_queries, query_width) = _get_shape(
        vectors
    ), _get_shape(queries)
    rows_per_task = max(1, task_components // max(vector_width, query_width))
    target_parallelism = min(
        settings.shuffle_partitions(spark), n_vectors // _MIN_SHARD_SIZE
    )
    n_shards = max(1, target_parallelism, math.ceil(n_vectors / rows_per_task))
    search = _ShardSearch(k, exclude_own_id, leaf_size)

    def assign_shard(id_column: str) -> Column:
        return F.pmod(F.hash(id_column), n_shards)

    def search_shards(probes: DataFrame, probes_per_shard: float) -> DataFrame:
        n_blocks = max(1, math.ceil(probes_per_shard / rows_per_task))
        points = vectors.select(
            "*",
            assign_shard("vec_id").alias("shard"),
            each_below(F.lit(n_blocks)).alias("block"),
        )
        probe_blocks = probes.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), n_blocks).cast("int")
        )
        cogrouped = points.groupBy("shard", "block").cogroup(
            probe_blocks.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, block: search(shard, block),
            "query_id long, vec_id long, score long",
        )

    def select_top_k(hits: DataFrame) -> DataFrame:
        return top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)

    null_bounds = {
        name: F.lit(None).cast("long") for name in ("floor_score", "floor_id")
    }
    initial_hits = materialize(
        select_top_k(
            search_shards(
                queries.withColumns({**null_bounds, "shard": assign_shard("query_id")}),
                n_queries / n_shards,
            )
        )
    )
    lower_bounds = (
        initial_hits.filter(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("query_id", *null_bounds)
    )
    replicated_queries = queries.join(lower_bounds, "query_id", "left").withColumn(
        "shard", each_below(F.lit(n_shards))
    )
    remaining_hits = search_shards(
        replicated_queries.filter(F.col("shard") != assign_shard("query_id")), n_queries
    )
    return select_top_k(remaining_hits.unionByName(initial_hits.drop("rank"))).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _ShardSearch:
    """Per-task top-k search of one shard for one block of queries."""

    k: int
    exclude_own_id: bool
    leaf_size: int

    def __call__(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _HIT_SCHEMA.empty_table()
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (shard, block)
            ),
        )
        points = _to_matrix(shard["vector"], width)
        queries = _to_matrix(block["vector"], width)
        dtype = kd_tree.select_exact_dtype(points, queries)
        tree = kd_tree.build_tree(
            shard["vec_id"].to_numpy(), points.astype(dtype), self.leaf_size
        )
        query_ids = block["query_id"].to_numpy()
        bound_scores = block["floor_score"].fill_null(kd_tree.LOWEST).to_numpy()
        bound_ids = block["floor_id"].fill_null(kd_tree.HIGHEST).to_numpy()
        hit_tables = []
        for start in range(0, len(queries), _QUERIES_PER_TRAVERSAL):
            batch = slice(start, start + _QUERIES_PER_TRAVERSAL)
            top_k = kd_tree.TopKAccumulator(
                self.k, bound_scores[batch], bound_ids[batch]
            )
            excluded_ids = query_ids[batch] if self.exclude_own_id else None
            kd_tree.search(tree, queries[batch].astype(dtype), top_k, excluded_ids)
            query_idx, vec_ids, scores = top_k.results()
            hit_tables.append(
                pa.table(
                    [query_ids[batch][query_idx], vec_ids, scores], schema=_HIT_SCHEMA
                )
            )
        return pa.concat_tables(hit_tables)


def _clean_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        F.col(id_column).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_df.groupBy(id_column).agg(F.min("vector").alias("vector")))


def _get_shape(df: DataFrame) -> tuple[int, int]:
    return tuple(
        df.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
