"""Build and incrementally refresh the item similarity table, and write top neighbors for serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.numbers import sum_columns
from shoptrail.jobs.intake import LOADED_FILES, QUARANTINE, merge_new_files
from shoptrail.operators.activity import distinct_items
from shoptrail.operators.neighbors import DEFAULT_NUM_NEIGHBORS, top_neighbors
from shoptrail.operators.pair_lists import (
    pack_pair_lists,
    co_count_lists,
    group_by_pair,
)
from shoptrail.operators.pairs import PAIR_KEYS, heavy_user_sizes
from shoptrail.operators.similarity import (
    EDGE_KEYS,
    count_interactions,
    directed_similarity,
    interaction_edges,
    item_similarity,
    item_totals,
)
from shoptrail.operators.skew import fits_broadcast, semi_join_skewed
from shoptrail.sources.behavior_csv import read_behavior_files
from shoptrail.sources.store import Commit, Store
from shoptrail.workspace import materialize

EDGES = "edges"
SIMILARITY = "similarity"
CHANGES = "changes"

# Pairs far outnumber their source events, so a higher-compression codec is worth the cost.
_PAIR_WRITE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def write_similarity(spark: SparkSession, input_path: str, output: str) -> Store:
    """Compute the similarity of all co-occurring items in behavior files.

    Writes ``similarity``, its underlying ``edges``, ``loaded_files`` and ``quarantine``, overwriting
    the output of any earlier run.
    """
    store = Store(spark, output)
    source = read_behavior_files(spark, input_path)
    with store.commit() as commit:
        commit.replace(LOADED_FILES, source.files)
        commit.replace(QUARANTINE, source.rejects)
        _write_full_refresh(source.events, commit)
    return store


def create_similarity(events: DataFrame, output: str) -> Store:
    """Create the ``similarity`` table from an event log if it does not exist."""
    store = Store(events.sparkSession, output)
    if not store.has_table(SIMILARITY):
        with store.commit("create") as commit:
            _write_full_refresh(events, commit)
    return store


def refresh_similarity(spark: SparkSession, input_path: str, output: str) -> Store:
    """Incrementally update the ``similarity`` table from new behavior files.

    Only pairs involving the new interactions are counted. ``changes`` lists the pairs
    that the latest refresh inserted or updated.
    """
    store = Store(spark, output)
    merge_new_files(store, input_path, SIMILARITY, _merge_incremental)
    return store


def write_neighbors(
    events: DataFrame, output: str, k: int = DEFAULT_NUM_NEIGHBORS
) -> Store:
    """Write each item's ``k`` most similar other items to the ``neighbors`` lookup table."""
    store = Store(events.sparkSession, output)
    with store.commit() as commit:
        neighbors = top_neighbors(interaction_edges(events), k)
        commit.replace("neighbors", neighbors.sortWithinPartitions("item_id", "rank"))
    return store


def _write_full_refresh(events: DataFrame, commit: Commit) -> None:
    commit.replace(EDGES, count_interactions(events))
    pairs = item_similarity(commit.read_back(EDGES))
    with settings.overridden(events.sparkSession, _PAIR_WRITE_CONF):
        commit.replace(SIMILARITY, pairs)
    empty_changes = pairs.filter(F.lit(False)).withColumn("change", F.lit(""))
    commit.replace(CHANGES, empty_changes)


def _merge_incremental(events: DataFrame, commit: Commit) -> None:
    store = commit.store
    existing_edges = store.read(EDGES)
    new_edges = interaction_edges(events)
    active_edges = _get_active_user_edges(existing_edges, new_edges)

    # A pair can only change if a user of its first item has new interactions.
    edges = existing_edges.unionByName(new_edges)
    totals = materialize(
        item_totals(edges)
        .join(distinct_items(active_edges), "item_id")
        .select("item_id", "item_count")
    )
    existing_pairs = store.read(SIMILARITY).select(
        *PAIR_KEYS, "co_count", F.col("item_count").alias("item_count_before")
    )
    if fits_broadcast(totals):
        existing_pairs = existing_pairs.join(
            F.broadcast(totals), "item_id", "left_semi"
        )
    pair_lists = pack_pair_lists(existing_pairs).unionByName(
        _compute_co_count_deltas(active_edges, new_edges), allowMissingColumns=True
    )
    is_new = F.isnull("item_count_before")
    changes = (
        group_by_pair(pair_lists, totals, edges)
        .agg(
            *sum_columns(["item_count_before", "co_count"]),
            F.bool_or(is_new).alias("has_gained")
        )
        .filter(
            F.col("has_gained") | (F.col("item_count") != F.col("item_count_before"))
        )
        .withColumn("similarity", directed_similarity())
        .withColumn("change", F.when(is_new, "inserted").otherwise("updated"))
        .select(*PAIR_KEYS, "item_count", "co_count", "similarity", "change")
    )
    with settings.overridden(store.spark, _PAIR_WRITE_CONF):
        commit.upsert(SIMILARITY, changes, PAIR_KEYS, notes=["change"])
    commit.view(CHANGES, SIMILARITY, changes.schema)
    commit.upsert(
        EDGES,
        active_edges.filter(F.col("interaction_count") > F.col("before")).drop(
            "before"
        ),
        EDGE_KEYS,
    )


def _get_active_user_edges(
    existing_edges: DataFrame, new_edges: DataFrame
) -> DataFrame:
    """Return all edges of users with new interactions, with the updated count and the previous one (``before``)."""
    prior_edges = semi_join_skewed(existing_edges, new_edges, ["user_id"])
    return materialize(
        prior_edges.withColumn("before", F.col("interaction_count"))
        .unionByName(new_edges.withColumn("before", F.lit(0)))
        .groupBy(*EDGE_KEYS)
        .agg(*sum_columns(["interaction_count", "before"]))
    )


def _compute_co_count_deltas(
    active_edges: DataFrame, new_edges: DataFrame
) -> DataFrame:
    """Compute the ``co_count`` increments from new interactions, as pair lists.

    A new interaction counts toward every item of its user. An item that is new to a user also
    co-occurs with all of that user's prior interactions.
    """
    prior_count = F.col("before")
    first_time_edges = active_edges.filter(prior_count == 0).select(*EDGE_KEYS)
    prior_edges = active_edges.filter(prior_count > 0).select(
        *EDGE_KEYS, prior_count.alias("interaction_count")
    )
    heavy_users = heavy_user_sizes(
        active_edges,
        added=F.col("interaction_count") > prior_count,
        first=prior_count == 0,
        earlier=prior_count > 0,
    )
    deltas_from_new = co_count_lists(
        active_edges, new_edges, heavy_users.select("user_id", "items", "added")
    )
    deltas_from_prior = co_count_lists(
        first_time_edges, prior_edges, heavy_users.select("user_id", "first", "earlier")
    )
    return deltas_from_new.unionByName(deltas_from_prior)
