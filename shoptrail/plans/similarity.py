"""Item similarity and recommendation queries based on user co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import factor_recommendations, item_inquiry, similarity_table
from shoptrail.operators import clusters, neighbors, similarity
from shoptrail.operators.strong_pairs import find_similar_pairs
from shoptrail.plans.shared_sql import (
    COMBINED_CTE,
    COSINES_CTE,
    DELIVERED_CTE,
    edges_cte,
    revisits_cte,
    similarities_cte,
)
from shoptrail.sources.behavior_csv import read_behavior_files
from shoptrail.sources.tables import behavior_log, item_watchlist, table_path
from shoptrail.workspace import scratch_path

_NEIGHBORS_CTE = f"""{similarities_cte("behavior_log")},
    neighbors AS (
        SELECT item_id,
            row_number() OVER (PARTITION BY item_id ORDER BY co_count DESC, other_item_id)::INT AS rank,
            other_item_id, item_count, co_count, similarity
        FROM similarities
        WHERE other_item_id <> item_id
        QUALIFY rank <= 20)"""


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.interaction_edges(behavior_log(spark, data_dir))


def user_item_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-view events per user and item, and add per-item totals."""
    return similarity.with_item_totals(_edges(spark, data_dir))


USER_ITEM_INTERACTIONS_SQL = f"WITH {edges_cte('behavior_log')} SELECT * FROM edges"


def item_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similarity table from the behavior files and return it."""
    input_path = table_path(data_dir, "behavior_lines")
    output_path = scratch_path(spark, "similarity")
    return similarity_table.write_similarity(spark, input_path, output_path).read(
        similarity_table.SIMILARITY
    )


ITEM_SIMILARITY_JOB_SQL = (
    f"WITH {DELIVERED_CTE}, {similarities_cte('delivered')} SELECT * FROM similarities"
)


def item_similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored log's similarity table from the behavior files and return the upserted pairs."""
    output_path = scratch_path(spark, "similarity")
    similarity_table.create_similarity(behavior_log(spark, data_dir), output_path)
    store = similarity_table.refresh_similarity(
        spark, table_path(data_dir, "behavior_lines"), output_path
    )
    return store.read(similarity_table.CHANGES)


ITEM_SIMILARITY_REFRESH_SQL = f"""
    WITH {COMBINED_CTE}, {similarities_cte("behavior_log", "earlier")}, {similarities_cte("combined", "final")}
    SELECT final.*, if(earlier.co_count IS NULL, 'inserted', 'updated') AS change
    FROM final LEFT JOIN earlier USING (item_id, other_item_id)
    WHERE final.co_count IS DISTINCT FROM earlier.co_count OR final.item_count <> earlier.item_count"""


def watchlist_audience_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all interactions of users who interacted with a watchlist item."""
    return similarity.audience_interactions(
        behavior_log(spark, data_dir), item_watchlist(spark, data_dir)
    )


WATCHLIST_AUDIENCE_INTERACTIONS_SQL = """
    SELECT * FROM (
        SELECT user_id, item_id, behavior, epoch_s,
            coalesce(item_id IN (SELECT item_id FROM item_watchlist), false) AS is_watched
        FROM behavior_log
        WHERE behavior <> 'pv')
    QUALIFY bool_or(is_watched) OVER (PARTITION BY user_id)"""


def watchlist_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directed similarity from each watchlist item to every co-occurring item."""
    return similarity.item_similarity(
        _edges(spark, data_dir), item_watchlist(spark, data_dir)
    )


WATCHLIST_ITEM_NEIGHBORS_SQL = f"""
    WITH {similarities_cte("behavior_log")}
    SELECT * FROM similarities WHERE item_id IN (SELECT item_id FROM item_watchlist)"""


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of all co-occurring item pairs."""
    return similarity.cosine_similarity(_edges(spark, data_dir))


ITEM_COSINE_SIMILARITY_SQL = f"WITH {COSINES_CTE} SELECT * FROM cosines"


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with at least five users per item and a cosine similarity of at least 0.5."""
    return find_similar_pairs(_edges(spark, data_dir), min_cosine=0.5, min_users=5)


APPROX_SIMILAR_ITEMS_SQL = f"""
    WITH {COSINES_CTE}
    SELECT item_id, other_item_id, common_users, cosine
    FROM cosines
    WHERE least(item_users, other_users) >= 5 AND 4 * common_users * common_users >= item_users * other_users"""


def item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item to a cluster of related products."""
    return clusters.cluster_items(_edges(spark, data_dir))


ITEM_CLUSTERS_SQL = f"""
    WITH RECURSIVE {COSINES_CTE},
    links AS MATERIALIZED (
        SELECT unnest([item_id, other_item_id]) AS item_id, unnest([other_item_id, item_id]) AS linked
        FROM cosines
        WHERE common_users >= 2 AND 100 * common_users * common_users >= 9 * item_users * other_users),
    reached AS (
        SELECT item_id, item_id AS origin FROM edges
        UNION
        SELECT linked, origin FROM reached JOIN links USING (item_id) WHERE origin < linked)
    SELECT item_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached
    GROUP BY item_id"""


def top_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of each item's 20 nearest neighbors."""
    store = similarity_table.write_neighbors(
        behavior_log(spark, data_dir), scratch_path(spark, "neighbors")
    )
    return store.read("neighbors")


TOP_ITEM_NEIGHBORS_SQL = f"WITH {_NEIGHBORS_CTE} SELECT * FROM neighbors"


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten items per user with item-based collaborative filtering."""
    edges = _edges(spark, data_dir)
    return neighbors.recommend(edges, neighbors.top_neighbors(edges))


USER_RECOMMENDATIONS_SQL = f"""
    WITH {_NEIGHBORS_CTE}, {edges_cte("behavior_log")}
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
        item_id, score
    FROM (
        SELECT user_id, other_item_id AS item_id, sum(similarity) AS score
        FROM edges JOIN neighbors USING (item_id)
        GROUP BY user_id, other_item_id)
    ANTI JOIN edges USING (user_id, item_id)
    QUALIFY rank <= 10"""


def neighbor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@k of the stored log's neighbor recommendations, using the behavior files as the test set."""
    train_edges = _edges(spark, data_dir)
    test_edges = similarity.interaction_edges(
        read_behavior_files(spark, table_path(data_dir, "behavior_lines")).events
    )
    return neighbors.backtest(
        train_edges,
        test_edges,
        neighbors.top_neighbors(train_edges),
        ks=(1, 5, neighbors.DEFAULT_NUM_NEIGHBORS),
    )


NEIGHBOR_BACKTEST_SQL = f"""
    WITH {DELIVERED_CTE}, {_NEIGHBORS_CTE}, {edges_cte("behavior_log", "past")}, {edges_cte("delivered", "later")},
    tested AS (SELECT user_id FROM past INTERSECT SELECT user_id FROM later),
    wanted AS (
        SELECT user_id, item_id FROM later SEMI JOIN tested USING (user_id)
        EXCEPT SELECT user_id, item_id FROM past),
    suggested AS (
        SELECT * FROM (
            SELECT user_id, other_item_id AS item_id, min(rank) AS rank
            FROM past JOIN tested USING (user_id) JOIN neighbors USING (item_id)
            GROUP BY user_id, other_item_id)
        ANTI JOIN past USING (user_id, item_id))
    SELECT *, hits / nullif(targets, 0) AS recall
    FROM (
        SELECT k, (SELECT count(*) FROM tested) AS users,
            (SELECT count(*) FROM suggested WHERE rank <= k) AS suggestions,
            (SELECT count(*) FROM wanted) AS targets,
            (SELECT count(*) FROM suggested JOIN wanted USING (user_id, item_id) WHERE rank <= k) AS hits
        FROM (VALUES (1), (5), (20)) AS sizes (k))"""


def factor_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items per user from latent factors, flagging hits in the behavior files."""
    input_path = table_path(data_dir, "behavior_lines")
    output_path = scratch_path(spark, "factors")
    store = factor_recommendations.recommend_by_factors(
        behavior_log(spark, data_dir), input_path, output_path
    )
    return store.read(factor_recommendations.RECOMMENDATIONS)


def item_inquiry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each watchlist item's event counts, revisit score and nearest neighbor from the behavior files."""
    input_path = table_path(data_dir, "behavior_lines")
    output_path = scratch_path(spark, "inquiry")
    return item_inquiry.inquire(
        item_watchlist(spark, data_dir), input_path, output_path
    ).read(item_inquiry.ANSWERS)


ITEM_INQUIRY_JOB_SQL = f"""
    WITH {DELIVERED_CTE}, {similarities_cte("delivered")},
    asked AS (
        SELECT * FROM (SELECT DISTINCT item_id FROM item_watchlist WHERE item_id IS NOT NULL)
        LEFT JOIN delivered USING (item_id)),
    {revisits_cte("asked")},
    weighted AS (
        SELECT *, buy_count * abs(revisit_count - avg(revisit_count) FILTER (buy_count > 0) OVER () - 0.001) AS raw
        FROM revisits)
    SELECT item_id, event_count, buy_count, revisit_count,
        coalesce(raw / nullif(sqrt(sum(raw * raw) OVER ()), 0), 0) AS score,
        coalesce(neighbors, 0) AS neighbor_count, best_neighbor_id, best_similarity
    FROM weighted
    JOIN (SELECT item_id, count(user_id) AS event_count FROM asked GROUP BY item_id) USING (item_id)
    LEFT JOIN (
        SELECT item_id, count(*) AS neighbors, max(similarity) AS best_similarity,
            first(other_item_id ORDER BY similarity DESC, other_item_id) AS best_neighbor_id
        FROM similarities WHERE other_item_id <> item_id GROUP BY item_id) USING (item_id)"""
