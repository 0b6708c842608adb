import math

from pyspark.sql import functions as F

from shoptrail.operators import spread
from shoptrail.operators.neighbors import recommend, top_neighbors
from shoptrail.operators.similarity import interaction_edges
from shoptrail.workspace import materialize
from tests.support import assert_rows, make_events_df, task_totals


def test_pairs_and_candidates_stay_within_per_task_row_limit(spark, monkeypatch):
    max_rows_per_task = 10_000
    monkeypatch.setattr(spread, "_GROUPED_ROWS_PER_TASK", max_rows_per_task)
    columns = [
        "id DIV 30 AS user_id",
        "(id DIV 30 + id % 30) % 100 AS item_id",
        "1L AS interaction_count",
    ]
    edges_df = materialize(spark.range(200 * 30).selectExpr(*columns))
    with task_totals(spark) as metrics:
        actual = (
            recommend(edges_df, top_neighbors(edges_df), count=2)
            .select("user_id", "item_id")
            .collect()
        )
    assert sorted(actual) == sorted(
        (user, (user + offset) % 100) for user in range(200) for offset in (-1, 30)
    )
    assert 0 < metrics["rows_per_task"] <= max_rows_per_task


def test_key_skewed_by_join_fan_out_is_aggregated_across_partitions(spark, as_if_large):
    keys_df = spark.range(5).selectExpr("id AS key", "if(id = 0, 400, 2) AS fan_out")
    exploded_df = keys_df.selectExpr(
        "key", "explode(sequence(0, fan_out - 1)) AS nth"
    ).selectExpr("key", "nth DIV 2 AS member")
    counts_df = spread.plan_partitions(keys_df, "key", F.col("fan_out")).aggregate(
        exploded_df, ["member"], F.count("*")
    )
    assert_rows(
        counts_df,
        [
            *((0, member, 2) for member in range(200)),
            *((key, 0, 2) for key in range(1, 5)),
        ],
    )
    assert (
        len(set(counts_df.filter("key = 0").select(F.spark_partition_id()).collect()))
        > 4
    )


def test_recommend_counts_duplicates_and_keeps_seen_items_for_null_users(spark):
    known_user_events = [
        (1, 10, "buy", 0),
        (1, 11, "buy", 0),
        (1, 11, "buy", 0),
        (2, 10, "", 0),
        (2, 11, None, 0),
    ]
    events_df = make_events_df(
        spark, [*known_user_events, (None, 10, "fav", 0), (None, 11, "fav", 0)]
    )
    edges_df = interaction_edges(
        events_df.union(events_df.withColumn("item_id", F.lit(None)))
    )
    expected = [
        (2, 1, 11, math.sqrt(2 / 3)),
        (None, 1, 11, math.sqrt(2 / 3)),
        (None, 2, 10, math.sqrt(1 / 3)),
    ]
    assert_rows(recommend(edges_df, top_neighbors(edges_df)), expected)


def test_recommend_returns_no_rows_without_interactions(spark):
    edges_df = interaction_edges(make_events_df(spark, [(1, 10, "pv", 0)]))
    assert_rows(recommend(edges_df, top_neighbors(edges_df)), [])
