import math

from pyspark.sql import functions as F

from shoptrail.jobs.similarity_table import create_similarity, refresh_similarity
from shoptrail.operators.pairs import heavy_user_sizes
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.workspace import create_local_df
from tests.support import (
    assert_rows,
    make_event_csv_lines,
    write_input_file,
    make_events_df,
    task_totals,
)


def test_refresh_shuffle_bytes_per_pair_are_bounded(spark, tmp_path, output):
    num_users, items_per_user = 40, 100
    existing_events = [
        (user, 1_000 * user + item, "buy", 0)
        for user in range(num_users)
        for item in range(items_per_user)
    ]
    new_events = [
        (user, 1_000 * user + item, "fav", 0)
        for user in range(num_users)
        for item in (0, items_per_user)
    ]
    with task_totals(spark) as metrics:
        create_similarity(make_events_df(spark, existing_events), output)
        store = refresh_similarity(
            spark,
            write_input_file(
                tmp_path / "in", "new.csv", make_event_csv_lines(new_events)
            ),
            output,
        )
    change_summary_df = (
        store.read("changes").groupBy("change").agg(F.count("*"), F.sum("co_count"))
    )
    expected_per_user = [
        ("inserted", 2 * items_per_user + 1, 2 * items_per_user + 2),
        ("updated", 2 * items_per_user - 1, 3 * items_per_user - 1),
    ]
    assert_rows(
        change_summary_df,
        [
            (change, num_users * num_pairs, num_users * total)
            for change, num_pairs, total in expected_per_user
        ],
    )
    assert 0 < metrics["shuffled"] < 15 * num_users * items_per_user**2


def test_refresh_scans_stored_pairs_once_without_rereading_changes(
    spark, tmp_path, output
):
    num_users, items_per_user = 4, 100
    events = [
        (user, 1_000 * user + item, "buy", 0)
        for user in range(num_users)
        for item in range(items_per_user)
    ]
    create_similarity(make_events_df(spark, events), output)
    with task_totals(spark) as metrics:
        store = refresh_similarity(
            spark,
            write_input_file(tmp_path / "in", "new.csv", make_event_csv_lines(events)),
            output,
        )
    num_pairs = num_users * items_per_user**2
    assert (
        store.read("changes").count() == store.read("similarity").count() == num_pairs
    )
    assert num_pairs <= metrics["read"] < 1.5 * num_pairs


def test_refresh_counts_duplicates_and_excludes_null_users_from_pairs(
    spark, any_size, tmp_path, output
):
    existing_events = [
        (1, 10, "buy"),
        (1, 10, "buy"),
        (1, 11, None),
        (None, 10, "fav"),
        (None, 12, "fav"),
        (2, 20, "buy"),
    ]
    rows = [(user, item, None, behavior, 0) for user, item, behavior in existing_events]
    create_similarity(create_local_df(spark, rows, EVENT_SCHEMA.toDDL()), output)
    input_dir = write_input_file(
        tmp_path / "in", "new.csv", ["", *make_event_csv_lines([(1, 12, "", 0)] * 2)]
    )
    store = refresh_similarity(spark, input_dir, output)
    unchanged_pairs = [(10, 10, 3, 2, math.sqrt(2 / 3)), (20, 20, 1, 1, 1.0)]
    inserted_pairs = [
        (*pair, 3, 2, math.sqrt(2 / 3)) for pair in [(10, 12), (12, 10), (12, 12)]
    ]
    assert_rows(store.read("changes"), [(*pair, "inserted") for pair in inserted_pairs])

    refresh_similarity(
        spark,
        write_input_file(
            input_dir, "views.csv", make_event_csv_lines([(1, 13, "pv", 0)])
        ),
        output,
    )
    assert_rows(store.read("changes"), [])
    assert_rows(store.read("similarity"), unchanged_pairs + inserted_pairs)


def test_heavy_user_sizes_includes_only_users_requiring_tiling(spark, as_if_large):
    edges_df = spark.range(10).selectExpr("id DIV 7 AS user_id", "id AS item_id")
    assert_rows(heavy_user_sizes(edges_df, low=F.col("item_id") < 2), [(0, 7, 2)])
    assert_rows(heavy_user_sizes(edges_df.filter("user_id = 1")), [])
