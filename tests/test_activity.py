from shoptrail.operators import activity
from shoptrail.plans.activity import behavior_sql_range_query
from tests.support import BASE_EPOCH_S, assert_rows, make_events_df, get_physical_plan


def test_empty_input_has_zero_counts_and_null_timestamps(spark):
    events_df = make_events_df(spark, [])
    assert_rows(activity.table_counts(events_df), [(0, 0, 0, None, None)])
    assert_rows(
        activity.profile_columns(events_df.select("behavior")),
        [("behavior", 1, "string", 0, 0, 0, None, None)],
    )


def test_range_query_parameters_prevent_sql_injection(spark):
    # The second behavior is a synthetic SQL injection payload.
    behaviors = ["buy", "x') OR ('a' = 'a"]
    make_events_df(
        spark, [(1, 1, "buy", 5), (1, 2, "pv", 5), (1, 3, "buy", 11)]
    ).createOrReplaceTempView("log")
    result_df = activity.query_events_in_range(
        spark, behaviors, BASE_EPOCH_S, BASE_EPOCH_S + 10, view="log"
    )
    assert_rows(result_df, [(1, 1, "buy", BASE_EPOCH_S + 5, 5)])
    assert activity.query_events_in_range(
        spark, [], BASE_EPOCH_S, BASE_EPOCH_S + 10, view="log"
    ).isEmpty()


def test_range_query_predicates_are_pushed_down(spark, small_tables):
    assert "In(behavior, [buy,cart])" in get_physical_plan(
        behavior_sql_range_query(spark, small_tables)
    )
