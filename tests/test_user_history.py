from shoptrail.jobs.user_history import TIMELINES, write_histories
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.settings import HOT_KEY_ROWS, overridden
from shoptrail.workspace import materialize, create_local_df
from tests.support import assert_rows, write_input_file, task_totals


def test_hot_key_does_not_trigger_extra_event_log_scan(spark, tmp_path, output):
    num_events = 5_000
    columns = [
        "1L AS user_id",
        "id AS item_id",
        "0L AS category_id",
        "'pv' AS behavior",
        "60 * id AS epoch_s",
    ]
    events = materialize(spark.range(num_events).selectExpr(*columns))
    skew_conf = {HOT_KEY_ROWS: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with overridden(spark, skew_conf), task_totals(spark) as metrics:
        store = write_histories(
            events,
            write_input_file(tmp_path / "in", "new.csv", ["1,-1,0,pv,-60"]),
            output,
        )
    assert (
        store.read(TIMELINES).filter("step_no = item_id + 2 AND session_no = 1").count()
        == num_events + 1
    )
    assert num_events <= metrics["read"] < 5 * num_events


def test_step_numbers_are_contiguous_with_nulls_duplicates_and_extreme_timestamps(
    spark, any_size, tmp_path, output
):
    min_epoch_s = -(2**63)
    max_epoch_s = 2**63 - 1
    num_duplicates = 40
    invalid_rows = [(1, 9, 0, "pv", None), (None, 9, 0, "pv", 0)]
    valid_rows = [
        (1, 5, 0, "pv", min_epoch_s),
        (1, None, None, None, 1_200),
        (1, 6, 0, "pv", 1_201),
        (1, 8, 0, "pv", max_epoch_s),
    ]
    events = create_local_df(
        spark,
        [*invalid_rows, *valid_rows, *[(1, 7, 0, "buy", 1_200)] * num_duplicates],
        EVENT_SCHEMA.toDDL(),
    )
    store = write_histories(
        events,
        write_input_file(
            tmp_path / "in", "new.csv", ["1,7,0,buy,1200", "", "2,7,0,,0"]
        ),
        output,
    )
    expected = [
        (1, 1, 5, None, 1, True),
        (1, 2, None, None, 2, False),
        *((1, 3 + i, 7, None, 2, False) for i in range(num_duplicates)),
        (1, 3 + num_duplicates, 7, 1, 2, False),
        (1, 4 + num_duplicates, 6, None, 2, False),
        (1, 5 + num_duplicates, 8, None, 3, True),
        (2, 1, 7, 3, 1, True),
    ]
    assert_rows(
        store.read(TIMELINES),
        expected,
        "user_id",
        "step_no",
        "item_id",
        "line_no",
        "session_no",
        "is_lone",
    )


def test_empty_input_produces_no_timelines(spark, tmp_path, output):
    store = write_histories(
        create_local_df(spark, [], EVENT_SCHEMA.toDDL()),
        write_input_file(tmp_path / "in", "new.csv", [""]),
        output,
    )
    assert_rows(store.read(TIMELINES), [])
