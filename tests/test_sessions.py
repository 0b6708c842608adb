import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoptrail.jobs.session_profiles import fetch_profile, write_profiles
from shoptrail.operators import sessions
from shoptrail.plans import sessions as session_plans
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.workspace import create_local_df
from tests.support import (
    BASE_EPOCH_S,
    assert_rows,
    collect_row_counts,
    make_event_csv_lines,
    write_input_file,
    make_events_df,
    get_physical_plan,
    stopped_at_commit,
)

# User 1 has inactivity gaps of exactly 1,200 and 1,201 seconds. User 2 has two events with the same timestamp.
EVENTS = [
    (1, 10, "pv", 0),
    (1, 10, "cart", 600),
    (1, 10, "buy", 1_800),
    (1, 11, "pv", 3_001),
    (1, 12, "pv", 90_000),
    (1, 12, "fav", 90_060),
    (2, 10, "pv", 0),
    (2, 10, "buy", 0),
]


def test_new_session_starts_only_when_gap_exceeds_threshold(spark):
    assert_rows(
        sessions.session_features(make_events_df(spark, EVENTS)),
        [
            (
                1,
                1,
                False,
                BASE_EPOCH_S,
                BASE_EPOCH_S + 1_800,
                1_800,
                0,
                0,
                3,
                1,
                1,
                1,
                0,
                1,
                1,
                0,
            ),
            (
                1,
                3,
                True,
                BASE_EPOCH_S + 90_000,
                BASE_EPOCH_S + 90_060,
                60,
                1,
                1,
                2,
                1,
                0,
                0,
                1,
                0,
                0,
                1,
            ),
        ],
    )


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        ({"keep_zero_duration": True}, [(1, 1, 3), (1, 2, 1), (1, 3, 2), (2, 1, 2)]),
        ({"keep_last": False}, [(1, 1, 3)]),
        ({"gap_s": 600}, [(1, 1, 2), (1, 4, 2)]),
        ({"gap_s": 0}, []),
    ],
)
def test_session_options(spark, options, kept):
    features = sessions.session_features(make_events_df(spark, EVENTS), **options)
    assert_rows(features, kept, "user_id", "session_no", "steps")


def test_extreme_timestamps_do_not_overflow(spark):
    timestamps = [-(2**63), 1 - 2**63, 2**63 - 3, 2**63 - 1]
    events = create_local_df(
        spark,
        [(1, 1, 1, "pv", epoch_s) for epoch_s in timestamps],
        EVENT_SCHEMA.toDDL(),
    )
    assert_rows(
        sessions.session_features(events, zone="Europe/Paris"),
        [(1, 1), (2, 2)],
        "session_no",
        "duration_s",
    )


def test_events_are_partially_aggregated_before_shuffle(spark):
    plan = get_physical_plan(sessions.session_features(make_events_df(spark, EVENTS)))
    assert plan.count("Exchange") == 2
    assert plan.rindex("Exchange") < plan.rindex("partial_min(epoch_s")


def test_long_session_can_be_split_into_bounded_parts(spark, any_size):
    bot_events = [(7, 99 - step % 5, "pv", 500 * (step // 2)) for step in range(40)] + [
        (7, 1, None, 0)
    ] * 25
    events = make_events_df(spark, EVENTS + bot_events)
    parts = sessions.session_profile_parts(events, max_actions=10)
    sizes = parts.filter("user_id = 7").select("part_no", "steps", F.size("actions"))
    assert_rows(sizes, [(part_no, 65, 10) for part_no in range(6)] + [(6, 65, 5)])

    merged_actions = F.flatten(
        F.sort_array(F.collect_list(F.struct("part_no", "actions"))).actions
    )
    reassembled = parts.groupBy("user_id", "session_no").agg(
        sessions.actions_as_text(merged_actions)
    )
    expected = sessions.session_profiles(events).select(
        "user_id", "session_no", sessions.actions_as_text(F.col("actions"))
    )
    assert collect_row_counts(reassembled) == collect_row_counts(expected)


def test_long_session_is_written_as_single_record(spark, tmp_path, output):
    write_profiles(
        spark,
        write_input_file(
            tmp_path / "in",
            "a.csv",
            make_event_csv_lines((7, 1, "pv", step) for step in range(100_001)),
        ),
        output,
    )
    assert_rows(
        fetch_profile(spark, output, 7).select("steps", F.size("actions")),
        [(100_001, 100_001)],
    )


def test_features_and_actions_come_from_one_aggregation(spark, small_tables):
    assert "Exchange" not in get_physical_plan(
        session_plans.session_profiles_job(spark, small_tables)
    )
    assert (
        get_physical_plan(session_plans.session_actions(spark, small_tables)).count(
            "Join"
        )
        == 1
    )


def test_profile_jsonl_output_is_idempotent_across_failures_and_reruns(
    spark, tmp_path, output
):
    input_dir = write_input_file(
        tmp_path / "in",
        "a.csv",
        [*reversed(make_event_csv_lines(EVENTS)), "not an event"],
    )
    write_profiles(spark, input_dir, output)
    with stopped_at_commit():
        write_profiles(spark, input_dir, output)
    store = write_profiles(spark, input_dir, output)

    paths = [
        Path(path.removeprefix("file:")) for path in store.read("profiles").inputFiles()
    ]
    records = [
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    ]
    first, last = sorted(records, key=lambda record: record["start_s"])
    assert [action["behavior"] for action in first["actions"]] == ["pv", "cart", "buy"]
    assert last["actions"][1] == {
        "epoch_s": BASE_EPOCH_S + 90_060,
        "item_id": 12,
        "behavior": "fav",
        "category_id": 1,
    }
    assert_rows(
        store.read("counts"), [(8, 2, 3)], "row_count", "user_count", "item_count"
    )
    assert_rows(store.read("quarantine"), [(9,)], "line_no")

    profile = fetch_profile(spark, output, 1)
    assert_rows(profile, [(1,), (3,)], "session_no")
    assert "PartitionFilters: [isnotnull(user_bucket" in get_physical_plan(profile)
    assert fetch_profile(spark, output, 2).isEmpty()
