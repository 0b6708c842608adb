"""Incremental merges must give the same result regardless of file batching, retries or interruptions."""

from pathlib import Path

import pytest

from shoptrail.jobs import event_log as log_job
from shoptrail.jobs import session_table, similarity_table, user_counts
from shoptrail.operators.similarity import count_interactions, item_similarity
from tests.support import (
    SECONDS_PER_DAY,
    BASE_EPOCH_S,
    assert_rows,
    collect_row_counts,
    make_event_csv_lines,
    write_input_file,
    make_events_df,
    stopped_at_commit,
)

EXISTING_EVENTS = [
    (1, 10, "buy", 0),
    (1, 11, "cart", 2_400),
    (1, 12, "pv", 9_000),
    (2, 10, None, SECONDS_PER_DAY),
    (5, 50, "fav", -SECONDS_PER_DAY),
]
FIRST_FILE_EVENTS = [
    (1, 12, "buy", 1_200),
    (3, 11, "fav", 2 * SECONDS_PER_DAY),
    (2, 13, "share", SECONDS_PER_DAY),
]
SECOND_FILE_EVENTS = [
    (1, 10, "buy", 0),
    (1, 12, "pv", 8_000),
    (3, 13, "cart", 2 * SECONDS_PER_DAY + 5),
]


@pytest.fixture
def merged(spark, tmp_path, output):
    """Return a function that creates a table and merges both files, with simulated crashes and retries."""

    def run(create_fn, merge_fn):
        create_fn(make_events_df(spark, EXISTING_EVENTS), output)
        input_dir = write_input_file(
            tmp_path / "in",
            "first.csv",
            [*make_event_csv_lines(FIRST_FILE_EVENTS), "not an event"],
        )
        with stopped_at_commit():
            merge_fn(spark, input_dir, output)
        merge_fn(spark, input_dir, output)
        create_fn(make_events_df(spark, EXISTING_EVENTS), output)
        write_input_file(
            input_dir, "second.csv", make_event_csv_lines(SECOND_FILE_EVENTS)
        )
        with stopped_at_commit(after=True):
            merge_fn(spark, input_dir, output)
        store = merge_fn(spark, input_dir, output)
        assert_rows(store.read("loaded_files"), [("first.csv", 4), ("second.csv", 3)])
        assert_rows(
            store.read("quarantine"), [("first.csv", 4)], "file_name", "line_no"
        )
        return store

    return run


def test_late_events_are_partitioned_by_event_day(merged):
    events_df = merged(log_job.create_log, log_job.append_to_log).read("events")
    monday = BASE_EPOCH_S // SECONDS_PER_DAY
    expected = [
        (monday - 1, 1, 0, 1),
        (monday, 3, 3, 1),
        (monday + 1, 1, 1, 1),
        (monday + 2, 0, 2, 1),
    ]
    assert_rows(log_job.summarize_by_day(events_df), expected)
    (unchanged_file,) = [
        path for path in events_df.inputFiles() if f"day_no={monday - 1}" in path
    ]
    assert "commit=00000001" in unchanged_file


def test_loads_new_file_with_same_name_in_different_directory(spark, tmp_path, output):
    log_job.create_log(make_events_df(spark, []), output)
    for file_name, events in {
        "day=1/c1.csv": FIRST_FILE_EVENTS,
        "day=2/c1.csv": SECOND_FILE_EVENTS[:2],
    }.items():
        store = log_job.append_to_log(
            spark,
            write_input_file(tmp_path / "in", file_name, make_event_csv_lines(events)),
            output,
        )
    assert_rows(
        store.read("events").groupBy("file_name").count(),
        [("day=1/c1.csv", 3), ("day=2/c1.csv", 2)],
    )


def test_merge_does_not_double_count_events(merged):
    assert_rows(
        merged(user_counts.create_user_counts, user_counts.merge_user_counts).read(
            "user_counts"
        ),
        [
            (1, 2, 3, 1, 0, "updated"),
            (2, 0, 0, 0, 0, "unchanged"),
            (3, 0, 0, 1, 1, "inserted"),
            (5, 0, 0, 0, 1, "unchanged"),
        ],
    )


def test_late_events_merge_and_extend_sessions(merged):
    expected_sessions = [
        (1, 0, 2_400, 4, 3, 2, 2),
        (1, 8_000, 9_000, 2, 0, 1, 1),
        (2, SECONDS_PER_DAY, SECONDS_PER_DAY, 2, 0, 1, 1),
        (3, 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 5, 2, 0, 2, 0),
        (5, -SECONDS_PER_DAY, -SECONDS_PER_DAY, 1, 0, 0, 1),
    ]
    assert_rows(
        merged(session_table.create_sessions, session_table.merge_sessions).read(
            "sessions"
        ),
        [
            (user, BASE_EPOCH_S + start, BASE_EPOCH_S + end, *counts)
            for user, start, end, *counts in expected_sessions
        ],
    )


def test_incremental_similarity_refresh_matches_full_rebuild(spark, merged):
    def rebuild_similarity(events):
        return collect_row_counts(
            item_similarity(count_interactions(make_events_df(spark, events)))
        )

    store = merged(
        similarity_table.create_similarity, similarity_table.refresh_similarity
    )
    before = rebuild_similarity(EXISTING_EVENTS + FIRST_FILE_EVENTS)
    after = rebuild_similarity(EXISTING_EVENTS + FIRST_FILE_EVENTS + SECOND_FILE_EVENTS)
    assert collect_row_counts(store.read("similarity")) == after
    assert collect_row_counts(store.read("changes").drop("change")) == after - before


def test_similarity_refresh_skips_files_from_initial_load(spark, tmp_path, output):
    input_dir = write_input_file(
        tmp_path / "in", "first.csv", make_event_csv_lines(FIRST_FILE_EVENTS)
    )
    similarity_table.write_similarity(spark, input_dir, output)
    similarity_table.write_similarity(spark, input_dir, output)
    store = similarity_table.refresh_similarity(spark, input_dir, output)
    assert_rows(
        store.read("similarity"), [(item, item, 1, 1, 1.0) for item in (11, 12, 13)]
    )


def test_merge_fails_when_target_table_is_missing(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="create the table"):
        user_counts.merge_user_counts(
            spark,
            write_input_file(
                tmp_path / "in", "a.csv", make_event_csv_lines(FIRST_FILE_EVENTS)
            ),
            output,
        )
    assert not Path(output).exists()
