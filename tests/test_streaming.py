"""Streaming tests over real input files, with one micro-batch per file and failures injected around commits."""

import pytest

from shoptrail.sources.store import Store
from shoptrail.streaming import (
    baskets,
    cooccurrence,
    ingest,
    revisits,
    sessions,
    user_counts,
)
from shoptrail.streaming.runner import FileStreamSource, await_all
from tests.support import (
    SECONDS_PER_DAY,
    BASE_EPOCH_S,
    assert_rows,
    make_event_csv_lines,
    write_input_file,
    make_events_df,
    stopped_at_commit,
)


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(str(tmp_path / "inbox"), max_files=1)


@pytest.fixture
def catch_up(spark, inbox, output):
    def run_stream(start_stream):
        await_all(start_stream(spark, inbox, output))
        return Store(spark, output)

    return run_stream


def write_event_file(inbox, arrival_s, events, *extra_lines):
    write_input_file(
        inbox.path,
        f"{arrival_s}.csv",
        [*make_event_csv_lines(events), *extra_lines],
        arrival_s,
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_ingest_is_exactly_once_across_restart(inbox, catch_up, after_commit):
    write_event_file(
        inbox,
        0,
        [
            (1, 1, "pv", offset_s)
            for offset_s in (-3 * SECONDS_PER_DAY - 1, -3 * SECONDS_PER_DAY, 0, 0, 1)
        ],
        "not an event",
    )
    write_event_file(inbox, 9, [], "not an event")
    with stopped_at_commit(after=after_commit):
        catch_up(ingest.start_ingest)
    store = catch_up(ingest.start_ingest)
    assert_rows(
        ingest.delivery_report(store),
        [
            (
                "0.csv",
                5,
                1,
                1,
                1,
                BASE_EPOCH_S - 3 * SECONDS_PER_DAY - 1,
                BASE_EPOCH_S + 1,
            ),
            ("9.csv", 0, 1, 0, 0, None, None),
        ],
    )
    assert_rows(
        store.read("quarantine"), [("0.csv", 6), ("9.csv", 1)], "file_name", "line_no"
    )


def test_session_is_emitted_only_after_allowed_lateness_expires(inbox, catch_up):
    def collect_sessions(df):
        return sorted(
            (
                row.user_id,
                row.start_s - BASE_EPOCH_S,
                row.end_s - BASE_EPOCH_S,
                *row[4:],
            )
            for row in df.collect()
        )

    write_event_file(
        inbox,
        SECONDS_PER_DAY,
        [(1, 1, "pv", 0), (1, 1, "pv", 2_400), (9, 1, "pv", 4_000 * SECONDS_PER_DAY)],
    )
    write_event_file(
        inbox,
        3 * SECONDS_PER_DAY + 1_199,
        [
            (2, 1, "cart", 3 * SECONDS_PER_DAY + 1_199),
            (2, 1, "fav", 3 * SECONDS_PER_DAY + 1_190),
        ],
    )
    write_event_file(
        inbox, 3 * SECONDS_PER_DAY + 1_200, [(1, 1, "buy", 1_200), (1, 1, "buy", 1_199)]
    )
    store = catch_up(sessions.start_sessions)
    merged_session = (1, 0, 2_400, 3, 2, 1, 0, 0)
    recent_session = (
        2,
        3 * SECONDS_PER_DAY + 1_190,
        3 * SECONDS_PER_DAY + 1_199,
        2,
        0,
        0,
        1,
        1,
    )
    assert store.read("sessions").isEmpty()
    assert collect_sessions(sessions.read_open_sessions(store)) == [
        merged_session,
        recent_session,
    ]

    write_event_file(inbox, 4 * SECONDS_PER_DAY, [(3, 1, "pv", 4 * SECONDS_PER_DAY)])
    catch_up(sessions.start_sessions)
    assert collect_sessions(store.read("sessions")) == [merged_session]
    assert collect_sessions(sessions.read_open_sessions(store)) == [recent_session]
    assert_rows(store.read("quarantine"), [("future_dated",), ("too_late",)], "reason")


def test_late_events_update_existing_basket(inbox, catch_up):
    write_event_file(
        inbox,
        SECONDS_PER_DAY,
        [
            (1, 10, "buy", 0),
            (1, 10, "cart", SECONDS_PER_DAY - 1),
            (1, 5, "fav", SECONDS_PER_DAY),
            (2, 1, "pv", 5),
        ],
    )
    catch_up(baskets.start_baskets)
    write_event_file(inbox, 3 * SECONDS_PER_DAY + 7, [(1, 9, "", 7), (1, 8, "buy", 6)])
    store = catch_up(baskets.start_baskets)
    assert_rows(
        store.read("baskets"),
        [
            (1, BASE_EPOCH_S // SECONDS_PER_DAY, "9 10", 2, 3),
            (1, BASE_EPOCH_S // SECONDS_PER_DAY + 1, "5", 1, 1),
        ],
    )


def test_ingests_file_one_month_older_than_latest_file(inbox, catch_up):
    for arrival_s in (30 * SECONDS_PER_DAY, 0):
        write_event_file(inbox, arrival_s, [(1, 1, "pv", arrival_s)])
        store = catch_up(ingest.start_ingest)
    assert_rows(
        store.read("events"),
        [(BASE_EPOCH_S,), (BASE_EPOCH_S + 30 * SECONDS_PER_DAY,)],
        "epoch_s",
    )


@pytest.mark.parametrize(
    ("start", "accepted", "quarantined"),
    [
        (
            baskets.start_baskets,
            lambda store: store.read("baskets").select("event_count"),
            0,
        ),
        (
            sessions.start_sessions,
            lambda store: sessions.read_all_sessions(store).select("steps"),
            2,
        ),
        (
            revisits.start_revisits,
            lambda store: store.read("item_totals").select("buy_count"),
            2,
        ),
    ],
    ids=["baskets", "sessions", "revisits"],
)
def test_all_records_in_out_of_order_files_are_accepted_or_quarantined(
    inbox, catch_up, start, accepted, quarantined
):
    for days in ([90], [88, 1]):
        for day in days:
            write_event_file(
                inbox,
                day * SECONDS_PER_DAY,
                [
                    (1, 1, "buy", day * SECONDS_PER_DAY - 1),
                    (1, 1, "buy", day * SECONDS_PER_DAY),
                ],
            )
        store = catch_up(start)
    assert_rows(
        store.read("quarantine"), [("behind_watermark",)] * quarantined, "reason"
    )
    assert sum(count for (count,) in accepted(store).collect()) + quarantined == 6


def test_revisit_arriving_before_its_purchase_is_counted(inbox, catch_up):
    write_event_file(
        inbox,
        SECONDS_PER_DAY,
        [(1, 1, "pv", 500), (1, 2, "pv", 500), (2, 1, "buy", 0), (2, 1, "pv", 1)],
    )
    write_event_file(
        inbox, 2 * SECONDS_PER_DAY, [(1, 1, "buy", 100), (1, 1, "buy", 500)]
    )
    write_event_file(
        inbox, 29 * SECONDS_PER_DAY, [(1, 1, "pv", 28 * SECONDS_PER_DAY + 500)]
    )
    write_event_file(inbox, 61 * SECONDS_PER_DAY, [(1, 1, "pv", 60 * SECONDS_PER_DAY)])
    store = catch_up(revisits.start_revisits)
    assert_rows(store.read("item_totals"), [(1, 3, 4)])
    assert_rows(
        store.read("recent_events"), [(BASE_EPOCH_S + 60 * SECONDS_PER_DAY,)], "epoch_s"
    )


def test_user_counts_preserve_state_when_committed_batch_is_replayed(
    spark, inbox, catch_up
):
    make_events_df(spark, [(1, 1, "pv", 50), (2, 1, None, 0)]).coalesce(
        1
    ).write.parquet(inbox.path)
    with stopped_at_commit(after=True):
        catch_up(user_counts.start_user_counts)
    make_events_df(spark, [(1, 1, "pv", 9), (1, 1, "buy", 9)]).coalesce(
        1
    ).write.parquet(inbox.path, mode="append")
    store = catch_up(user_counts.start_user_counts)
    assert_rows(
        store.read("user_counts"),
        [(1, 2, 1, 0, 0, BASE_EPOCH_S + 50), (2, 0, 0, 0, 0, BASE_EPOCH_S)],
    )


def test_cooccurrence_deduplicates_users_across_batches(spark, inbox, catch_up):
    for edges in ([(1, 2), (1, 3), (2, 3), (1, 2)], [(1, 2), (1, 1), (2, 2)]):
        events = make_events_df(
            spark, [(user, item, "cart", 0) for user, item in edges]
        )
        events.coalesce(1).write.parquet(inbox.path, mode="append")
    assert_rows(
        catch_up(cooccurrence.start_cooccurrence).read("pairs"),
        [(1, 2, 1), (1, 3, 1), (2, 3, 2)],
    )
