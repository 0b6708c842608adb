import pytest

from shoptrail import settings
from shoptrail.jobs.behavior_report import write_report
from shoptrail.jobs.revisit_batches import score_batches
from shoptrail.operators import revisits
from shoptrail.operators.revisits import HORIZON_S
from shoptrail.sources.store import Store
from tests.support import (
    BASE_EPOCH_S,
    assert_rows,
    make_event_csv_lines,
    write_input_file,
    make_events_df,
    get_physical_plan,
    stopped_at_commit,
)

# Covers both horizon boundaries, overlapping horizons, another user's event and an item with no purchases.
EVENTS = [
    (1, 1, "buy", 0),
    (1, 1, "pv", 0),
    (1, 1, "pv", 1),
    (1, 1, "buy", 100),
    (1, 1, "pv", HORIZON_S),
    (1, 1, "pv", HORIZON_S + 1),
    (2, 1, "pv", 50),
    (2, 2, "buy", 0),
    (3, 3, "pv", 0),
]


def collect_scores_by_item(scores):
    return {row.item_id: row.score for row in scores.collect()}


def test_followup_window_excludes_purchase_time_and_includes_horizon(spark):
    assert_rows(
        revisits.purchase_followups(
            make_events_df(
                spark, [*EVENTS, (2, 2, "buy", 0), (2, 2, "pv", HORIZON_S + 1)]
            )
        ),
        [
            (1, 1, BASE_EPOCH_S, 3, 1),
            (1, 1, BASE_EPOCH_S + 100, 2, HORIZON_S - 100),
            *[(2, 2, BASE_EPOCH_S, 0, None)] * 2,
        ],
    )


def test_hot_key_revisits_are_counted_without_materializing_pairs(spark, as_if_large):
    count = 100_000
    events = spark.range(count).selectExpr(
        "1L AS user_id", "1L AS item_id", "'buy' AS behavior", "id AS epoch_s"
    )
    assert_rows(revisits.item_revisits(events), [(1, count, count * (count - 1) // 2)])


def test_scores_are_zero_without_purchases(spark):
    scores = revisits.revisit_scores(
        revisits.item_revisits(
            make_events_df(spark, [(1, 1, "pv", 0), (1, 2, None, 0)])
        )
    )
    assert_rows(scores, [(1, 0, 0, 0.0, 0.0), (2, 0, 0, 0.0, 0.0)])


def test_report_builds_tables_and_view_from_csv(spark, tmp_path, output):
    store = write_report(
        spark,
        write_input_file(tmp_path / "in", "a.csv", make_event_csv_lines(EVENTS)),
        output,
        view="reported",
    )
    scores = store.read("item_scores")
    assert_rows(
        scores,
        [(1, 2, 5), (2, 1, 0), (3, 0, 0)],
        "item_id",
        "buy_count",
        "revisit_count",
    )
    assert collect_scores_by_item(scores) == pytest.approx(
        {1: 0.894284, 2: 0.4475, 3: 0}, abs=1e-6
    )
    assert_rows(
        store.read("counts"), [(9, 3, 3, BASE_EPOCH_S, BASE_EPOCH_S + HORIZON_S + 1)]
    )
    assert_rows(
        store.read("user_counts"), [(1, 4, 2, 0, 0), (2, 1, 1, 0, 0), (3, 1, 0, 0, 0)]
    )
    assert_rows(
        store.read("schema").filter("position > 3"),
        [("behavior", 4, "string"), ("epoch_s", 5, "bigint")],
    )
    assert spark.sql("SELECT count(*) FROM reported").first()[0] == 9


def test_resumed_run_appends_only_missing_batches(spark, output):
    events = make_events_df(spark, [*EVENTS, (4, 4, "pv", 0), (4, 5, "buy", 0)])
    store = score_batches(events, output, first_batch=1, last_batch=1, batch_items=2)
    assert_rows(store.read("scores"), [(3, 1), (4, 1)], "item_id", "batch_no")
    committed_files = set(store.read("scores").inputFiles())

    with stopped_at_commit():
        score_batches(events, output)
    with stopped_at_commit(after=True):
        score_batches(events, output, batches_per_commit=1)
    assert_rows(store.read("scores"), [(0,), (0,), (1,), (1,)], "batch_no")
    score_batches(events, output)
    scores = score_batches(events, output).read("scores")

    assert committed_files < set(scores.inputFiles())
    assert_rows(scores, [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2)], "item_id", "batch_no")
    assert collect_scores_by_item(scores) == pytest.approx(
        {1: 0.894284, 2: 0.4475, 3: 0, 4: 0, 5: 1}, abs=1e-6
    )


def test_interrupted_run_with_defaults_keeps_committed_batches(spark, output):
    events = make_events_df(spark, [(1, item, "buy", 0) for item in range(750)])
    with stopped_at_commit(after=True):
        score_batches(events, output)
    with stopped_at_commit(after=True):
        score_batches(events, output)
    assert_rows(Store(spark, output).read("scores"), [(0,), (1,)] * 100, "batch_no")


def test_events_are_semi_joined_and_aggregated_before_sort(spark):
    with settings.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = revisits.bought_item_revisits(make_events_df(spark, EVENTS))
        plan = get_physical_plan(counts)
        assert_rows(counts, [(1, 2, 5), (2, 1, 0)])
    assert plan.count("Sort ") == 1
    assert (
        plan.index("Window")
        < plan.index("Sort ")
        < plan.index("partial_count(1)")
        < plan.index("LeftSemi")
    )
