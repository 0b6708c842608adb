"""Check that random tables, random splits and sketches stay within their statistical bounds."""

import math

import numpy as np
import pytest

from shoptrail.jobs.integer_batch import run_integer_batch
from shoptrail.plans import activity, integers, page_features, sessions
from shoptrail.sources import tables
from shoptrail.sources.integers import uniform_integers
from tests.support import assert_rows, connect_duckdb


def assert_matches_distribution(samples, probabilities):
    for outcome, probability in probabilities.items():
        stddev = math.sqrt(len(samples) * probability * (1 - probability))
        assert (
            abs((samples == outcome).sum() - len(samples) * probability) <= 5 * stddev
        )


def test_generated_integers_are_uniform_and_independent(spark, medium_tables):
    rows = (
        integers.uniform_int_source(spark, medium_tables).toPandas().sort_values("id")
    )
    assert rows.id.tolist() == list(range(10_000))
    assert set(rows.x) == set(range(1, 101))
    assert_matches_distribution(rows.x, dict.fromkeys(range(1, 101), 0.01))
    assert max(abs(rows.x.corr(rows.id)), abs(rows.x.autocorr())) < 0.05


@pytest.mark.parametrize(("length", "rows"), [(None, 0), (0, 0), (-3, 3)])
def test_uniform_integers_ignores_sign_of_length(spark, length, rows):
    assert_rows(
        uniform_integers(spark, -4, -4, length),
        [(row_id, -4) for row_id in range(rows)],
    )


def test_weighted_split_samples_per_row_even_within_hot_key(spark, medium_tables):
    rows = activity.weighted_split(spark, medium_tables).toArrow().to_pandas()
    for samples in (
        rows.split_no,
        rows.split_no[rows.user_id == rows.user_id.mode()[0]],
    ):
        assert_matches_distribution(samples, {0: 0.2, 1: 0.6, 2: 0.2})


def test_page_splits_are_independent_of_label(spark, medium_tables):
    pages = page_features.page_splits(spark, medium_tables).toPandas()
    assert pages.page_id.is_unique
    assert (
        len(pages)
        == tables.labeled_pages(spark, medium_tables).where("label IN (0, 1)").count()
    )
    assert (pages.split_size == pages.groupby("split").split.transform("size")).all()
    for _, label_group in pages.groupby("label"):
        assert_matches_distribution(
            label_group.split, {"train": 0.8, "test": 0.1, "validation": 0.1}
        )


def test_integer_batch_writes_expected_values_counts_and_groups(
    spark, medium_tables, output
):
    store = run_integer_batch(tables.int_draws(spark, medium_tables), output)
    rows = store.read("values").toPandas()
    x = rows.x
    assert (rows.doubled == 2 * x).all() and (rows.shifted == x + 100).all()
    assert (rows.below_50 == (x < 50)).all()
    assert set(x[rows.in_band]) == {*range(20, 70), *range(91, 101)}
    assert (rows.group_name == np.where(x % 3 == 1, "group1", "group2")).all()
    assert_matches_distribution(rows.split_no, {0: 0.2, 1: 0.6, 2: 0.2})
    assert (rows.in_union == (rows.split_no != 1)).all()

    for rank_col, ascending, size in (
        ("low_rank", True, 1_500),
        ("high_rank", False, 3_000),
    ):
        top_rows = (
            rows[rows.in_union]
            .sort_values(["x", "id"], ascending=[ascending, True])
            .head(size)
        )
        assert top_rows[rank_col].tolist() == list(range(1, size + 1))
        assert rows[rank_col].count() == size

    counts = (
        len(rows),
        (x < 50).sum(),
        *np.bincount(rows.split_no),
        rows.in_union.sum(),
    )
    assert_rows(store.read("counts"), [counts])
    group = (
        store.read("groups")
        .where("group_name = 'group1'")
        .toPandas()
        .sort_values("position")
    )
    assert group.x.tolist() == sorted(x[x % 3 == 1])


def test_approx_daily_reach_is_close_to_exact_counts(spark, medium_tables):
    events = connect_duckdb(medium_tables).sql("SELECT * FROM behavior_log").df()
    days = events.epoch_s // 86_400
    estimates = activity.approx_daily_reach(spark, medium_tables).collect()
    assert sorted(row.day_no for row in estimates) == sorted(set(days))
    for day_no, event_count, *reach in estimates:
        assert event_count == (days == day_no).sum()
        periods = events[days == day_no], events[days <= day_no]
        exact = [
            period[key].nunique()
            for period in periods
            for key in ("user_id", "item_id")
        ]
        assert reach == pytest.approx(exact, rel=0.03)


def test_approx_session_quantiles_are_within_rank_error_bound(spark, medium_tables):
    connection = connect_duckdb(medium_tables)
    features = connection.sql(sessions.SESSION_FEATURES_SQL).df()
    gaps = connection.sql(sessions.USER_TIMELINE_SQL).df().gap_s.dropna()
    exact = {"gap_s": gaps, "duration_s": features.duration_s, "steps": features.steps}
    estimates = sessions.approx_session_quantiles(spark, medium_tables).collect()
    assert len(estimates) == 15
    for metric, percent, n, value in estimates:
        values = exact[metric]
        assert n == len(values) and (values == value).any()
        assert (
            (values < value).mean() - 0.001
            <= percent / 100
            <= (values <= value).mean() + 0.001
        )
