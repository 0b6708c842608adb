"""Tests for purchase forecasts, latent factor recommendations and user segmentation."""

import numpy as np
import pandas as pd
import pytest

from shoptrail.jobs.factor_recommendations import recommend_by_factors
from shoptrail.jobs.purchase_forecast import forecast_purchases
from shoptrail.jobs.user_segments import FEATURE_COLUMNS, segment_users
from shoptrail.ml.factors import recommend_top_items
from shoptrail.ml.forecast import build_forecast_examples
from shoptrail.operators.similarity import count_interactions
from shoptrail.sources import tables
from shoptrail.sources.behavior_csv import read_behavior_files
from shoptrail.workspace import create_local_df
from tests.support import (
    SECONDS_PER_DAY,
    BASE_EPOCH_S,
    assert_rows,
    collect_row_counts,
    make_events_df,
    pairwise_auc,
)


def test_examples_use_four_week_lookback_and_one_week_label_window(spark):
    past_events = [
        (1, 1, "buy", -28 * SECONDS_PER_DAY),
        (1, 1, None, -5),
        (1, 2, "cart", -1),
        (2, 1, "buy", -9),
        (3, 3, "buy", -28 * SECONDS_PER_DAY - 1),
    ]
    future_events = [
        (1, 1, "buy", 0),
        (1, 2, "buy", 7 * SECONDS_PER_DAY),
        (2, 1, "buy", 7 * SECONDS_PER_DAY - 1),
        (2, 1, "buy", 3),
        (4, 4, "buy", 1),
    ]
    assert_rows(
        build_forecast_examples(
            make_events_df(spark, past_events + future_events), BASE_EPOCH_S
        ),
        [
            (1, 1, 0, 1, 0, 0, 5, 1, 2, 1),
            (1, 2, 0, 0, 1, 0, 1, 1, 0, 0),
            (2, 1, 0, 1, 0, 0, 9, 1, 2, 1),
        ],
    )


def test_purchase_forecast_meets_auc_threshold(spark, medium_tables, output):
    store = forecast_purchases(
        tables.behavior_log(spark, medium_tables),
        output,
        BASE_EPOCH_S + 28 * SECONDS_PER_DAY,
        BASE_EPOCH_S + 35 * SECONDS_PER_DAY,
    )
    forecast = store.read("forecast").toPandas()
    auc = pairwise_auc(forecast.probability, forecast.label)
    assert auc >= 0.68 and store.read("quality").first().auc == pytest.approx(auc)


def test_pruning_low_norm_vectors_preserves_recommendations(spark):
    rng = np.random.default_rng(0)
    user_vectors = rng.normal(size=(40, 3))
    item_vectors = rng.normal(size=(60, 3)) * rng.exponential(size=(60, 1))
    seen = rng.random((40, 60)) < np.linspace(0, 1, 40)[:, None]
    actual = recommend_top_items(
        create_local_df(
            spark,
            enumerate(user_vectors.tolist()),
            "user_id long, vector array<double>",
        ),
        create_local_df(
            spark,
            enumerate(item_vectors.tolist()),
            "item_id long, vector array<double>",
        ),
        create_local_df(
            spark, np.argwhere(seen).tolist(), "user_id long, item_id long"
        ),
        k=5,
        shard_items=8,
    )
    unseen = [
        [
            item
            for item in np.argsort(-item_vectors @ user_vector)
            if not seen[user, item]
        ]
        for user, user_vector in enumerate(user_vectors)
    ]
    expected = [
        (user, rank, item)
        for user, ranked_items in enumerate(unseen)
        for rank, item in enumerate(ranked_items[:5], start=1)
    ]
    assert_rows(actual, expected, "user_id", "rank", "item_id")


def test_factor_recommendations_meet_coverage_and_hit_thresholds(
    spark, medium_tables, output
):
    events = tables.behavior_log(spark, medium_tables)
    holdout_path = tables.table_path(medium_tables, "behavior_lines")
    store = recommend_by_factors(events, holdout_path, output)
    train_pairs, holdout_pairs = (
        set(collect_row_counts(count_interactions(df), "user_id", "item_id"))
        for df in (events, read_behavior_files(spark, holdout_path).events)
    )
    user_vectors, item_vectors = (
        dict(store.read(name).collect()) for name in ("user_vectors", "item_vectors")
    )
    rows = store.read("recommendations").collect()
    assert (
        len(rows) == 10 * len(dict(train_pairs))
        and len({row.item_id for row in rows}) >= 100
    )
    for row in rows:
        assert (row.user_id, row.item_id) not in train_pairs and row.is_hit == (
            (row.user_id, row.item_id) in holdout_pairs
        )
        assert row.score == pytest.approx(
            np.dot(user_vectors[row.user_id], item_vectors[row.item_id])
        )

    popular_items = (
        pd.Series([item for _, item in train_pairs]).value_counts().index[:300]
    )
    baseline_pairs = [
        (user, item)
        for user in user_vectors
        for item in [item for item in popular_items if (user, item) not in train_pairs][
            :10
        ]
    ]
    assert 4 * store.read("hits").first().hits >= len(
        holdout_pairs.intersection(baseline_pairs)
    )


def test_users_are_close_to_their_segment_centroids(spark, medium_tables, output):
    store = segment_users(tables.behavior_log(spark, medium_tables), output)
    users = store.read("users").toPandas()
    log_features = np.log1p(users[list(FEATURE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(users.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert users.distance.to_numpy() == pytest.approx(
        distances[users.index, users.segment]
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95 and (
        users.distance**2
    ).mean() <= 1.25
    assert_rows(
        store.read("segments"), users.segment.value_counts().items(), "segment", "size"
    )
