import numpy as np

from shoptrail.ml import factors
from shoptrail.workspace import create_local_df
from tests.support import assert_rows, task_totals


def assert_recommendations(spark, user_factors, item_factors, seen_mask, **options):
    recommendations_df = factors.recommend_top_items(
        create_local_df(
            spark,
            enumerate(user_factors.tolist()),
            "user_id long, vector array<double>",
        ),
        create_local_df(
            spark,
            enumerate(item_factors.tolist()),
            "item_id long, vector array<double>",
        ),
        create_local_df(
            spark, np.argwhere(seen_mask).tolist(), "user_id long, item_id long"
        ),
        k=3,
        **options,
    )
    top_items = np.argsort(np.where(seen_mask, np.inf, -user_factors @ item_factors.T))[
        :, :3
    ]
    expected = [
        (user, index + 1, item) for (user, index), item in np.ndenumerate(top_items)
    ]
    assert_rows(recommendations_df, expected, "user_id", "rank", "item_id")


def test_finds_top_items_across_shards(spark):
    rng = np.random.default_rng(0)
    assert_recommendations(
        spark,
        rng.normal(size=(50, 8)),
        rng.normal(size=(300, 8)),
        rng.random((50, 300)) < 0.5,
        shard_items=2,
    )


def test_pruned_items_are_not_replicated_to_every_user_block(spark, monkeypatch):
    monkeypatch.setattr(factors, "_USERS_PER_TASK", 2)
    rng = np.random.default_rng(1)
    user_factors = rng.normal(size=(40, 16))
    item_factors = rng.normal(size=(3_000, 16))
    item_factors[:500] *= 100
    with task_totals(spark) as totals:
        assert_recommendations(
            spark,
            user_factors,
            item_factors,
            np.eye(40, 3_000, dtype=bool),
            shard_items=500,
        )
    assert 0 < totals["shuffled"] < 12 * item_factors.nbytes
