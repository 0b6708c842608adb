import numpy as np
import pytest

from shoptrail import settings
from shoptrail.operators.markov import random_walk_probabilities
from shoptrail.workspace import create_local_df
from tests.support import LARGE_DATA_CONF, task_totals


def test_random_walk_step_shuffles_about_one_value_per_item_and_block(spark):
    num_items, out_degree, num_blocks = 5_000, 20, 2
    targets = (
        np.arange(num_items)[:, None]
        + np.random.default_rng(0).integers(1, 200, (num_items, out_degree)).cumsum(1)
    ) % num_items
    rows = [
        (item, target, 1 / out_degree)
        for item, row in enumerate(targets.tolist())
        for target in row
    ]
    transitions_df = create_local_df(
        spark, rows, "item_id long, next_item_id long, probability double"
    )
    shuffle_bytes = []
    with settings.overridden(
        spark, {**LARGE_DATA_CONF, settings.HOT_KEY_ROWS: str(len(rows) // num_blocks)}
    ):
        for num_steps in (2, 4):
            with task_totals(spark) as metrics:
                actual = dict(
                    random_walk_probabilities(
                        transitions_df, transitions_df, num_steps
                    ).collect()
                )
            shuffle_bytes.append(metrics["shuffled"])
    expected = np.full(num_items, 1 / num_items)
    for _ in range(4):
        expected = 0.15 / num_items + 0.85 * np.bincount(
            targets.ravel(), expected.repeat(out_degree) / out_degree, num_items
        )
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-9)
    assert 0 < (shuffle_bytes[1] - shuffle_bytes[0]) / 2 < 10 * num_items * num_blocks
