import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shoptrail.jobs import page_prediction
from shoptrail.jobs.purchase_model import score_sessions
from shoptrail.ml.features import fit_preparation, judged
from shoptrail.ml.linear import (
    GradientDescentConfig,
    run_gradient_descent,
    fit_converged,
)
from shoptrail.plans.streams import stream_page_scoring
from shoptrail.workspace import create_local_df
from tests.support import PAGE_HEADER, assert_rows, write_input_file, make_page_line


def make_examples_df(spark, rows):
    df = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "row_key long, x array<double>, label int",
    )
    return df.withColumn("features", array_to_vector(F.col("x")))


def to_feature_matrix(rows):
    return np.array([row.features.toArray() for row in rows])


def chances(x, weights):
    return 1 / (1 + np.exp(-x @ weights))


def minimize_by_newton(x, labels):
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = chances(x, weights)
        gradient = x.T @ (p - labels) / len(x) + 0.01 * weights
        hessian = (x.T * p * (1 - p)) @ x / len(x) + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def test_full_batch_gradient_descent_matches_manual_calculation(spark):
    weight_history = run_gradient_descent(
        make_examples_df(spark, [([-1.0], 0), ([1.0], 1), ([2.0], 1)]),
        [GradientDescentConfig(step_size=1)],
        3,
    )
    assert weight_history[:, 0, 0] == pytest.approx(
        [0, 0.666667, 0.920213, 1.077295], abs=1e-6
    )


def test_gradient_descent_configs_train_independently(spark):
    rng = np.random.default_rng(0)
    train_df = make_examples_df(
        spark,
        [
            (x.tolist(), int(x.sum() + rng.normal() > 0))
            for x in rng.normal(size=(300, 3))
        ],
    )
    multi_config_weights = run_gradient_descent(
        train_df,
        [
            GradientDescentConfig(5, 1.0),
            GradientDescentConfig(5, 0.3),
            GradientDescentConfig(5, 0.0),
        ],
        2,
    )
    single_config_weights = run_gradient_descent(
        train_df.repartition(3), [GradientDescentConfig(5, 0.3)], 2
    )
    assert multi_config_weights[:, 1] == pytest.approx(single_config_weights[:, 0])
    assert multi_config_weights[1, 1] != pytest.approx(multi_config_weights[1, 0])
    assert not multi_config_weights[:, 2].any()


def test_fit_converged_learns_coefficient_for_constant_feature(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=80), np.full(80, -0.3), np.zeros(80)])
    labels = (x[:, 0] + rng.normal(size=80) > -1).astype(int)
    model = fit_converged(make_examples_df(spark, zip(x.tolist(), labels)))
    assert model.coefficients.toArray() == pytest.approx(
        minimize_by_newton(x, labels), abs=1e-4
    )


def test_saved_model_classifies_new_text_files(spark, tmp_path, output):
    train_lines = [make_page_line("cooking", "1"), make_page_line("matchday", "0")] * 10
    train_dir = write_input_file(
        tmp_path / "judged", "a.tsv", [PAGE_HEADER, *train_lines]
    )
    model_dir = str(tmp_path / "model")
    page_prediction.train_on_files(spark, train_dir, model_dir, "tree")
    new_lines = [
        "header",
        make_page_line("matchday", None),
        "cut short",
        make_page_line("cooking", None),
    ]
    store = page_prediction.classify_files(
        spark, write_input_file(tmp_path / "new", "b.tsv", new_lines), model_dir, output
    )
    expected = [(2, 0, "ephemeral"), (4, 1, "evergreen")]
    assert_rows(
        store.read("predictions"), expected, "line_no", "prediction", "class_name"
    )
    assert_rows(
        store.read("quarantine"),
        [(1, "header"), (3, "wrong_field_count")],
        "line_no",
        "reason",
    )
