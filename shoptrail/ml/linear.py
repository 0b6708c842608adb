"""Logistic regression without an intercept, using gradient descent, L-BFGS or fixed weights."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.draws import DEFAULT_SEED, uniform
from shoptrail.functions.numbers import finite_or_zero
from shoptrail.ml.training import probability_vector, with_class
from shoptrail.workspace import cached

# Regularization strength. The penalty is L2 / 2 times the sum of squared weights.
L2 = 0.01


@dataclass(frozen=True)
class LinearRule:
    """A linear model with fixed weights for a page's raw measures and category."""

    intercept: float
    measures: Mapping[str, float]
    categories: Mapping[str, float]

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability``, ``prediction`` and ``class_name`` columns to the pages."""
        margin = F.lit(float(self.intercept))
        for measure, weight in self.measures.items():
            margin += weight * finite_or_zero(F.col(measure))
        for category, weight in self.categories.items():
            margin += F.when(F.col("category") == category, weight).otherwise(0.0)
        scored = pages.withColumn("margin", margin).withColumn(
            "probability", sigmoid(F.col("margin"))
        )
        return with_class(scored, F.col("margin") > 0)


class LinearScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that computes ``probability`` from ``features`` using a fixed weight vector."""

    weights = Param(
        Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat
    )

    def __init__(self, weights: Sequence[float] = ()):
        super().__init__()
        self._set(weights=list(weights))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.lit(self.getOrDefault(self.weights))
        terms = F.zip_with(
            vector_to_array(F.col("features")),
            weights,
            lambda value, weight: value * weight,
        )
        margin = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return dataset.withColumn("probability", probability_vector(sigmoid(margin)))


@dataclass(frozen=True)
class GradientDescentConfig:
    """Gradient descent hyperparameters.

    Step ``t`` uses learning rate ``step_size / sqrt(t)`` and samples ``batch_fraction`` of the rows.
    """

    step_size: float
    batch_fraction: float = 1.0


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-margin))


def run_gradient_descent(
    train: DataFrame,
    configs: Sequence[GradientDescentConfig],
    iterations: int,
    l2: float = L2,
    seed: int = DEFAULT_SEED,
) -> np.ndarray:
    """Run mini-batch gradient descent for each config and return weights indexed by step, config and feature.

    All models are updated in the same pass over the data, and the weights are recorded after every step,
    so a full hyperparameter grid costs as many passes as its longest fit. Step 0 holds the initial
    weights, which are all zero.
    """
    step_sizes = np.array([config.step_size for config in configs])
    fractions = np.array([config.batch_fraction for config in configs])
    with cached(
        train.select("row_key", "label", vector_to_array(F.col("features")).alias("x"))
    ) as examples:
        history = [np.zeros((len(configs), len(examples.first()["x"])))]
        for step in range(1, iterations + 1):
            with_draws = examples.select(
                "label", "x", uniform(["row_key", F.lit(step)], seed).alias("draw")
            )
            gradients, batch_sizes = _sum_gradients(with_draws, history[-1], fractions)
            # Skip the update for any model whose mini-batch is empty.
            learning_rates = np.where(
                batch_sizes > 0, step_sizes[:, None] / math.sqrt(step), 0
            )
            history.append(
                history[-1] * (1 - l2 * learning_rates)
                - learning_rates * gradients / np.maximum(batch_sizes, 1)
            )
    return np.array(history)


def predict_per_model(weights: np.ndarray) -> Column:
    """Return a boolean array column indicating whether each weight vector predicts label 1 from ``features``."""

    @F.pandas_udf("array<boolean>")
    def predict(features: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(features) @ weights.T > 0))

    return predict(vector_to_array(F.col("features")))


def fit_converged(train: DataFrame, l2: float = L2) -> LogisticRegressionModel:
    """Fit a logistic regression with L-BFGS, minimizing the mean logistic loss plus the L2 penalty."""
    # Spark assigns weight 0 to features that are constant in training, such as the centered indicator of a
    # category with no training pages. Without an intercept, that is not the optimum. Negating a row's
    # features and flipping its label preserves its loss, so do this to half the rows to make such features vary.
    should_flip = uniform(["row_key"]) < 0.5
    negated = array_to_vector(
        F.transform(vector_to_array(F.col("features")), lambda value: -value)
    )
    examples = train.select(
        F.when(should_flip, negated).otherwise(F.col("features")).alias("features"),
        F.when(should_flip, 1 - F.col("label"))
        .otherwise(F.col("label"))
        .alias("label"),
    )
    estimator = LogisticRegression(
        regParam=l2, fitIntercept=False, standardization=False, tol=1e-10, maxIter=500
    )
    return estimator.fit(examples)


def _sum_gradients(
    df: DataFrame, weights: np.ndarray, fractions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's summed loss gradient and row count over rows whose ``draw`` is below its batch fraction."""
    shape = (len(weights), weights.shape[1] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            is_sampled = batch["draw"].to_numpy() < fractions[:, None]
            probabilities = (1 + np.tanh(weights @ x.T / 2)) / 2
            totals[:, :-1] += (
                is_sampled * (probabilities - batch["label"].to_numpy())
            ) @ x
            totals[:, -1] += is_sampled.sum(axis=1)
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    cell_totals = (
        df.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    global_totals = np.array([total for _, total in sorted(cell_totals)]).reshape(shape)
    return global_totals[:, :-1], global_totals[:, -1:]
