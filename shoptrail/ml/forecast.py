"""Predict which of the items a user has interacted with they will buy in the next week."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.functions.behavior import COUNT_COLUMNS, behavior_counts, is_purchase
from shoptrail.operators.similarity import EDGE_KEYS
from shoptrail.operators.skew import join_skewed, materialize_if_large
from shoptrail.workspace import materialize

LOOKBACK_S = 28 * clock.DAY_S
HORIZON_S = 7 * clock.DAY_S
FEATURE_COLUMNS = (*COUNT_COLUMNS, "idle_s", "user_buys", "item_buys")


def build_forecast_examples(events: DataFrame, cutoff_s: int) -> DataFrame:
    """Build one example per user-item pair seen in the four weeks before the cutoff.

    ``FEATURE_COLUMNS`` are computed from that lookback window only. ``label`` is 1 if the pair has a
    purchase in the week starting at the cutoff.
    """
    event_time = F.col("epoch_s")
    history = events.filter(event_time.between(cutoff_s - LOOKBACK_S, cutoff_s - 1))
    pairs = materialize(
        history.groupBy(*EDGE_KEYS).agg(
            *behavior_counts(), (cutoff_s - F.max(event_time)).alias("idle_s")
        )
    )
    examples = pairs
    for join_key, feature_name in (("user_id", "user_buys"), ("item_id", "item_buys")):
        totals = (
            pairs.filter(F.col("buy_count") > 0)
            .groupBy(join_key)
            .agg(F.sum("buy_count").alias(feature_name))
        )
        examples = join_skewed(
            examples, materialize_if_large(totals), [join_key], "left"
        )
    purchases = events.filter(
        is_purchase() & event_time.between(cutoff_s, cutoff_s + HORIZON_S - 1)
    )
    labeled = examples.join(
        purchases.select(*EDGE_KEYS, F.lit(1).alias("label")).distinct(),
        EDGE_KEYS,
        "left",
    )
    return materialize(labeled.select(*EDGE_KEYS, *FEATURE_COLUMNS, "label").fillna(0))


def fit_forecast(examples: DataFrame, l2: float = 0.001) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from log-transformed features and behavior indicators."""
    if examples.isEmpty():
        raise ValueError(
            "there are no events in the four weeks before the training cutoff"
        )
    feature_exprs = {f"log_{name}": f"log1p({name})" for name in FEATURE_COLUMNS}
    feature_exprs |= {f"any_{name}": f"double({name} > 0)" for name in COUNT_COLUMNS}
    feature_exprs["is_pending"] = "double(cart_count + fav_count > 0 AND buy_count = 0)"
    projection = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        LogisticRegression(regParam=l2, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(examples)
