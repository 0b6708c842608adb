"""Predict whether a session contains a purchase."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.workspace import materialize

# Step count and duration are excluded to avoid target leakage: both include the purchase itself.
TIME_FEATURES = ("day_of_week", "hour_of_day")
COUNT_FEATURES = ("pv_count", "cart_count", "fav_count")


def fit_purchase_model(sessions: DataFrame, l2: float = 0.001) -> PipelineModel:
    """Fit a logistic regression that predicts ``has_buy`` from session start time and non-purchase event counts.

    Sessions with identical features and label are pre-aggregated into one weighted row, so the solver
    iterates over a table that barely grows with the event log.
    """
    session_counts = materialize(
        sessions.groupBy(*TIME_FEATURES, *COUNT_FEATURES, "has_buy").agg(
            F.count("*").alias("sessions")
        )
    )
    if session_counts.isEmpty():
        raise ValueError("there are no sessions to fit a model on")
    feature_exprs = {f"log_{name}": f"log1p({name})" for name in COUNT_FEATURES}
    feature_exprs |= {f"any_{name}": f"double({name} > 0)" for name in COUNT_FEATURES}
    projection = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    one_hot_columns = [f"{name}_indicators" for name in TIME_FEATURES]
    stages = [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        OneHotEncoder(
            inputCols=list(TIME_FEATURES),
            outputCols=one_hot_columns,
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[*one_hot_columns, *feature_exprs], outputCol="features"
        ),
        LogisticRegression(labelCol="has_buy", weightCol="sessions", regParam=l2),
    ]
    return Pipeline(stages=stages).fit(session_counts)
