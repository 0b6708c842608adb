"""Train on one week's purchases and forecast purchases for a later week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.ml.evaluation import auc
from shoptrail.ml.forecast import fit_forecast, build_forecast_examples
from shoptrail.ml.training import score
from shoptrail.sources.store import Store

FORECAST = "forecast"


def forecast_purchases(
    events: DataFrame, output: str, train_cutoff_s: int, forecast_cutoff_s: int
) -> Store:
    """Fit at one cutoff and predict each user-item pair's probability of purchase within a week of a later cutoff.

    Writes the ``model`` (including its feature pipeline), ``forecast`` (with actual outcomes) and ``quality``
    (ROC AUC). Events at or after the forecast cutoff are excluded from training and features to prevent leakage.
    """
    if train_cutoff_s >= forecast_cutoff_s:
        raise ValueError("the training cutoff must come before the forecast cutoff")
    store = Store(events.sparkSession, output)
    model = fit_forecast(
        build_forecast_examples(
            events.filter(F.col("epoch_s") < forecast_cutoff_s), train_cutoff_s
        )
    )
    examples = build_forecast_examples(events, forecast_cutoff_s)
    with store.commit() as commit:
        commit.save_model(model)
        commit.replace(
            FORECAST, score(model, examples).select(*examples.columns, "probability")
        )
        commit.replace(
            "quality",
            auc(commit.read_back(FORECAST).withColumnRenamed("probability", "score")),
        )
    return store
