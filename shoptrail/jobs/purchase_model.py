"""Train a model on an event log to predict which sessions contain a purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.ml.purchases import COUNT_FEATURES, TIME_FEATURES, fit_purchase_model
from shoptrail.ml.training import score
from shoptrail.operators.sessions import SESSION_GAP_S, session_features
from shoptrail.operators.splits import TRAIN, only, split_examples
from shoptrail.sources.store import Store
from shoptrail.workspace import materialize

_SESSION_KEY = ("user_id", "start_s")


def score_sessions(
    events: DataFrame, output: str, gap_s: int = SESSION_GAP_S, seed: int = DEFAULT_SEED
) -> Store:
    """Fit the purchase model on the training split and score all sessions. Writes ``model`` and ``scores``."""
    store = Store(events.sparkSession, output)
    features = session_features(events, gap_s).select(
        *_SESSION_KEY, *TIME_FEATURES, *COUNT_FEATURES, "has_buy"
    )
    sessions = materialize(split_examples(features, _SESSION_KEY, seed))
    model = fit_purchase_model(only(sessions, TRAIN))
    with store.commit() as commit:
        commit.save_model(model)
        label = F.col("has_buy").alias("label")
        commit.replace(
            "scores",
            score(model, sessions).select(*_SESSION_KEY, label, "split", "probability"),
        )
    return store
