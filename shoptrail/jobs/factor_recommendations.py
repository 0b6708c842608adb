"""Generate latent factor recommendations and evaluate them against newer behavior files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.jobs.intake import ingest_events
from shoptrail.ml.factors import recommend_top_items, fit_factors
from shoptrail.operators.similarity import (
    EDGE_KEYS,
    count_interactions,
    interaction_edges,
)
from shoptrail.sources.store import Store

logger = logging.getLogger(__name__)

RECOMMENDATIONS = "recommendations"


def recommend_by_factors(
    events: DataFrame,
    input_path: str,
    output: str,
    k: int = 10,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Fit latent factors on an event log and recommend items each user has not interacted with.

    Writes ``user_vectors``, ``item_vectors``, ``recommendations`` (flagged as hits if the behavior files
    contain a matching interaction), the total hit count as ``hits``, and ``quarantine``.
    """
    store = Store(events.sparkSession, output)
    train_edges = interaction_edges(events)
    user_factors, item_factors = fit_factors(train_edges, seed=seed)
    with store.commit() as commit:
        commit.replace("user_vectors", user_factors)
        commit.replace("item_vectors", item_factors)
        top_k = recommend_top_items(
            commit.read_back("user_vectors"),
            commit.read_back("item_vectors"),
            train_edges,
            k,
        )
        joined = top_k.join(
            count_interactions(ingest_events(commit, input_path)), EDGE_KEYS, "left"
        )
        commit.replace(
            RECOMMENDATIONS,
            joined.select(
                *top_k.columns, F.isnotnull("interaction_count").alias("is_hit")
            ),
        )
        commit.replace(
            "hits",
            commit.read_back(RECOMMENDATIONS).agg(F.count_if("is_hit").alias("hits")),
        )
        logger.info(
            "%d recommendations were hits", commit.read_back("hits").first().hits
        )
    return store
