"""Run an ad hoc analysis of selected items on raw behavior files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.jobs.intake import ingest_events
from shoptrail.operators.activity import distinct_items
from shoptrail.operators.revisits import HORIZON_S, item_revisits, revisit_scores
from shoptrail.operators.similarity import interaction_edges, item_similarity
from shoptrail.operators.skew import semi_join_skewed
from shoptrail.sources.store import Store
from shoptrail.workspace import materialize

ANSWERS = "answers"
NEIGHBORS = "neighbors"


def inquire(
    items: DataFrame, input_path: str, output: str, horizon_s: int = HORIZON_S
) -> Store:
    """Find the neighbors of the selected items and compute revisit scores within the selection.

    Writes ``neighbors`` (all neighbors with their similarity), ``answers`` (one row per item) and ``quarantine``.
    """
    store = Store(items.sparkSession, output)
    items = materialize(distinct_items(items))
    with store.commit() as commit:
        events = ingest_events(commit, input_path)
        similarities = item_similarity(interaction_edges(events), items)
        commit.replace(
            NEIGHBORS, similarities.filter(F.col("item_id") != F.col("other_item_id"))
        )
        neighbor_stats = (
            commit.read_back(NEIGHBORS)
            .groupBy("item_id")
            .agg(
                F.count("*").alias("neighbor_count"),
                F.min_by(
                    "other_item_id", F.struct(-F.col("co_count"), "other_item_id")
                ).alias("best_neighbor_id"),
                F.max("similarity").alias("best_similarity"),
            )
        )
        event_counts = (
            semi_join_skewed(events, items, ["item_id"])
            .groupBy("item_id")
            .agg(F.count("*").alias("event_count"))
        )
        scores = revisit_scores(item_revisits(events, horizon_s, items)).drop(
            "buy_share"
        )
        item_summary = event_counts.join(scores, "item_id", "right").join(
            neighbor_stats, "item_id", "left"
        )
        commit.replace(
            ANSWERS, item_summary.fillna(0, ["event_count", "neighbor_count"])
        )
    return store
