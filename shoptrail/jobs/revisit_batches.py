"""Compute revisit scores in item batches, so that runs can be incremental and resumable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.operators.activity import build_item_index
from shoptrail.operators.revisits import HORIZON_S, item_revisits, revisit_scores
from shoptrail.sources.store import Store
from shoptrail.workspace import create_local_df

BATCH_ITEMS = 100
COMMITS_PER_RUN = 4
BATCHES = "batches"
SCORES = "scores"

_SCORE_COLUMNS = (
    "item_id long, batch_no long, buy_count long, revisit_count long, score double"
)


def score_batches(
    events: DataFrame,
    output: str,
    first_batch: int = 0,
    last_batch: int | None = None,
    batch_items: int = BATCH_ITEMS,
    batches_per_commit: int | None = None,
    horizon_s: int = HORIZON_S,
) -> Store:
    """Score the unscored item batches from ``first_batch`` to ``last_batch``, inclusive.

    The first run assigns items to batches in id order and saves the assignment to ``batches``. Every run
    appends to ``scores``, normalizing each batch independently. An interruption loses only the commit in
    progress. Each commit scans the event log, so by default a run spreads its batches over
    ``COMMITS_PER_RUN`` commits regardless of its size.
    """
    store = Store(events.sparkSession, output)
    if not store.has_table(BATCHES):
        batch_no = clock.floor_div(F.col("position"), batch_items).alias("batch_no")
        with store.commit("cut") as commit:
            commit.replace(
                BATCHES, build_item_index(events).select("item_id", batch_no)
            )
            commit.replace(
                SCORES, create_local_df(events.sparkSession, [], _SCORE_COLUMNS)
            )

    pending = store.read(BATCHES).filter(F.col("batch_no") >= first_batch)
    if last_batch is not None:
        pending = pending.filter(F.col("batch_no") <= last_batch)
    pending = pending.join(store.read(SCORES), "item_id", "left_anti")
    min_batch, max_batch = pending.agg(F.min("batch_no"), F.max("batch_no")).first()
    if min_batch is None:
        return store

    stride = batches_per_commit or (max_batch - min_batch) // COMMITS_PER_RUN + 1
    for start in range(min_batch, max_batch + 1, stride):
        items = pending.filter(F.col("batch_no").between(start, start + stride - 1))
        in_range = F.col("item_id").between(
            *items.agg(F.min("item_id"), F.max("item_id")).first()
        )
        counts = item_revisits(events.filter(in_range), horizon_s, items)
        with store.commit("score") as commit:
            commit.append(
                SCORES, revisit_scores(counts, batch="batch_no").drop("buy_share")
            )
    return store
