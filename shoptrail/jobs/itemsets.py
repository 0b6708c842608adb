"""Mine frequent itemsets from raw behavior files."""

from pyspark.sql import SparkSession

from shoptrail.jobs.intake import ingest_events
from shoptrail.operators.baskets import basket_entries
from shoptrail.operators.itemsets import MIN_SUPPORT, frequent_itemsets
from shoptrail.sources.store import Store

# The default window is 23.5 hours, not a full day.
WINDOW_S = 84_600


def mine_itemsets(
    spark: SparkSession,
    input_path: str,
    output: str,
    window_s: int = WINDOW_S,
    min_support: float = MIN_SUPPORT,
) -> Store:
    """Find itemsets with a support of at least ``min_support`` across the baskets in behavior files.

    A basket is one user's interactions in one window. Both window boundaries are inclusive, and the
    incomplete final window is dropped. Writes ``itemsets`` and ``quarantine``.
    """
    store = Store(spark, output)
    with store.commit() as commit:
        events = ingest_events(commit, input_path)
        entries = basket_entries(
            events, width_s=window_s, share_boundaries=True, keep_unfinished=False
        )
        commit.replace("itemsets", frequent_itemsets(entries, min_support))
    return store
