"""Run basic batch transformations on a dataset of integers."""

from pyspark.sql import DataFrame

from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.operators.integers import (
    count_values,
    annotate_values,
    rank_union,
    sort_within_groups,
)
from shoptrail.sources.store import Store


def run_integer_batch(draws: DataFrame, output: str, seed: int = DEFAULT_SEED) -> Store:
    """Map, filter, group and split integers ``(id, x)``, then rank the extreme values in the union of two splits.

    Writes ``values`` (one row per integer), ``counts`` and ``groups`` (sorted within each group).
    """
    store = Store(draws.sparkSession, output)
    annotated = annotate_values(draws, seed)
    with store.commit() as commit:
        commit.replace("values", rank_union(annotated))
        commit.replace("counts", count_values(annotated))
        commit.replace("groups", sort_within_groups(draws))
    return store
