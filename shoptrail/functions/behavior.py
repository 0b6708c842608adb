"""Predicates and aggregates for the ``behavior`` column. Matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schemas import BEHAVIORS, PURCHASE, VIEW

COUNT_COLUMNS = tuple(f"{behavior}_count" for behavior in BEHAVIORS)


def is_interaction() -> Column:
    """Return true for any non-null behavior other than a view, including unknown behaviors."""
    return F.col("behavior") != VIEW


def is_purchase() -> Column:
    """Return true for purchase events."""
    return F.col("behavior") == PURCHASE


def behavior_counts() -> list[Column]:
    """Return one count aggregate per known behavior, aliased as in ``COUNT_COLUMNS``."""
    return [
        F.count_if(F.col("behavior") == behavior).alias(name)
        for behavior, name in zip(BEHAVIORS, COUNT_COLUMNS)
    ]
