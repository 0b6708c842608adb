"""Numeric helpers for sums, safe division and missing values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(value: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value).otherwise(0.0)
