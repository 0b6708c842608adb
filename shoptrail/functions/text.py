"""Strict conversions between strings and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.numbers import is_finite

# Allowed characters; Spark's casts validate the number syntax. A cast alone would also accept
# values that the file formats do not, such as tab-padded digits, "NaN" and "1d".
_INTEGER_CHARACTERS = "-+0-9"
_NUMBER_CHARACTERS = "-+0-9.eE"


def _consists_of(text: Column, allowed_chars: str) -> Column:
    return text.rlike(rf"\A *[{allowed_chars}]+ *\z")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing surrounding spaces. Return null for invalid input."""
    return F.when(_consists_of(text, _INTEGER_CHARACTERS), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing surrounding spaces. Return null for invalid input."""
    value = text.try_cast("double")
    return F.when(_consists_of(text, _NUMBER_CHARACTERS) & is_finite(value), value)


def join_ids(ids: Column) -> Column:
    """Join an array of ids into a space-separated string, preserving order."""
    return F.array_join(ids.cast("array<string>"), " ")
