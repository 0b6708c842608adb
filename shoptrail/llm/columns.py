"""Column expressions shared by the corpus operators."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace is the space and the ASCII control characters from tab to carriage return; a word is a run of anything else.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 64


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into an array of words, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference, and for every element when
    the reference is inside a higher-order array function.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the exclusive prefix scan of an array of counts, starting from 0.

    Appending to an array copies it, so the scan runs within blocks and then across the block totals.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(
            items,
            F.array(initial),
            append_prefix,
            lambda acc: F.slice(acc, 1, F.size(acc) - 1),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(
                block, zero, lambda acc, item: combine(acc, item)
            ),
        )
        return F.flatten(F.zip_with(blocks, scan(totals, zero), scan))

    return bind(bind(values, split_into_blocks), scan_blocks)
