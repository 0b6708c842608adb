"""Exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and the id to
keep for each is broadcast, so their duplicates are resolved map-side. Every other digest accounts for
at most ``1 / (counters + 1)`` of the rows and goes through a regular shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.llm.columns import WHITESPACE_PATTERN, text_or_empty, row_struct
from shoptrail.workspace import materialize, ship_library

_SUMMARY_SCHEMA = pa.schema([("digest", pa.binary()), ("weight", pa.int64())])
_MIN_COUNTERS = 1024


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of the text after collapsing each whitespace run to a single space."""
    # Skip single spaces: they are already normalized and too common to rewrite cheaply.
    return F.unhex(
        F.sha2(
            F.regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "), 256
        )
    )


def label_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every ``(doc_id, text)`` row.

    Rows with the same ``text_digest`` are duplicates, and the one with the smallest id is kept.
    ``counters`` limits the size of each summary and of the broadcast without affecting the result. With
    the default, no shuffled group exceeds half of an average shuffle partition.

    Null text is treated as empty, and null ids sort last. Exactly one row per group is ``kept``, even
    if that row is repeated. Other columns are ignored, and empty input produces empty output.
    """
    digests = _compute_digests(docs)
    known_duplicates, unresolved = _split(
        digests, _find_heavy_hitters(digests, counters)
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled = unresolved.withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": F.coalesce("group_size", F.count("*").over(group_window)),
            "kept": F.row_number().over(_dedup_window()) == 1,
        }
    )
    labelled = shuffled.unionByName(known_duplicates.withColumn("kept", F.lit(False)))
    return labelled.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that ``label_exact_duplicates`` keeps, with all input columns unchanged."""
    rows = docs.select(
        row_struct(), "doc_id", text_digest(text_or_empty()).alias("digest")
    )
    _, unresolved = _split(rows, _find_heavy_hitters(_compute_digests(docs), counters))
    return (
        unresolved.withColumn("place", F.row_number().over(_dedup_window()))
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize a stream's ``digest`` column as at most ``counters`` rows of ``(digest, weight)``.

    Each weight underestimates the true count by at most ``rows / (counters + 1)``. The summary is
    updated one batch at a time (Agarwal et al., "Mergeable Summaries", 2012).
    """
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(batch.num_rows, np.int64)], schema=_SUMMARY_SCHEMA
        )
        combined = pa.concat_tables([summary, incoming])
        merged = combined.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = merged["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], weights], schema=_SUMMARY_SCHEMA).filter(
            pc.field("weight") > 0
        )
    yield from summary.to_batches()


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", text_digest(text_or_empty()).alias("digest"))
    )


def _find_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return exact ``(digest, keep_id, group_size)`` for up to ``counters`` digests, including all heavy hitters."""
    spark = digests.sparkSession
    ship_library(spark)
    counters = counters or max(_MIN_COUNTERS, 2 * settings.shuffle_partitions(spark))
    summarize = partial(misra_gries, counters=counters)
    summaries = digests.select("digest").mapInArrow(
        summarize, "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(F.desc("weight"), "digest").limit(counters)
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(exact_counts.filter(F.col("group_size") > 1))


def _split(df: DataFrame, heavy_hitters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into known duplicates of a heavy hitter and rows that still need deduplication."""
    joined = df.join(F.broadcast(heavy_hitters), "digest", "left")
    is_duplicate = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    return joined.filter(is_duplicate), joined.filter(~is_duplicate)


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
