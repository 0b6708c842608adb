"""Validation of incoming behavior lines for streaming jobs.

Each line is validated against its own delivery time. As long as files arrive in delivery order, the result
is independent of batch boundaries, and a timestamp years in the future cannot make other events late.

Streams that evict old state also track a watermark, the earliest event time they still accept. Spark's
built-in watermark silently drops late rows. This one is committed with each batch, and lines from a
late-arriving file that fall behind it are quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.jobs.intake import QUARANTINE
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.behavior_csv import materialize_parsed, parse_lines
from shoptrail.sources.lines import add_split_order
from shoptrail.sources.store import Commit
from shoptrail.workspace import create_local_df

MAX_DELAY_S = 3 * clock.DAY_S

_MICROS_PER_SECOND = 1_000_000
_MIN_EPOCH_S = -(2**63)
_WATERMARK = "watermark"


def is_late(max_delay_s: int = MAX_DELAY_S) -> Column:
    """True if an event was delivered more than ``max_delay_s`` after its event time."""
    delivered_ceil_s = -clock.floor_div(
        -F.unix_micros("delivered_at"), _MICROS_PER_SECOND
    )
    return F.col("epoch_s") < delivered_ceil_s - max_delay_s


def is_future_dated() -> Column:
    """True if the event time is later than the delivery time."""
    return F.col("epoch_s") > F.unix_seconds("delivered_at")


def validate_batch(
    lines: DataFrame, commit: Commit, max_delay_s: int, watermark_s: int = _MIN_EPOCH_S
) -> DataFrame:
    """Return the valid events of a micro-batch and quarantine all other lines with a rejection reason."""
    time_reject_reason = (
        F.when(is_late(max_delay_s), "too_late")
        .when(is_future_dated(), "future_dated")
        .when(F.col("epoch_s") < watermark_s, "behind_watermark")
    )
    parsed = materialize_parsed(
        parse_lines(add_split_order(lines)).withColumn(
            "reason", F.coalesce("reason", time_reject_reason)
        )
    )
    commit.append(QUARANTINE, parsed.rejects)
    return parsed.events.select(*EVENT_SCHEMA.names)


def validate_with_watermark(
    lines: DataFrame, commit: Commit, max_delay_s: int
) -> tuple[DataFrame, int]:
    """Run ``validate_batch`` against the stored watermark and return the valid events and the new watermark.

    The stored watermark advances to the latest event time minus ``max_delay_s`` and never moves backward.
    """
    store = commit.store
    watermark_s = (
        store.read(_WATERMARK).first().epoch_s
        if store.has_table(_WATERMARK)
        else _MIN_EPOCH_S
    )
    events = validate_batch(lines, commit, max_delay_s, watermark_s)
    (watermark_s,) = events.agg(
        F.greatest(F.max("epoch_s") - max_delay_s, F.lit(watermark_s))
    ).first()
    commit.replace(
        _WATERMARK, create_local_df(store.spark, [(watermark_s,)], "epoch_s long")
    )
    return events, watermark_s
