"""Per-user event timelines: step numbers, time gaps and state transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ordering import scan_in_order
from shoptrail.operators.sessions import ACTION_FIELDS, SESSION_GAP_S
from shoptrail.operators.skew import find_hot_keys, join_skewed
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.workspace import materialize


def user_timeline(events: DataFrame) -> DataFrame:
    """Return every event with its ``step_no`` (1-based per user) and ``gap_s`` since the previous event."""
    steps = scan_in_order(
        events.select(*EVENT_SCHEMA.names),
        find_hot_keys(events, ["user_id"]),
        ACTION_FIELDS,
        totals={"step_no": F.lit(1)},
        previous={"previous_s": F.col("epoch_s")},
    )
    gap = F.try_subtract("epoch_s", "previous_s").alias("gap_s")
    return steps.select(
        "user_id", "step_no", "item_id", "category_id", "behavior", "epoch_s", gap
    )


def event_gaps(events: DataFrame) -> DataFrame:
    """Return each event's ``gap_s`` since the user's previous event, or null for their first."""
    steps = scan_in_order(
        events.select("user_id", "epoch_s"),
        find_hot_keys(events, ["user_id"]),
        ["epoch_s"],
        previous={"previous_s": F.col("epoch_s")},
    )
    return steps.select(F.try_subtract("epoch_s", "previous_s").alias("gap_s"))


def session_stats_by_gap(events: DataFrame, gap_limits_s: Sequence[int]) -> DataFrame:
    """Return the session count, mean steps and mean duration for each candidate gap limit.

    Zero-duration sessions are included. All limits are evaluated in one pass: a gap within the limit
    adds to a session's duration, and any other event starts a new session.
    """
    gap = F.col("gap_s")
    aggregates = [
        F.struct(
            F.lit(limit_s).alias("gap_limit_s"),
            (F.count("*") - F.count_if(gap <= limit_s)).alias("session_count"),
            F.count("*").alias("steps"),
            F.zeroifnull(F.sum(F.when(gap <= limit_s, gap))).alias("duration_s"),
        )
        for limit_s in gap_limits_s
    ]
    totals = (
        event_gaps(events)
        .agg(F.array(*aggregates).alias("tallies"))
        .select(F.inline("tallies"))
    )
    means = (
        F.try_divide(name, "session_count").alias(f"mean_{name}")
        for name in ("steps", "duration_s")
    )
    return totals.select("gap_limit_s", "session_count", *means)


def transition_matrix(
    events: DataFrame, state_col: str = "item_id", gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Compute the first-order Markov transition counts and probabilities between a column's values within sessions.

    Returns ``(<state_col>, next_<state_col>, transition_count, probability)``. Events are ordered by time,
    item and state; those with a null state are skipped.
    """
    order_by = list(dict.fromkeys(["epoch_s", "item_id", state_col]))
    steps = scan_in_order(
        events.select("user_id", *order_by).dropna(subset=state_col),
        find_hot_keys(events, ["user_id"]),
        order_by,
        previous={"previous_s": F.col("epoch_s"), "previous_state": F.col(state_col)},
    )
    transitions = materialize(
        steps.filter(F.try_subtract("epoch_s", "previous_s") <= gap_s)
        .select(
            F.col("previous_state").alias(state_col),
            F.col(state_col).alias(f"next_{state_col}"),
        )
        .groupBy(state_col, f"next_{state_col}")
        .agg(F.count("*").alias("transition_count"))
    )
    outgoing_totals = transitions.groupBy(state_col).agg(
        F.sum("transition_count").alias("departures")
    )
    probability = (F.col("transition_count") / F.col("departures")).alias("probability")
    return join_skewed(transitions, outgoing_totals, [state_col]).select(
        *transitions.columns, probability
    )
