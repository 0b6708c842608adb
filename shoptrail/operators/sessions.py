"""Sessionization: split each user's events wherever the inactivity gap exceeds a limit.

Time is bucketed into *cells* short enough that no gap inside one can exceed the limit. Events are
first aggregated per user and cell, which needs no sort and happens map-side. Only the cells are
then sorted, and with the default gap a user has at most 72 per day regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.functions.behavior import COUNT_COLUMNS, behavior_counts
from shoptrail.functions.numbers import sum_columns
from shoptrail.operators.ordering import scan_in_order
from shoptrail.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_skewed,
    materialize_if_large,
)
from shoptrail.schemas import CART, FAVORITE, PURCHASE
from shoptrail.workspace import materialize

SESSION_GAP_S = 1_200

# The fields of an action. Their order is also the sort order of a user's actions.
ACTION_FIELDS = ("epoch_s", "item_id", "behavior", "category_id")

_SESSION_KEYS = ["user_id", "session_no"]
_CELL_KEYS = ["user_id", "cell"]
_COUNTERS = ("steps", *COUNT_COLUMNS)
_OUTCOMES = (PURCHASE, CART, FAVORITE)
_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7


def sessionize(
    events: DataFrame, gap_s: int = SESSION_GAP_S, step_order: Sequence[str] = ()
) -> DataFrame:
    """Add ``session_no`` (1-based per user), ``session_start_s`` and ``session_end_s`` to every event.

    If ``step_order`` is given, also add ``step_no`` (1-based per user). The order must begin with ``epoch_s``.
    """
    cells = sessionize_spans(aggregate_time_cells(events, gap_s), gap_s)
    end_s = (
        F.max("end_s").over(Window.partitionBy(*_SESSION_KEYS)).alias("session_end_s")
    )
    lookup_cols = [*_SESSION_KEYS, "cell", "session_start_s", end_s]
    bucketed_events = events.withColumn("cell", _cell_index(gap_s))
    output_cols = [*events.columns, "session_no", "session_start_s", "session_end_s"]
    if not step_order:
        return join_skewed(
            bucketed_events, cells.select(*lookup_cols), _CELL_KEYS
        ).select(*output_cols)
    lookup = cells.withColumn("_steps_before", _steps_before()).select(
        *lookup_cols, "_steps_before"
    )
    step_no = (F.col("_steps_before") + F.col("_step_in_cell")).alias("step_no")
    return _join_events_to_cells(bucketed_events, lookup, step_order).select(
        *output_cols, step_no
    )


def session_features(
    events: DataFrame,
    gap_s: int = SESSION_GAP_S,
    *,
    keep_zero_duration: bool = False,
    keep_last: bool = True,
    zone: str = clock.UTC,
) -> DataFrame:
    """Return one row per session with its times, weekday, hour, steps, behavior counts and outcome flags.

    ``session_no`` and ``is_last``, which flags a user's possibly unfinished final session, are
    computed before any session is filtered out.
    """
    sessions = merge_spans(
        sessionize_spans(aggregate_time_cells(events, gap_s), gap_s), _COUNTERS
    )
    next_session_no = F.lead("session_no").over(
        Window.partitionBy("user_id").orderBy("session_no")
    )
    features = sessions.select(
        *_SESSION_KEYS,
        next_session_no.isNull().alias("is_last"),
        *_feature_columns(zone),
    )
    if not keep_zero_duration:
        features = features.filter(F.col("duration_s") > 0)
    return features if keep_last else features.filter(~F.col("is_last"))


def session_profiles(
    events: DataFrame, gap_s: int = SESSION_GAP_S, zone: str = clock.UTC
) -> DataFrame:
    """Return one row per session of positive duration, with its features and an unbounded, sorted ``actions`` array."""
    sessions = (
        sessionize(events, gap_s)
        .groupBy(*_SESSION_KEYS)
        .agg(*span_aggregates(), _actions())
    )
    return sessions.select(*_SESSION_KEYS, *_feature_columns(zone), "actions").filter(
        F.col("duration_s") > 0
    )


def session_profile_parts(
    events: DataFrame,
    max_actions: int,
    gap_s: int = SESSION_GAP_S,
    zone: str = clock.UTC,
) -> DataFrame:
    """Return ``session_profiles`` split into rows of at most ``max_actions`` actions, with a 0-based ``part_no``.

    Use this when a single session, such as that of a continuously active bot, is too large for one
    row. Every part carries the features of its whole session.
    """
    sessionized = materialize(
        sessionize(events, gap_s).select(*_SESSION_KEYS, *ACTION_FIELDS)
    )
    numbered = scan_in_order(
        sessionized,
        find_hot_keys(sessionized, _SESSION_KEYS),
        ACTION_FIELDS,
        {"step_no": F.lit(1)},
    )
    part_no = (
        clock.floor_div(F.col("step_no") - 1, max_actions).cast("int").alias("part_no")
    )
    sessions = materialize_if_large(
        session_features(events, gap_s, zone=zone).drop("is_last")
    )
    parts = numbered.groupBy(*_SESSION_KEYS, part_no).agg(_actions())
    return parts.join(sessions, _SESSION_KEYS).select(
        *sessions.columns, "part_no", "actions"
    )


def actions_as_text(actions: Column) -> Column:
    """Serialize actions as ``epoch_s,item_id,behavior,category_id`` joined by ``|``, with nulls as empty strings."""

    def format_action(action: Column) -> Column:
        return F.concat_ws(
            ",",
            *(
                F.coalesce(action[name].cast("string"), F.lit(""))
                for name in ACTION_FIELDS
            ),
        )

    return F.array_join(F.transform(actions, format_action), "|")


def summarize_users(sessions: DataFrame) -> DataFrame:
    """Aggregate session counts, purchasing sessions, durations, mean steps and most common start hour per user."""
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("session_count"),
        F.sum("has_buy").alias("buying_sessions"),
        F.sum("duration_s").alias("total_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
        F.avg("steps").alias("mean_steps"),
        F.mode("hour_of_day", deterministic=True).alias("usual_hour"),
    )


def weekly_grid(sessions: DataFrame) -> DataFrame:
    """Return traffic and conversion for each of the 168 hours of the week, including hours with no sessions."""
    hour_of_week = F.col("id")
    hours = sessions.sparkSession.range(
        _DAYS_PER_WEEK * _HOURS_PER_DAY, numPartitions=1
    ).select(
        (hour_of_week / _HOURS_PER_DAY).cast("int").alias("day_of_week"),
        (hour_of_week % _HOURS_PER_DAY).cast("int").alias("hour_of_day"),
    )
    return (
        sessions.unionByName(hours, allowMissingColumns=True)
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            F.count("start_s").alias("session_count"),
            *(
                F.count_if(F.col(f"has_{outcome}") == 1).alias(f"{outcome}_sessions")
                for outcome in (CART, FAVORITE, PURCHASE)
            ),
        )
        .withColumn("buy_rate", F.try_divide("buy_sessions", "session_count"))
    )


def aggregate_time_cells(events: DataFrame, gap_s: int) -> DataFrame:
    """Aggregate events into one span per user and time cell."""
    return events.groupBy("user_id", _cell_index(gap_s).alias("cell")).agg(
        *span_aggregates()
    )


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions for a span: ``start_s``, ``end_s``, ``steps`` and the behavior counts."""
    return [
        F.min("epoch_s").alias("start_s"),
        F.max("epoch_s").alias("end_s"),
        F.count("*").alias("steps"),
        *behavior_counts(),
    ]


def sessionize_spans(spans: DataFrame, gap_s: int) -> DataFrame:
    """Add ``session_no`` and ``session_start_s`` to spans (cells or sessions), which may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("start_s")
    previous_max_end_s = F.max("end_s").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("start_s") <= clock.add_seconds(F.col("_reached"), gap_s)
    session_start = F.when(
        F.col("_reached").isNull() | ~is_within_gap, F.col("start_s")
    )
    session_cols = {
        "session_no": F.count(session_start).over(user_window),
        "session_start_s": F.max(session_start).over(user_window),
    }
    return (
        spans.withColumn("_reached", previous_max_end_s)
        .withColumns(session_cols)
        .drop("_reached")
    )


def merge_spans(
    spans: DataFrame, counters: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge sessionized spans into one row per session, summing the ``counters``."""
    return spans.groupBy(*_SESSION_KEYS).agg(
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        *sum_columns(counters),
        *extra_aggs,
    )


def _cell_index(gap_s: int) -> Column:
    if gap_s < 0:
        raise ValueError(f"the session gap cannot be negative: {gap_s}")
    return clock.floor_div(F.col("epoch_s"), gap_s + 1)


def _join_events_to_cells(
    events: DataFrame, cells: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``_step_in_cell`` to events and join them to their cell, using one shuffle and one sort."""

    def number_and_join(
        df: DataFrame, lookup: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        return join_skewed(
            scan_in_order(df, hot_keys, order_by, {"_step_in_cell": F.lit(1)}),
            lookup,
            _CELL_KEYS,
            hot=hot_keys,
        )

    hot_keys = find_hot_keys(events, _CELL_KEYS)
    if not hot_keys:
        return number_and_join(events, cells, hot_keys)
    # Sharding a hot cell takes extra passes and shuffles, so process the other events separately.
    hot_events, other_events = hot_keys.separate(events)
    hot_cells, _ = hot_keys.separate(cells)
    return number_and_join(materialize(hot_events), hot_cells, hot_keys).unionByName(
        number_and_join(other_events, cells, HotKeys(_CELL_KEYS, None))
    )


def _steps_before() -> Column:
    """Count the events in a user's earlier cells. Events with a null timestamp have no session and are not counted."""
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("start_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(
        F.sum(F.when(F.isnotnull("cell"), F.col("steps"))).over(preceding_window),
        F.lit(0),
    )


def _actions() -> Column:
    return F.sort_array(F.collect_list(F.struct(*ACTION_FIELDS))).alias("actions")


def _feature_columns(zone: str) -> list[Column | str]:
    start = F.col("start_s")
    return [
        "start_s",
        "end_s",
        (F.col("end_s") - start).alias("duration_s"),
        clock.day_of_week(start, zone).alias("day_of_week"),
        clock.hour_of_day(start, zone).alias("hour_of_day"),
        *_COUNTERS,
        *(
            (F.col(f"{outcome}_count") > 0).cast("int").alias(f"has_{outcome}")
            for outcome in _OUTCOMES
        ),
    ]
