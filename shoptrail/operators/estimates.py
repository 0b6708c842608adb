"""Sketch-based summaries for logs that are too large to count or sort exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.operators.sessions import SESSION_GAP_S, session_features
from shoptrail.operators.timeline import event_gaps

PERCENTILES = (25, 50, 75, 90, 99)


def estimate_daily_reach(events: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Return exact event counts and HyperLogLog estimates of daily and cumulative users and items per UTC day.

    The standard error is about ``2 ** (-lg_config_k / 2)``, 0.6% by default. Only fixed-size
    sketches are shuffled, and the cumulative union processes one row per day.
    """
    daily_sketches = events.groupBy(clock.day_no(F.col("epoch_s")).alias("day_no")).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("user_id", lg_config_k).alias("users"),
        F.hll_sketch_agg("item_id", lg_config_k).alias("items"),
    )
    cumulative_window = Window.orderBy("day_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketches = daily_sketches.withColumns(
        {
            f"{name}_to_date": F.hll_union_agg(name).over(cumulative_window)
            for name in ("users", "items")
        }
    )
    return sketches.withColumns(
        {
            name: F.hll_sketch_estimate(name)
            for name in ("users", "items", "users_to_date", "items_to_date")
        }
    )


def estimate_session_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    gap_s: int = SESSION_GAP_S,
) -> DataFrame:
    """Estimate quantiles of event gaps, session durations and session steps to help validate the session timeout."""
    gap_quantiles = estimate_quantiles(event_gaps(events), ["gap_s"], percentiles)
    return gap_quantiles.unionByName(
        estimate_quantiles(
            session_features(events, gap_s), ["duration_s", "steps"], percentiles
        )
    )


def estimate_quantiles(
    df: DataFrame,
    metrics: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate quantiles as ``(metric, percent, n, value)``, with rank error at most ``n / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n"),
            F.percentile_approx(metric, probabilities, accuracy).alias("values"),
        )
        for metric in metrics
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("slot", "percent"))
        .select("metric", "percent", "n", F.get("values", "slot").alias("value"))
    )
