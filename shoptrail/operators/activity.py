"""Summary statistics, column profiles and activity metrics for the event log."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shoptrail.functions import clock
from shoptrail.functions.behavior import behavior_counts, is_purchase
from shoptrail.operators.ordering import scan_in_order
from shoptrail.schemas import CART, FAVORITE, VIEW
from shoptrail.workspace import create_local_df

LOG_VIEW = "user_behavior"

_EVENTS_IN_RANGE_SQL = """
    SELECT user_id, item_id, behavior AS action, epoch_s, epoch_s - :first_s AS offset_s
    FROM IDENTIFIER(:view)
    WHERE behavior IN ({behaviors}) AND epoch_s BETWEEN :first_s AND :last_s
"""


def table_counts(events: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct user and item counts, and min and max timestamps."""
    return events.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
    )


def user_behavior_counts(events: DataFrame) -> DataFrame:
    """Count views, purchases, cart adds and favorites per user, with 0 for missing behaviors."""
    return events.groupBy("user_id").agg(*behavior_counts())


def category_funnel(events: DataFrame) -> DataFrame:
    """Count the user-item pairs at each funnel stage (viewed, shortlisted, bought) per category.

    An item is shortlisted when it is added to the cart or to favorites. A stage follows another if
    its last event is at or after the other stage's first event.
    """
    event_time = F.col("epoch_s")
    behavior = F.col("behavior")
    shortlisted_s = F.when(behavior.isin(CART, FAVORITE), event_time)
    stage_times = (
        events.filter(F.col("category_id").isNotNull())
        .groupBy("category_id", "user_id", "item_id")
        .agg(
            F.min(F.when(behavior == VIEW, event_time)).alias("first_view"),
            F.min(shortlisted_s).alias("first_shortlist"),
            F.max(shortlisted_s).alias("last_shortlist"),
            F.max(F.when(is_purchase(), event_time)).alias("last_buy"),
        )
    )
    return (
        stage_times.groupBy("category_id")
        .agg(
            F.count("first_view").alias("viewed"),
            F.count("first_shortlist").alias("shortlisted"),
            F.count("last_buy").alias("bought"),
            F.count_if(F.col("last_shortlist") >= F.col("first_view")).alias(
                "shortlisted_after_view"
            ),
            F.count_if(F.col("last_buy") >= F.col("first_view")).alias(
                "bought_after_view"
            ),
            F.count_if(F.col("last_buy") >= F.col("first_shortlist")).alias(
                "bought_after_shortlist"
            ),
        )
        .withColumn("view_conversion", F.try_divide("bought_after_view", "viewed"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute daily active users, buyers and retention for cohorts defined by first active day.

    Events are aggregated to one row per user and day before any window runs, so bots do not cause skew.
    """
    day = F.col("day")
    cohort_day = F.col("cohort_day")
    dated_events = events.withColumn("day", clock.day_no(F.col("epoch_s")))
    user_days = dated_events.groupBy("user_id", day).agg(
        F.bool_or(is_purchase()).alias("bought")
    )
    counts = (
        user_days.withColumn(
            "cohort_day", F.min(day).over(Window.partitionBy("user_id"))
        )
        .groupBy(cohort_day, (day - cohort_day).alias("day_offset"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("bought").alias("buying_users"),
        )
    )
    # Every user is active on their first day, so the maximum daily count is the cohort size.
    cohort_users = (
        F.max("active_users").over(Window.partitionBy(cohort_day)).alias("cohort_users")
    )
    cohorts = counts.select(
        cohort_day, "day_offset", cohort_users, "active_users", "buying_users"
    )
    return cohorts.withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


def distinct_items(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``item_id`` values."""
    return df.select("item_id").dropna().distinct()


def build_item_index(events: DataFrame) -> DataFrame:
    """Assign each distinct item a zero-based ``position``, ordered by id."""
    numbered = scan_in_order(
        distinct_items(events), [], ["item_id"], totals={"nth": F.lit(1)}
    )
    return numbered.select("item_id", (F.col("nth") - 1).alias("position"))


def query_events_in_range(
    spark: SparkSession,
    behaviors: Sequence[str],
    first_s: int,
    last_s: int,
    view: str = LOG_VIEW,
) -> DataFrame:
    """Query ``view`` for events with the given behaviors between ``first_s`` and ``last_s``, inclusive.

    All values are bound as SQL parameters. Each behavior has its own parameter to allow predicate pushdown.
    """
    behavior_params = {
        f"behavior_{index}": behavior for index, behavior in enumerate(behaviors)
    }
    query = _EVENTS_IN_RANGE_SQL.format(
        behaviors=", ".join(f":{name}" for name in behavior_params) or "NULL"
    )
    return spark.sql(
        query,
        args={"view": view, "first_s": first_s, "last_s": last_s, **behavior_params},
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, one-based position and data type."""
    columns = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return create_local_df(
        df.sparkSession, columns, "column_name string, position int, data_type string"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the ``describe_columns`` fields plus each column's exact row, null and distinct counts, min and max."""

    def profile_column(position: int, field: StructField) -> DataFrame:
        value_counts = df.groupBy(df[field.name].alias("value")).count()
        return value_counts.agg(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.col("value").isNull(), F.col("count")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        )

    profiles = [
        profile_column(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return reduce(DataFrame.unionByName, profiles)
