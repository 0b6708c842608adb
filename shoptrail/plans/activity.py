"""Summary statistics, column profiles and per-user counts for the event log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import user_counts
from shoptrail.operators import activity, estimates, splits
from shoptrail.plans.shared_sql import BEHAVIOR_COUNT_EXPRS, COMBINED_CTE, DAY_NO_EXPR
from shoptrail.schemas import CART, EVENT_SCHEMA, PURCHASE
from shoptrail.sources.tables import behavior_log, table_path
from shoptrail.workspace import scratch_path

# The first and last second of 2024-01-19 UTC.
_REPORT_DAY = (1_705_622_400, 1_705_708_799)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's row count, distinct user and item counts, and time range."""
    return activity.table_counts(behavior_log(spark, data_dir))


TABLE_COUNTS_SQL = """
    SELECT count(*) AS row_count, count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count,
        min(epoch_s) AS first_s, max(epoch_s) AS last_s
    FROM behavior_log"""


def behavior_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column in the event log's Parquet schema: type, null count, distinct count, min and max."""
    return activity.profile_columns(
        spark.read.parquet(table_path(data_dir, "behavior_log"))
    )


BEHAVIOR_SCHEMA_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count,
        min({field.name})::VARCHAR AS min_value, max({field.name})::VARCHAR AS max_value
    FROM behavior_log""" for position, field in enumerate(EVENT_SCHEMA, start=1))


def behavior_sql_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one day's purchases and cart adds with parameterized SQL on a temp view of the event log."""
    behavior_log(spark, data_dir).createOrReplaceTempView(activity.LOG_VIEW)
    return activity.query_events_in_range(spark, [PURCHASE, CART], *_REPORT_DAY)


BEHAVIOR_SQL_RANGE_QUERY_SQL = """
    SELECT user_id, item_id, behavior AS action, epoch_s, epoch_s - 1705622400 AS offset_s
    FROM behavior_log
    WHERE behavior IN ('buy', 'cart') AND epoch_s BETWEEN 1705622400 AND 1705708799"""


def user_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, purchases, cart adds and favorites per user."""
    return activity.user_behavior_counts(behavior_log(spark, data_dir))


USER_BEHAVIOR_COUNTS_SQL = (
    f"SELECT user_id, {BEHAVIOR_COUNT_EXPRS} FROM behavior_log GROUP BY user_id"
)


def user_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user counts from the event log, upsert counts from the behavior files and return the table."""
    output_path = scratch_path(spark, "user-counts")
    user_counts.create_user_counts(behavior_log(spark, data_dir), output_path)
    store = user_counts.merge_user_counts(
        spark, table_path(data_dir, "behavior_lines"), output_path
    )
    return store.read(user_counts.USER_COUNTS)


USER_COUNTS_UPSERT_SQL = f"""
    WITH {COMBINED_CTE}
    SELECT user_id, {BEHAVIOR_COUNT_EXPRS},
        CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new AND behavior IN ('pv', 'buy', 'cart', 'fav')) THEN 'updated'
            ELSE 'unchanged' END AS change
    FROM combined
    GROUP BY user_id"""


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's conversion funnel over user-item pairs: view, cart add or favorite, purchase."""
    return activity.category_funnel(behavior_log(spark, data_dir))


CATEGORY_FUNNEL_SQL = """
    SELECT category_id,
        count(DISTINCT journey) FILTER (step = 'pv') AS viewed,
        count(DISTINCT journey) FILTER (step IN ('cart', 'fav')) AS shortlisted,
        count(DISTINCT journey) FILTER (step = 'buy') AS bought,
        count(DISTINCT journey) FILTER (step = 'pv' AND later_step IN ('cart', 'fav')) AS shortlisted_after_view,
        count(DISTINCT journey) FILTER (step = 'pv' AND later_step = 'buy') AS bought_after_view,
        count(DISTINCT journey) FILTER (step IN ('cart', 'fav') AND later_step = 'buy') AS bought_after_shortlist,
        bought_after_view / nullif(viewed, 0) AS view_conversion
    FROM (
        SELECT category_id, (user_id, item_id) AS journey, earlier.behavior AS step, later.behavior AS later_step
        FROM behavior_log AS earlier JOIN behavior_log AS later USING (category_id, user_id, item_id)
        WHERE later.epoch_s >= earlier.epoch_s)
    GROUP BY category_id"""


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contiguous, deterministic index to the distinct items."""
    return activity.build_item_index(behavior_log(spark, data_dir))


ITEM_INDEX_SQL = """
    SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS position FROM behavior_log GROUP BY item_id"""


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of users and items."""
    return estimates.estimate_daily_reach(behavior_log(spark, data_dir))


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the event log into subsets of 20%, 60% and 20%."""
    return splits.weighted_split(behavior_log(spark, data_dir), (0.2, 0.6, 0.2))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and buyer counts by day for each daily cohort of new users."""
    return activity.cohort_retention(behavior_log(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    WITH cohorts AS (SELECT user_id, min({DAY_NO_EXPR}) AS cohort_day FROM behavior_log GROUP BY user_id)
    SELECT cohort_day, {DAY_NO_EXPR} - cohort_day AS day_offset, cohort_users, count(DISTINCT user_id) AS active_users,
        count(DISTINCT user_id) FILTER (behavior = 'buy') AS buying_users, active_users / cohort_users AS retention
    FROM behavior_log JOIN cohorts USING (user_id)
    JOIN (SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY cohort_day) USING (cohort_day)
    GROUP BY cohort_day, day_offset, cohort_users"""
