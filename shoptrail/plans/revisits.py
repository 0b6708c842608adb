"""Revisit analysis for the four weeks after a purchase, and purchase forecasting."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import purchase_forecast, revisit_batches
from shoptrail.jobs.behavior_report import write_report
from shoptrail.operators import revisits
from shoptrail.operators.activity import distinct_items
from shoptrail.plans.shared_sql import DELIVERED_CTE, revisits_cte
from shoptrail.sources.tables import behavior_log, item_watchlist, table_path
from shoptrail.workspace import scratch_path

# Midnight UTC on 2024-01-29 and 2024-02-05, both Mondays.
_FORECAST_CUTOFFS = (1_706_486_400, 1_707_091_200)


def _revisit_scores_cte(events_table: str, batch_no_expr: str = "0") -> str:
    return f"""{revisits_cte(events_table)},
    weighted AS (
        SELECT *, coalesce(buy_count / nullif(sum(buy_count) OVER batch, 0), 0) AS buy_share,
            coalesce(avg(revisit_count) FILTER (buy_count > 0) OVER batch, 0) + 0.001 AS mean
        FROM (SELECT *, {batch_no_expr} AS batch_no FROM revisits)
        WINDOW batch AS (PARTITION BY batch_no)),
    scores AS (
        SELECT *, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY batch_no)), 0), 0) AS score
        FROM (SELECT *, buy_share * abs(revisit_count - mean) AS raw FROM weighted))"""


def purchase_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, count the buyer's revisits to the item and compute the time to the first revisit."""
    return revisits.purchase_followups(behavior_log(spark, data_dir))


PURCHASE_FOLLOWUPS_SQL = """
    SELECT buy.user_id, buy.item_id, buy.epoch_s AS buy_s, count(later.epoch_s) AS followup_count,
        min(later.epoch_s) - buy.epoch_s AS first_delay_s
    FROM (SELECT *, row_number() OVER () AS buy_no FROM behavior_log WHERE behavior = 'buy') AS buy
    LEFT JOIN behavior_log AS later ON later.user_id = buy.user_id AND later.item_id = buy.item_id
        AND later.epoch_s > buy.epoch_s AND later.epoch_s <= buy.epoch_s + 2419200
    GROUP BY buy_no, buy.user_id, buy.item_id, buy.epoch_s"""


def item_revisit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by purchase share times absolute deviation from the mean revisit count, L2-normalized."""
    return revisits.revisit_scores(
        revisits.item_revisits(behavior_log(spark, data_dir))
    )


ITEM_REVISIT_SCORE_SQL = f"""
    WITH {_revisit_scores_cte("behavior_log")}
    SELECT item_id, buy_count, revisit_count, buy_share, score FROM scores"""


def watchlist_revisit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revisit scores for watchlist items, using only those items for the shares, mean and norm."""
    watchlist_items = distinct_items(item_watchlist(spark, data_dir))
    return revisits.revisit_scores(
        revisits.item_revisits(behavior_log(spark, data_dir), items=watchlist_items)
    )


WATCHLIST_REVISIT_SCORE_SQL = f"""
    WITH watched AS (
        SELECT * FROM (SELECT DISTINCT item_id FROM item_watchlist WHERE item_id IS NOT NULL)
        LEFT JOIN behavior_log USING (item_id)),
    {_revisit_scores_cte("watched")}
    SELECT item_id, buy_count, revisit_count, buy_share, score FROM scores"""


def revisit_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revisit scores in resumable batches of 100 items, normalizing each batch independently."""
    store = revisit_batches.score_batches(
        behavior_log(spark, data_dir), scratch_path(spark, "batches")
    )
    return store.read(revisit_batches.SCORES)


REVISIT_SCORE_BATCHES_SQL = f"""
    WITH {_revisit_scores_cte("behavior_log", "(row_number() OVER (ORDER BY item_id) - 1) // 100")}
    SELECT item_id, batch_no, buy_count, revisit_count, score FROM scores"""


def behavior_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for the behavior files and return its item revisit scores."""
    store = write_report(
        spark, table_path(data_dir, "behavior_lines"), scratch_path(spark, "report")
    )
    return store.read("item_scores").drop("buy_share")


BEHAVIOR_REPORT_JOB_SQL = f"""
    WITH {DELIVERED_CTE}, {_revisit_scores_cte("delivered")}
    SELECT item_id, buy_count, revisit_count, score FROM scores"""


def category_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count post-purchase revisits to any item in the purchased item's category."""
    return revisits.category_revisits(behavior_log(spark, data_dir))


CATEGORY_REVISITS_SQL = """
    WITH purchases AS (
        SELECT buy.category_id, count(later.epoch_s) AS pairs,
            count(*) FILTER (later.item_id <> buy.item_id) AS other_pairs
        FROM (SELECT *, row_number() OVER () AS buy_no FROM behavior_log WHERE behavior = 'buy') AS buy
        LEFT JOIN behavior_log AS later ON later.user_id = buy.user_id AND later.category_id = buy.category_id
            AND later.epoch_s > buy.epoch_s AND later.epoch_s <= buy.epoch_s + 2419200
        GROUP BY buy_no, buy.category_id)
    SELECT category_id, count(pairs) AS buy_count, coalesce(sum(pairs), 0)::BIGINT AS revisit_count,
        coalesce(sum(other_pairs), 0)::BIGINT AS other_item_revisits,
        count(*) FILTER (pairs > 0) AS revisited_buys
    FROM (SELECT DISTINCT category_id FROM behavior_log WHERE category_id IS NOT NULL)
    LEFT JOIN purchases USING (category_id)
    GROUP BY category_id"""


def purchase_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability per recent user-item pair for the log's final week, training on the prior week."""
    output_path = scratch_path(spark, "forecast")
    store = purchase_forecast.forecast_purchases(
        behavior_log(spark, data_dir), output_path, *_FORECAST_CUTOFFS
    )
    return store.read(purchase_forecast.FORECAST)
