"""Readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored clickstream, one row per event."""
    return spark.read.schema(schemas.EVENT_SCHEMA).parquet(
        table_path(data_dir, "behavior_log")
    )


def item_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watchlist of items requested by analysts."""
    return spark.read.schema(schemas.WATCHLIST_SCHEMA).parquet(
        table_path(data_dir, "item_watchlist")
    )


def labeled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read web pages with their numeric features and labels, where available."""
    return spark.read.schema(schemas.PAGE_SCHEMA).parquet(
        table_path(data_dir, "labeled_pages")
    )


def int_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the integer samples. Ids are unique, but values may repeat."""
    return spark.read.schema(schemas.INT_DRAW_SCHEMA).parquet(
        table_path(data_dir, "int_draws")
    )


def read_line_archive(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read archived raw files, one row per line. ``delivered_at`` is null where it was not recorded."""
    return spark.read.schema(schemas.LINE_SCHEMA).parquet(
        table_path(data_dir, table_name)
    )
