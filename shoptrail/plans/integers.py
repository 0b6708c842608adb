"""Generating, grouping and ranking an integer dataset."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.integer_batch import run_integer_batch
from shoptrail.operators import integers
from shoptrail.sources.integers import uniform_integers
from shoptrail.sources.tables import int_draws
from shoptrail.workspace import scratch_path


def uniform_int_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate uniform random integers from 1 to 100, matching the row count of `int_draws`."""
    return uniform_integers(spark, 100, 1, int_draws(spark, data_dir).count())


def integer_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job that maps, filters, groups, splits and ranks the integers."""
    return run_integer_batch(
        int_draws(spark, data_dir), scratch_path(spark, "integers")
    ).read("values")


def sorted_remainder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group integers by whether they equal 1 modulo 3, and sort each group in ascending order."""
    return integers.sort_within_groups(int_draws(spark, data_dir))


SORTED_REMAINDER_GROUPS_SQL = """
    SELECT group_name, row_number() OVER (PARTITION BY group_name ORDER BY x) AS position, x
    FROM (SELECT x, if(x % 3 IN (1, -2), 'group1', 'group2') AS group_name FROM int_draws)"""


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,500 smallest and 3,000 largest integers, including duplicates."""
    return integers.find_extreme_values(int_draws(spark, data_dir))


EXTREME_VALUES_SQL = """
    SELECT 'smallest' AS side, row_number() OVER (ORDER BY x)::INT AS rank, x FROM int_draws QUALIFY rank <= 1500
    UNION ALL
    SELECT 'largest', row_number() OVER (ORDER BY x DESC)::INT AS rank, x FROM int_draws QUALIFY rank <= 3000"""
