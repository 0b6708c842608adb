"""Check that a hot key holding a third of all rows is distributed across tasks without changing results."""

from itertools import groupby, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.ordering import scan_in_order, top_per_group
from shoptrail.operators.pairs import join_by_user
from shoptrail.operators.skew import find_hot_keys, join_skewed, repeat_rows
from shoptrail.workspace import create_local_df
from tests.support import assert_rows, collect_row_counts, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def many_tasks(spark):
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield


@pytest.fixture
def skewed(spark, many_tasks):
    """Return 6,000 rows, a third of which are duplicates of a single row."""
    is_duplicate = F.col("id") % 3 == 0
    return spark.range(6_000, numPartitions=16).select(
        F.when(is_duplicate, 0).otherwise(F.col("id") % 1_000).alias("key"),
        F.when(is_duplicate, 0).otherwise(F.col("id")).alias("value"),
    )


def largest_task_share(df):
    row_counts = collect_row_counts(df.select(F.spark_partition_id(), F.struct("*")))
    partition_ids = [
        partition_id
        for (partition_id, _), count in row_counts.items()
        for _ in range(count)
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(1_200).select(
        (F.col("id") % 600).alias("key"), F.col("id").alias("found")
    )
    joined = join_skewed(skewed, lookup, ["key"], how)
    assert collect_row_counts(joined) == collect_row_counts(
        skewed.join(lookup, "key", how)
    )
    assert largest_task_share(joined) < 0.2


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    small_lookup, large_lookup = (
        spark.range(size).withColumnRenamed("id", "value") for size in (10, 100_000)
    )
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "1000",
        settings.HOT_KEY_ROWS: "1000000",
    }
    with settings.overridden(spark, thresholds):
        assert "Broadcast" in get_physical_plan(
            join_skewed(skewed, small_lookup, ["value"])
        )
        assert "Broadcast" not in get_physical_plan(
            join_skewed(skewed, large_lookup, ["value"])
        )


def test_duplicate_rows_are_numbered_across_partitions(skewed):
    numbered = scan_in_order(
        skewed, find_hot_keys(skewed, ["key"]), ["value"], totals={"nth": F.lit(1)}
    )
    duplicates = numbered.filter((F.col("key") == 0) & (F.col("value") == 0))
    assert_rows(duplicates, [(row_number,) for row_number in range(1, 2_001)], "nth")
    assert largest_task_share(numbered) < 0.2


@given(
    values=st.lists(st.none() | st.integers(-9, 9), min_size=60, max_size=90),
    few_groups=st.booleans(),
)
def test_sharded_scan_matches_sequential_scan_per_group(spark, values, few_groups):
    rows = [
        (max(0, position % 9 - 5), position, value)
        for position, value in enumerate(values)
    ]
    df = create_local_df(spark, rows, "key long, place long, value long")
    scanned = scan_in_order(
        df,
        ["key"] if few_groups else find_hot_keys(df, ["key"]),
        ["place"],
        totals={"total": F.zeroifnull("value")},
        previous={"previous": F.col("value")},
    )
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        total, previous = 0, None
        for key, position, value in group:
            total += value or 0
            expected.append((key, position, value, total, previous))
            previous = previous if value is None else value
    assert_rows(scanned, expected)


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["key"], ["value"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_repeat_rows_distributes_copies_across_partitions(spark, many_tasks):
    counts = {"none": 0, "one": 1, "many": 901}
    repeated = repeat_rows(
        create_local_df(spark, counts.items(), "name string, copies long"), "copies"
    )
    expected = [
        (name, copy_no)
        for name, copies in counts.items()
        for copy_no in range(1, copies + 1)
    ]
    assert_rows(repeated, expected, "name", "copy_no")
    assert largest_task_share(repeated) < 0.2


def test_join_by_user_distributes_high_degree_user_across_partitions(spark, many_tasks):
    left = [(1, item) for item in range(70)] + [(2, 1), (3, 1)]
    right = [(1, item) for item in range(45)] + [(2, 5), (4, 5)]
    joined = join_by_user(
        create_local_df(spark, left, "user_id long, item_id long"),
        create_local_df(spark, right, "user_id long, other_item_id long"),
    )
    assert_rows(
        joined,
        [
            (user, a, b)
            for (user, a), (other_user, b) in product(left, right)
            if user == other_user
        ],
    )
    assert largest_task_share(joined) < 0.2
