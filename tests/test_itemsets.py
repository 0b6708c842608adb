import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.jobs.itemsets import mine_itemsets
from shoptrail.operators import itemsets
from shoptrail.operators.baskets import basket_entries, list_baskets
from shoptrail.operators.sequences import frequent_sequences
from shoptrail.plans.baskets import approx_frequent_itemsets
from shoptrail.workspace import create_local_df
from tests.support import (
    SECONDS_PER_DAY,
    assert_rows,
    make_event_csv_lines,
    write_input_file,
    make_events_df,
)

# The page view sets the window origin, and the last purchase falls exactly on a window boundary.
EVENTS = [
    (1, 9, "pv", 0),
    (1, 10, "buy", 10),
    (1, 10, "fav", 20),
    (1, 2, "cart", SECONDS_PER_DAY - 1),
    (1, 3, "buy", SECONDS_PER_DAY),
]


def make_basket_items_df(spark, baskets):
    rows = [(user, 0, item) for user, basket in enumerate(baskets) for item in basket]
    return create_local_df(spark, rows, "user_id long, bucket long, item long")


def collect_itemset_frequencies(itemsets_df):
    return {tuple(row["items"]): row.freq for row in itemsets_df.collect()}


@pytest.mark.parametrize(
    ("options", "baskets"),
    [
        ({}, [(0, "2 10"), (1, "3")]),
        ({"keep_unfinished": False}, [(0, "2 10")]),
        ({"share_boundaries": True}, [(0, "2 3 10"), (1, "3")]),
        ({"item": "category_id"}, [(0, "0 1"), (1, "0")]),
    ],
)
def test_groups_baskets_by_time_window(spark, options, baskets):
    assert_rows(
        list_baskets(basket_entries(make_events_df(spark, EVENTS), **options)),
        baskets,
        "bucket",
        "basket",
    )


@given(
    baskets=st.lists(
        st.lists(st.integers(0, 7), min_size=1, max_size=8), min_size=6, max_size=20
    )
)
@example(baskets=[[1, 2, 3], [1, 2], [1, 3], [1], [4]])
@example(baskets=[[1], [2], [3], [4]])
@example(baskets=[])
def test_frequent_itemsets_match_brute_force(spark, baskets):
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 9)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = {
        subset: count
        for subset, count in subset_counts.items()
        if 10 * count >= 3 * len(baskets)
    }
    assert (
        collect_itemset_frequencies(
            itemsets.frequent_itemsets(make_basket_items_df(spark, baskets), 0.3)
        )
        == expected
    )


def test_min_support_threshold_is_inclusive(spark):
    baskets = [[1]] * 7 + [[2]] * 6 + [[item] for item in range(100, 187)]
    assert collect_itemset_frequencies(
        itemsets.frequent_itemsets(make_basket_items_df(spark, baskets), 0.07)
    ) == {(1,): 7}


def test_association_rules_require_min_confidence(spark):
    itemsets_df = itemsets.frequent_itemsets(
        make_basket_items_df(spark, [[1, 2], [1, 2], [1], [1], [1], [3], [3], [3]]),
        0.25,
    )
    (rule,) = itemsets.derive_association_rules(itemsets_df).collect()
    assert tuple(rule) == ([2], 1, 2, 1.0, pytest.approx(1.6))


def test_approx_itemsets_compute_support_over_all_baskets(spark, tmp_path):
    divisors = F.filter(
        F.lit([1, 2, 5, 400]), lambda divisor: F.col("id") % divisor == 0
    ).cast("array<long>")
    events_df = spark.range(600_000).select(
        F.col("id").alias("user_id"), F.explode(divisors).alias("item_id")
    )
    events_df.selectExpr("*", "'buy' AS behavior", "0L AS epoch_s").write.parquet(
        f"{tmp_path}/behavior_log.parquet"
    )
    expected_supports = {
        "1": 1.0,
        "2": 0.5,
        "1 2": 0.5,
        "5": 0.2,
        "1 5": 0.2,
        "2 5": 0.1,
        "1 2 5": 0.1,
    }
    assert_rows(
        approx_frequent_itemsets(spark, str(tmp_path)),
        expected_supports.items(),
        "itemset",
        "support",
    )


def test_mine_itemsets_applies_window_and_min_support(spark, tmp_path, output):
    events = [
        (1, 1, "buy", 0),
        (1, 2, "buy", 100),
        (2, 2, "fav", 150),
        (3, 3, "buy", 201),
        (3, 3, "pv", 299),
    ]
    store = mine_itemsets(
        spark,
        write_input_file(tmp_path / "in", "a.csv", make_event_csv_lines(events)),
        output,
        100,
        0.5,
    )
    assert [tuple(row) for row in store.read("itemsets").collect()] == [
        ([2], 3, 3, 1.0)
    ]


def test_recommendations_exclude_items_already_in_basket(spark):
    rules = [
        ([1], 3, 0.5),
        ([1, 2], 3, 0.9),
        ([2], 4, 0.9),
        ([2], 1, 0.7),
        ([2, 5], 6, 1.0),
    ]
    rules_df = create_local_df(
        spark, rules, "antecedent array<long>, consequent long, confidence double"
    )
    recommendations_df = itemsets.recommend_basket_items(
        make_basket_items_df(spark, [[1, 2, 2, 9], [1, 3], [9]]), rules_df
    )
    assert_rows(recommendations_df, [(0, 0, 3, 2, 0.9, 1), (0, 0, 4, 1, 0.9, 2)])


def test_frequent_sequences_match_brute_force(spark):
    rng = random.Random(0)
    histories = [
        sorted(
            (rng.randint(0, 4), rng.choice([1, 1, 2, 3]))
            for _ in range(rng.randint(1, 7))
        )
        for _ in range(30)
    ]
    support_counts = Counter()
    for history in histories:
        subsequences = (
            seq for length in range(1, 6) for seq in combinations(history, length)
        )
        support_counts.update(
            {
                tuple(item for _, item in seq)
                for seq in subsequences
                if len(dict(seq)) == len(seq)
            }
        )
    purchases = [
        (user, item, "buy", ts)
        for user, history in enumerate(histories)
        for ts, item in history
    ]
    actual = frequent_sequences(
        make_events_df(spark, [*purchases, (99, 1, "pv", 0)]),
        min_support=0.1,
        min_buyers=2,
    ).collect()
    expected = {
        items: (count, count / 30)
        for items, count in support_counts.items()
        if count >= 3
    }
    assert (
        max(map(len, expected)) > 2
        and {tuple(row[0]): row[1:] for row in actual} == expected
    )
    assert frequent_sequences(make_events_df(spark, [])).isEmpty()
