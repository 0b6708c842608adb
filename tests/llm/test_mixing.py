from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import plans
from shoptrail.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from shoptrail.llm.mixing import MixConfig, mix_sources, plan_mix
from shoptrail.workspace import create_local_df
from tests.llm.support import (
    random_words,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, collect_row_counts

ROWS = [
    (
        i,
        ("hot", "hot", "rare", None)[i % 4],
        "\n ".join(random_words(i, 1 + 7 * i % 90)),
    )
    for i in range(200)
]
RECIPE = MixConfig(
    {"hot": 2, "rare": 3, None: 5},
    volume=1.25,
    max_repeats=2,
    block_words=4,
    shard_documents=16,
)


def make_documents_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, source string, text string")


@settings(max_examples=200)
@given(
    seats=st.integers(0, 60),
    claims=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), max_size=6),
)
def test_sainte_lague_matches_sequential_allocation(seats, claims):
    allocated = [0] * len(claims)
    for _ in range(seats):
        quotients = [
            (Fraction(votes, 2 * allocated[i] + 1), -i)
            for i, (votes, cap) in enumerate(claims)
            if votes and allocated[i] < cap
        ]
        if quotients:
            allocated[-max(quotients)[1]] += 1
    assert (
        allocate_sainte_lague(
            seats, [votes for votes, _ in claims], [cap for _, cap in claims]
        )
        == allocated
    )


def test_capped_shares_redistribute_excess():
    assert allocate_capped_shares(100, [5, 2, 1, 1, 0], [10, 40, 99, 99, 99]) == [
        10,
        40,
        25,
        25,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [3, 0]) == [3, 0]


def test_source_mix_query_meets_targets(spark, medium_tables):
    sizes = Counter()
    for doc in read_table_rows(medium_tables, "documents"):
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))
    }, {}
    while weights:
        rate = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if rate * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: rate * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    plan = plans.source_mix(spark, medium_tables).toPandas()
    by_source = plan.groupby("source")
    assert (
        by_source["size"].sum().to_dict()
        == by_source.source_size.min().to_dict()
        == sizes
    )
    assert by_source.target.min().to_dict() == pytest.approx(targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, abs=16)
    assert plan.doc_id.is_unique and plan.taken.between(0, 2 * plan["size"]).all()


def test_mix_matches_plan_regardless_of_partitioning(spark, as_if_large):
    docs_df = with_clashing_columns(make_documents_df(spark, ROWS))
    plan_df = plan_mix(docs_df, RECIPE)
    mixed_df = mix_sources(docs_df.repartition(5), RECIPE)
    word_counts = Counter()
    for row in mixed_df.collect():
        assert row.text in ROWS[row.doc_id][2]
        word_counts[row.doc_id] += len(split_words(row.text))
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows(plan_df.where("taken > 0"), word_counts.items(), "doc_id", "taken")
    assert collect_row_counts(plan_df, "doc_id", "taken") != collect_row_counts(
        plan_mix(docs_df, replace(RECIPE, seed=1)), "doc_id", "taken"
    )


def test_whole_documents_mode_does_not_truncate(spark):
    config = replace(RECIPE, whole_documents=True)
    row_counts = collect_row_counts(mix_sources(make_documents_df(spark, ROWS), config))
    assert set(row_counts) <= set(ROWS) and set(row_counts.values()) == {1, 2}
    for row in (
        plan_mix(make_documents_df(spark, ROWS), config)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    ):
        assert row[2] == pytest.approx(row.target, rel=0.05)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \t"),
        *[(3, "a", "x y")] * 2,
        (None, "a", "w " * 300_000),
        (4, "unlisted", "x"),
        (5, "b", ""),
    ]
    plan_df = plan_mix(
        make_documents_df(spark, rows),
        MixConfig({"a": 1, "b": 1, "absent": 1}, volume=9, max_repeats=3),
    )
    assert_rows(
        plan_df,
        [(1, 0), (2, 0), (3, 6), (3, 6), (None, 900_000), (4, 0), (5, 0)],
        "doc_id",
        "taken",
    )
    assert (
        plan_mix(make_documents_df(spark, []), RECIPE).isEmpty()
        and mix_sources(make_documents_df(spark, []), RECIPE).isEmpty()
    )
