import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import plans
from shoptrail.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from shoptrail.llm.rule_ensemble import Condition, RuleEnsemble, parse_tree_paths
from shoptrail.workspace import create_local_df
from tests.llm.support import (
    documents,
    random_words,
    uses_python_workers,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, pairwise_auc, get_physical_plan

UPPERCASE_PENALTY_MODEL = RuleEnsemble(
    2.0, {(Condition("capital_share", True, 0.5), Condition("words", True, 1.0)): -5.0}
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_quality_query_is_accurate_on_held_out_documents(spark, medium_tables):
    scores = {
        row.doc_id: row for row in plans.quality_scores(spark, medium_tables).collect()
    }
    assert len(scores) == len(read_table_rows(medium_tables, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        (scores[row["doc_id"]], row["quality"])
        for row in read_table_rows(medium_tables, "labels")
        if scores[row["doc_id"]].held_out
    ]
    assert np.mean([row.predicted == label for row, label in held_out]) >= 0.96
    assert (
        pairwise_auc(
            [row.score for row, _ in held_out], [label for _, label in held_out]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs_df = documents(spark, dict.fromkeys(range(30), "text"))
    labels_df = docs_df.select(
        "doc_id", (~plans.is_held_out()).cast("int").alias("quality")
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    train_count = docs_df.filter(~plans.is_held_out()).count()
    assert train_count < 30 and plans.train_quality_model(
        docs_df, str(tmp_path)
    ) == RuleEnsemble(math.log(train_count + 1), {})


def test_fit_on_edge_case_rows_is_sparse_and_deterministic(spark):
    texts = {i: " ".join(random_words(i, 30 + i)) for i in range(60)}
    rows = [(i, text.upper() if i % 3 == 0 else text) for i, text in texts.items()]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, rows[1], (60, None), (None, "no id")])
    )
    labels_df = make_labels_df(
        spark,
        [
            *((i, int(i % 3 > 0)) for i in range(61)),
            (1, 1),
            (2, None),
            (4, 7),
            (99, 0),
            (None, 1),
        ],
    )
    model = fit_quality_model(docs_df, with_clashing_columns(labels_df))
    assert 0 < len(model.weights) < 20 and "capital_share" in model.describe()[0]
    assert model == fit_quality_model(docs_df.repartition(3), labels_df)
    assert_rows(
        drop_low_quality(docs_df.filter("doc_id < 5"), model),
        [(1,), (1,), (2,), (4,)],
        "doc_id",
    )


@pytest.mark.parametrize(
    ("labelled", "max_examples", "odds"), [(0, 9, 1), (5, 9, 6), (5, 2, 3)]
)
def test_fit_falls_back_to_smoothed_prior_without_both_classes(
    spark, labelled, max_examples, odds
):
    docs_df = documents(spark, dict.fromkeys(range(5), "same"))
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(labelled)])
    assert fit_quality_model(docs_df, labels_df, max_examples) == RuleEnsemble(
        math.log(odds), {}
    )


def test_rules_compile_to_native_expression_over_full_text(spark):
    docs_df = with_clashing_columns(
        documents(
            spark,
            {
                1: "LOUD WORDS",
                2: "LOUD",
                3: None,
                4: "",
                5: "calm " * 50_000 + "LOUD " * 150_000,
            },
        )
    )
    scored_df = score_quality(docs_df, UPPERCASE_PENALTY_MODEL)
    low = 1 / (1 + math.exp(3))
    high = 1 / (1 + math.exp(-2))
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [low, high, high, high, low]
    )
    assert not uses_python_workers(scored_df) and "Exchange" not in get_physical_plan(
        scored_df
    )
    assert_rows(
        drop_low_quality(docs_df, UPPERCASE_PENALTY_MODEL),
        [(2, "score"), (3, "score"), (4, "score")],
        "doc_id",
        "score",
    )
    assert score_quality(documents(spark, []), UPPERCASE_PENALTY_MODEL).isEmpty()


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, {1: "Égal go go #12.\n\nÉgal go go #12."})
    (stats,) = docs_df.select(text_statistics(F.col("text"))).first()
    assert tuple(stats) == pytest.approx(
        (
            8,
            4,
            4,
            3 / 8,
            math.log(4, 9),
            1 / 2,
            1 / 4,
            1 / 2,
            2 / 32,
            4 / 32,
            2 / 32,
            2 / 32,
        )
    )


def test_parses_each_tree_path_into_a_rule():
    branches = [
        "  If (feature 0 <= 5.0)",
        "   If (feature 0 <= 1.0E-4)",
        "   Else (feature 0 > 1.0E-4)",
        "  Else (feature 0 > 5.0)",
    ]
    rules = [
        " and ".join(map(str, rule))
        for rule in parse_tree_paths("\n    Predict: 0.0\n".join(branches), ["x"])
    ]
    assert rules == ["x <= 5", "x <= 0.0001", "x <= 5 and x > 0.0001", "x > 5"]
