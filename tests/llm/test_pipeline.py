from collections import Counter

import pytest

import corpus_pipeline
from shoptrail.llm.plans import read_table
from shoptrail.workspace import materialize, create_local_df
from tests.llm.support import read_table_rows, with_clashing_columns

COPY = 10**6
NEAR_COPY = 10**6 + 1
JUNK = 10**6 + 2


@pytest.fixture(scope="module")
def original(small_tables):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(small_tables, "labels")
        if row["quality"] == 1
    }
    return max(
        (
            doc
            for doc in read_table_rows(small_tables, "documents")
            if doc["doc_id"] in high_quality_ids
        ),
        key=lambda doc: doc["n_chars"],
    )


@pytest.fixture(scope="module")
def stages(spark, small_tables, original):
    """Return the input (the sample plus synthetic duplicate, low-quality and edge-case rows) and each stage's output."""
    text = original["text"]
    docs_df = read_table(spark, small_tables, "documents")
    synthetic_rows = [
        (COPY, text.replace("\n", " \n", 1), "en", "src0", None),
        (NEAR_COPY, f"{text} The end.", None, None, None),
        (JUNK, "BUY!! NOW!! " * 100_000, "en", "src1", None),
        (JUNK + 1, None, None, None, None),
        (None, "", "en", "src2", 0),
        tuple(original.values()),
    ]
    results = [
        with_clashing_columns(
            docs_df.union(
                create_local_df(spark, synthetic_rows, docs_df.schema.toDDL())
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], small_tables)))
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_intermediate_stages_return_subset_of_input_rows(stages):
    for input_df, output_df in zip(stages, stages[1:-1]):
        assert output_df.dtypes == input_df.dtypes and set(output_df.collect()) < set(
            input_df.collect()
        )


def test_each_stage_takes_effect(stages, original, small_tables):
    _, filtered, exact_deduped, near_deduped, mixed, _ = map(ids, stages)
    assert JUNK not in filtered and filtered[COPY] and filtered[original["doc_id"]] == 2
    assert all(
        row["doc_id"] in filtered
        for row in read_table_rows(small_tables, "labels")
        if row["quality"] == 1
    )
    assert (
        COPY not in exact_deduped
        and exact_deduped[NEAR_COPY]
        and set(exact_deduped.values()) == {1}
    )
    assert NEAR_COPY not in near_deduped and near_deduped[original["doc_id"]]
    assert set(mixed.values()) == {1, 2}
    assert ids(stages[-1].where("start = 0")) == mixed


def test_pipeline_outputs_packed_sequences(spark, small_tables):
    pieces = corpus_pipeline.run(spark, small_tables).toPandas()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert (pieces.input_ids.map(len) == pieces.length).all()
    assert sequence_lengths.max() <= 2048 and (sequence_lengths < 2032).sum() <= 1


def test_handles_empty_input(spark, small_tables):
    docs_df = read_table(spark, small_tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_tables))
    assert docs_df.isEmpty()
