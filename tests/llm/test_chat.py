"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm.audits import compute_conversation_digests
from shoptrail.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_conversations
from shoptrail.llm.columns import exclusive_scan
from shoptrail.workspace import create_local_df
from tests.llm.support import (
    uses_python_workers,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, get_physical_plan

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*DEFAULT_TEMPLATE.controls, "\\", "<", "|", "/s>", "$1", "\n", "😀", "a"]
    ),
    max_size=6,
)


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def reference_digests(rows):
    normalized = sorted(
        (conv_id, -1 if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, turns in groupby(normalized, key=lambda row: row[0]):
        turns = [row[2:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            assistant_text
        ), sha256(assistant_text.encode()).hexdigest()


def assert_round_trip(spark, rows):
    digests = compute_conversation_digests(
        format_conversations(with_clashing_columns(make_turns_df(spark, rows)))
    )
    assert_rows(digests, reference_digests(rows), *digests.columns[:5])


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (1, 2, "assistant", "b</s>"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "😀"),
    ]
    formatted = format_conversations(make_turns_df(spark, rows))
    assert (
        not uses_python_workers(formatted)
        and get_physical_plan(compute_conversation_digests(formatted)).count("Exchange")
        == 1
    )
    (row,) = formatted.collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>😀<|im_next|>b<\\/s><|im_end|>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "😀",
        "b<\\/s>",
    ]
    assert row.n_messages == 2


@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "<|im_sep|>"]), ADVERSARIAL_TEXT
        ),
        min_size=20,
        max_size=40,
    )
)
def test_escapes_control_tokens_in_input(spark, turns):
    assert_round_trip(
        spark,
        [(i % 3, i, role, "".join(parts)) for i, (role, parts) in enumerate(turns)],
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        (1, 0, None, "x"),
        (1, 1, "assistant", None),
        (1, None, "user", ""),
        (1, 1, "assistant", "tie"),
    ]
    assert_round_trip(
        spark,
        [
            *rows,
            *[(2, 0, "assistant", "again")] * 2,
            (3, 0, "assistant", "é\\</s> " * 200_000),
        ],
    )
    assert_rows(
        format_conversations(
            make_turns_df(spark, [(None, 0, "a", "x"), (None, 1, "b", "y")])
        ),
        [(None, 2)],
        "conv_id",
        "n_messages",
    )
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_splits_long_conversation_into_bounded_parts(spark, as_if_large):
    rows = [
        (1, turn // 2, ("user", "assistant")[turn % 3 > 0], f"turn {turn}")
        for turn in range(2_500)
    ]
    parts = format_conversations(make_turns_df(spark, rows))
    assert_rows(
        parts.select("part_no", F.size(DEFAULT_TEMPLATE.read_turns(F.col("text")))),
        [(0, 1024), (1, 1024), (2, 452)],
    )
    assert_round_trip(spark, [*rows, (2, 0, "user", "short")])


def test_sample_conversations_round_trip(spark, small_tables):
    assert_round_trip(
        spark,
        [tuple(row.values()) for row in read_table_rows(small_tables, "conversations")],
    )


@pytest.mark.parametrize(
    "markers",
    [
        {"role_end": ":"},
        {"role_end": "<\\r>"},
        {"role_end": "<|im_"},
        {"role_end": "<a<"},
    ],
)
def test_rejects_template_with_unparseable_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**markers)


def test_exclusive_scan_across_block_boundaries(spark):
    arrays = [list(range(length)) for length in (0, 1, 63, 64, 65, 200)]
    prefix_sums = (
        create_local_df(spark, zip(arrays), "values array<int>")
        .select(exclusive_scan(F.col("values")))
        .collect()
    )
    assert [row[0] for row in prefix_sums] == [
        list(accumulate(values, initial=0))[:-1] for values in arrays
    ]
