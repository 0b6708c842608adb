import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm import audits, plans, tokens
from shoptrail.llm.packing import (
    OpenWindows,
    PackingConfig,
    Piece,
    pack_documents,
    pad_sequence,
)
from shoptrail.workspace import create_local_df
from tests.llm.support import documents, read_table_rows, with_clashing_columns

FRAGMENTS = st.sampled_from(
    [
        *" \t\n\x0b\x1c\x85\xa0.,!'<-09aZÉßÿİΣ\u0301中😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "the",
    ]
)


def read_tokenizer_file(name=plans.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def make_pieces(*lengths):
    return [
        Piece(doc_id, 0, length, np.zeros(length, np.int32))
        for doc_id, length in enumerate(lengths)
    ]


def window_layout(windows):
    return [[(piece.doc_id, len(piece.ids)) for piece in window] for window in windows]


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    encode = tokens.encoder(read_tokenizer_file(name))

    @settings(max_examples=1500)
    @given(
        st.one_of(st.lists(FRAGMENTS, max_size=12).map("".join), st.text(max_size=20))
    )
    def assert_token_ids_match(text):
        texts = [text, "", text.upper()]
        expected = [
            tokenizer.encode(variant, add_special_tokens=False).ids for variant in texts
        ]
        assert [ids.tolist() for ids in encode(pa.array(texts))] == expected

    assert_token_ids_match()


def test_packing_uses_best_fit_and_closes_fullest_window_first():
    windows = OpenWindows(capacity=10, limit=2, max_padding=1)
    closed = window_layout(windows.place_all(make_pieces(6, 7, 2, 8, 7, 24)))
    assert closed == [
        [(1, 7), (2, 2)],
        [(3, 8), (4, 2)],
        [(5, 10)],
        [(5, 10)],
        [(0, 6), (5, 4)],
    ]
    assert window_layout(windows.windows) == [[(4, 5)]]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 19), min_size=1, max_size=30))
def test_merge_leaves_at_most_one_underfilled_window(lengths):
    window_lengths = [
        sum(length for _, length in window)
        for window in window_layout(
            PackingConfig(1, 20, max_padding=2).merge(make_pieces(*lengths))
        )
    ]
    assert (
        sum(window_lengths) == sum(lengths)
        and max(window_lengths) <= 20
        and sum(length < 18 for length in window_lengths) <= 1
    )


def test_packing_query_places_each_token_once_with_bounded_padding(
    spark, medium_tables, ids_of
):
    pieces = plans.packed_pieces(spark, medium_tables).toPandas()
    by_document = dict(list(pieces.sort_values("start").groupby("doc_id")))
    for doc in read_table_rows(medium_tables, "documents"):
        ids, doc_pieces = np.array(ids_of(doc["text"]), "<u4"), by_document.pop(
            doc["doc_id"]
        )
        assert [*doc_pieces.start, len(ids)] == list(
            accumulate(doc_pieces.length, initial=0)
        ) and set(doc_pieces.doc_tokens) == {len(ids)}
        assert list(doc_pieces.ids_crc32) == [
            zlib.crc32(ids[start : start + length])
            for start, length in zip(doc_pieces.start, doc_pieces.length)
        ]
    assert not by_document
    by_offset = pieces.sort_values("offset")
    assert (
        by_offset.groupby("sequence_id").length.cumsum() - by_offset.length
        == by_offset.offset
    ).all()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and (sequence_lengths < 2048 - 16).sum() <= 1


def test_packs_edge_case_rows_when_partitions_exceed_merge_fan_in(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "said twice")] * 2,
        (None, "no id"),
        (4, "very long, " * 40_000),
        *((i, "x " * i) for i in range(5, 90)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).repartition(40)
    no_padding_config = PackingConfig(1, capacity=64, open_windows=2, max_padding=0)
    sequences = pack_documents(
        docs_df, plans.tokenizer_path(), no_padding_config
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(len(row.input_ids) != 64 for row in sequences) <= 2
    packed_tokens = [
        (piece.doc_id or 0, piece.start + i, row.input_ids[piece.offset + i])
        for row in sequences
        for piece in row.pieces
        for i in range(piece.length)
    ]
    assert sorted(packed_tokens) == sorted(
        (doc_id or 0, *token)
        for doc_id, text in rows
        for token in enumerate(ids_of(text))
    )


def test_handles_empty_input(spark):
    sequences_df = pack_documents(
        documents(spark, []), plans.tokenizer_path(), plans.PACKING_CONFIG
    )
    assert audits.list_packed_pieces(sequences_df).collect() == []


def test_power_of_two_lengths_are_not_padded(spark):
    sequences_df = create_local_df(
        spark, [([7] * length,) for length in (3, 4, 8)], "ids array<int>"
    )
    padded = [
        row[0] for row in sequences_df.select(pad_sequence(F.col("ids"), 8)).collect()
    ]
    assert padded == [[7] * 3 + [0] * 5, [7] * 4, [7] * 8]
