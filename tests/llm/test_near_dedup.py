import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import plans, shingles
from shoptrail.llm.chosen_path import ChosenPaths
from shoptrail.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    label_near_duplicates,
)
from tests.llm.support import (
    documents,
    random_words,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def brute_force_dedup(texts, width):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
        } - {()}
    component = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        is_candidate = (
            min_size and 5 * min_size >= 4 * max_size and b not in component[a]
        )
        if is_candidate and 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (
            min_size + max_size
        ):
            merged = component[a] | component[b]
            component |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(component[doc_id]),
            doc_id == min(component[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def mutate_words(words, num_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def sketch_texts(texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [text.encode() for text in texts]}
    )
    return next(shingles.sketch_batches([batch], 1))


def test_near_duplicates_query_matches_brute_force(spark, medium_tables):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(medium_tables, "documents")
    }
    assert_rows(plans.near_copies(spark, medium_tables), brute_force_dedup(texts, 2))


def test_handles_threshold_boundary_transitive_matches_and_extreme_lengths(spark):
    words = random_words(0, 400)
    long_doc = random_words(1, 150_000)
    texts = {
        **{10 + step: " ".join(words[8 * step : 8 * step + 100]) for step in range(12)},
        **{
            doc_id: " ".join(words[250 : 250 + length])
            for doc_id, length in ((1, 104), (2, 84))
        },
        **{
            doc_id: " ".join(reversed(words[250 : 250 + length]))
            for doc_id, length in ((3, 104), (4, 83))
        },
        **{
            -5: "Two\tWORDS",
            6: " two words\n",
            7: "twÖ words",
            8: "twö words",
            30: None,
            31: "",
            32: " \n",
        },
        **{
            40: " ".join(long_doc),
            41: " ".join(long_doc[9_000:]),
            42: " ".join(long_doc[:100_000] + random_words(2, 50_000)),
        },
    }
    expected = brute_force_dedup(texts, 5)
    assert {
        (2, 80, 1, False),
        (4, 79, 4, True),
        (21, 96, 10, False),
        (6, 1, -5, False),
    } <= set(expected)
    assert_rows(
        label_near_duplicates(with_clashing_columns(documents(spark, texts))), expected
    )


def test_skewed_nodes_do_not_miss_duplicates(spark):
    rng = random.Random(0)
    base = random_words(3, 120)
    passage = random_words(4, 80)
    variants = [mutate_words(base, rng.randint(1, 9), rng) for _ in range(400)]
    overlapping = [
        " ".join(passage + random_words(100 + i, rng.randint(8, 30)))
        for i in range(200)
    ]
    texts = dict(
        enumerate(rng.sample([*variants, *overlapping, *[" ".join(base)] * 200], 800))
    )
    assert_rows(
        label_near_duplicates(
            documents(spark, texts), SimilarityConfig(shingle_words=2, tile_rows=12)
        ),
        brute_force_dedup(texts, 2),
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "same text"),
        (1, "Same text"),
        (1, "Same text"),
        (None, "same text"),
        (3, None),
        (4, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df, [(doc_id, "kept") for doc_id in (1, None, 3, 4)], "doc_id", "kept"
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_pairs_at_threshold_meet_recall_target(percent):
    texts = [
        " ".join(f"{pair}-{word}" for word in range(length))
        for pair in range(2_000)
        for length in (100, percent)
    ]
    paths = ChosenPaths(percent)
    sketches = sketch_texts(texts)
    roots = sketches.append_column("node", pa.array(np.zeros(len(texts), np.int64)))
    nodes = (
        next(paths.branch_batches([roots], paths.trees))["node"]
        .to_numpy()
        .reshape(-1, 2, paths.trees)
    )
    assert (nodes[:, 0] == nodes[:, 1]).any(axis=1).mean() >= paths.recall


def test_dense_node_candidates_stay_within_budget():
    rng, base = random.Random(1), random_words(5, 200)
    members = sketch_texts([mutate_words(base, 1, rng) for _ in range(600)])
    for name, values in {
        "tile": [0] * 600,
        "node": [0] * 600,
        "label": [0, 1, 2] * 200,
    }.items():
        members = members.append_column(name, pa.array(values))
    (candidates,) = ChosenPaths().propose_batches(
        [members[:250], members[250:]], budget=4
    )
    assert candidates["label"].to_pylist() == [1] * 4 + [2] * 4
