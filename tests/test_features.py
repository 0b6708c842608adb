import pytest

from shoptrail.ml import features
from shoptrail.schemas import MEASURES
from tests.support import make_pages_df


def vectors(preprocessor, pages_df):
    return [
        row.features.toArray().tolist()
        for row in preprocessor.transform(pages_df).orderBy("page_id").collect()
    ]


def test_one_hot_encodes_known_categories_and_zeroes_unseen_ones(spark):
    preprocessor = features.fit_preparation(
        make_pages_df(spark, [("b", {}, 0), ("a", {}, 1), (None, {}, 1)])
    )
    assert features.feature_names(preprocessor) == [
        "category=?",
        "category=a",
        "category=b",
        *MEASURES,
    ]
    pages_df = make_pages_df(
        spark,
        [
            ("b", {"word_count": 7.0}, 1),
            ("?", {}, 1),
            ("B", {"word_count": float("nan")}, 1),
        ],
    )
    assert [vector[:5] for vector in vectors(preprocessor, pages_df)] == [
        [0, 0, 1, 0, 7],
        [1, 0, 0, 0, 0],
        [0] * 5,
    ]


def test_scaling_uses_sample_stddev_and_zeroes_constant_features(spark):
    pages_df = make_pages_df(
        spark,
        [
            ("a", {"topic_confidence": 0.1, "word_count": count}, 0)
            for count in (1.0, 2.0, 3.0)
        ],
    )
    scaled = vectors(features.fit_preparation(pages_df, standardize=True), pages_df)
    assert [vector[:3] for vector in scaled] == [[0, 0, -1], [0, 0, 0], [0, 0, 1]]


def test_single_page_scales_to_zeros(spark):
    pages_df = make_pages_df(spark, [("a", {"word_count": 5.0}, 0)])
    assert vectors(features.fit_preparation(pages_df, standardize=True), pages_df) == [
        [0] * 13
    ]


def test_encodes_high_cardinality_categories(spark):
    pages_df = make_pages_df(spark, [(f"{i:05d}", {}, 0) for i in range(10_001)])
    (last_vector,) = vectors(
        features.fit_preparation(pages_df), pages_df.filter("page_id = 10000")
    )
    assert last_vector == [0] * 10_000 + [1] + [0] * len(MEASURES)
