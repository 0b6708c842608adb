"""Feature engineering and classifier evaluation for pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import finite_or_zero
from shoptrail.jobs.intake import LINE_KEY
from shoptrail.jobs.page_models import write_splits
from shoptrail.ml import evaluation, features
from shoptrail.ml.linear import LinearRule
from shoptrail.plans.shared_sql import (
    LABELED_PAGES_CTE,
    features_sql,
    parsed_pages_cte,
    scaled_features_sql,
)
from shoptrail.schemas import MEASURES
from shoptrail.sources.page_tsv import read_page_files
from shoptrail.sources.tables import labeled_pages, table_path
from shoptrail.workspace import scratch_path

# Heuristic baseline: lists and recipes tend to be evergreen; pages with dates, bylines or match-day content do not.
EVERGREEN_BASELINE = LinearRule(
    intercept=0.125,
    measures={"list_entries": 0.125, "date_mentions": -0.25, "has_byline": -0.5},
    categories={"cooking": 1.0, "matchday": -1.0},
)


def _load_labeled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.judged(labeled_pages(spark, data_dir))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an index to each category in the labeled pages."""
    return features.build_category_index(_load_labeled_pages(spark, data_dir))


CATEGORY_DICTIONARY_SQL = f"""
    WITH {LABELED_PAGES_CTE}
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_index, count(*) AS page_count
    FROM judged
    GROUP BY category"""


def page_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled page's feature vector, one row per feature."""
    pages = _load_labeled_pages(spark, data_dir)
    feature_rows = features.list_features(
        features.fit_preparation(pages), pages, ["page_id", "label"]
    )
    return feature_rows.select("page_id", "feature", "slot", "value", "label")


PAGE_FEATURE_VECTORS_SQL = f"""
    WITH {LABELED_PAGES_CTE}
    SELECT page_id, feature, slot, value, label FROM ({features_sql("judged", "judged")})"""


def page_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled page's standardized features, one row per feature."""
    pages = _load_labeled_pages(spark, data_dir)
    preprocessor = features.fit_preparation(pages, standardize=True)
    feature_rows = features.list_features(preprocessor, pages, ["page_id", "label"])
    return feature_rows.select("page_id", "feature", "value", "label")


PAGE_STANDARDIZED_FEATURES_SQL = f"""
    WITH {LABELED_PAGES_CTE}
    SELECT page_id, feature, value, label FROM ({scaled_features_sql("judged", "judged")})"""


def new_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and scale new pages with a preprocessor fitted on the training files."""
    training_pages = read_page_files(
        spark, table_path(data_dir, "page_lines"), labeled=True
    ).pages
    new_pages = read_page_files(
        spark, table_path(data_dir, "new_page_lines"), labeled=False
    ).pages
    preprocessor = features.fit_preparation(training_pages, standardize=True)
    return features.list_features(preprocessor, new_pages, LINE_KEY).select(
        *LINE_KEY, "feature", "value"
    )


NEW_PAGE_FEATURES_SQL = f"""
    WITH {parsed_pages_cte("page_lines", 17)}, {parsed_pages_cte("new_page_lines", 16)},
    examples AS (
        SELECT fields[4] AS category, numbers[5:16] AS measures FROM page_lines_parsed WHERE reason IS NULL),
    arrivals AS (
        SELECT file_name, line_no, fields[4] AS category, numbers[5:16] AS measures
        FROM new_page_lines_parsed WHERE reason IS NULL)
    SELECT file_name, line_no, feature, value FROM ({scaled_features_sql("arrivals", "examples")})"""


def page_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, test and validation splits and return each labeled page with its split and split size."""
    splits = write_splits(
        labeled_pages(spark, data_dir), scratch_path(spark, "splits")
    ).read("splits")
    split_sizes = splits.groupBy("split").agg(F.count("*").alias("split_size"))
    return splits.join(F.broadcast(split_sizes), "split").select(
        *splits.columns, "split_size"
    )


def linear_page_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's margin, probability and predicted class for each page."""
    scored = EVERGREEN_BASELINE.score(labeled_pages(spark, data_dir))
    return scored.select("page_id", "margin", "probability", "prediction", "class_name")


_MARGINS_CTE = f"""{LABELED_PAGES_CTE},
    margins AS (
        SELECT page_id, label,
            0.125 + 0.125 * measures[7] - 0.25 * measures[6] - 0.5 * measures[9]
                + CASE category WHEN 'cooking' THEN 1 WHEN 'matchday' THEN -1 ELSE 0 END AS margin,
            (margin > 0)::INT AS prediction
        FROM cleaned)"""

LINEAR_PAGE_SCORES_SQL = f"""
    WITH {_MARGINS_CTE}
    SELECT page_id, margin, 1 / (1 + exp(-margin)) AS probability, prediction,
        if(prediction = 1, 'evergreen', 'ephemeral') AS class_name
    FROM margins"""

# ROC AUC from the mean ranks of the positives (the Mann-Whitney statistic).
_AUC_FROM_RANKS_EXPR = """(avg(mean_rank) FILTER (label = 1) - (count(*) FILTER (label = 1) + 1) / 2)
    / nullif(count(*) FILTER (label = 0), 0)"""


def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline model's confusion matrix and ROC AUC metrics on the labeled pages."""
    return evaluation.evaluate(
        EVERGREEN_BASELINE.score(_load_labeled_pages(spark, data_dir)), "margin"
    )


CLASSIFIER_EVALUATION_SQL = f"""
    WITH {_MARGINS_CTE}
    SELECT count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        {_AUC_FROM_RANKS_EXPR} AS auc,
        (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc_hard
    FROM (
        SELECT *, (rank() OVER (ORDER BY margin) + count(*) OVER (ORDER BY margin)) / 2 AS mean_rank
        FROM margins WHERE label IN (0, 1))"""


def measure_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by univariate ROC AUC."""
    return evaluation.rank_measures(_load_labeled_pages(spark, data_dir), MEASURES)


MEASURE_AUC_SQL = f"""
    WITH {LABELED_PAGES_CTE},
    scores AS (SELECT label, unnest({list(MEASURES)}) AS measure, unnest(measures) AS score FROM judged),
    ranked AS (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
        FROM scores
        WINDOW ascending AS (PARTITION BY measure ORDER BY score))
    SELECT measure, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        {_AUC_FROM_RANKS_EXPR} AS auc,
        row_number() OVER (ORDER BY auc DESC NULLS LAST, list_position({list(MEASURES)}, measure))::INT AS rank
    FROM (SELECT unnest({list(MEASURES)}) AS measure) LEFT JOIN ranked USING (measure)
    GROUP BY measure"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for low `markup_share` as a predictor of evergreen pages."""
    return evaluation.roc_curve(
        _load_labeled_pages(spark, data_dir), finite_or_zero(F.col("markup_share"))
    )


ROC_CURVE_SQL = f"""
    WITH {LABELED_PAGES_CTE}
    SELECT DISTINCT dense_rank() OVER ascending AS point_no, measures[5] AS threshold,
        count(*) FILTER (label = 1) OVER ascending AS tp,
        count(*) FILTER (label = 0) OVER ascending AS fp,
        tp / nullif(count(*) FILTER (label = 1) OVER (), 0) AS tpr,
        fp / nullif(count(*) FILTER (label = 0) OVER (), 0) AS fpr
    FROM judged
    WINDOW ascending AS (ORDER BY measures[5])"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline model's predicted probability with the observed evergreen rate in ten bins."""
    bins = evaluation.calibration(
        EVERGREEN_BASELINE.score(_load_labeled_pages(spark, data_dir))
    )
    return bins.withColumnsRenamed(
        {"examples": "page_count", "positives": "evergreen_count"}
    )


SCORE_CALIBRATION_SQL = f"""
    WITH {_MARGINS_CTE},
    banded AS (
        SELECT label, 1 / (1 + exp(-margin)) AS probability, least(floor(10 * probability), 9)::INT AS band
        FROM margins WHERE label IN (0, 1))
    SELECT band, count(label) AS page_count, count(*) FILTER (label = 1) AS evergreen_count,
        avg(probability) AS mean_probability, avg(label) AS observed_share
    FROM (SELECT range::INT AS band FROM range(10)) LEFT JOIN banded USING (band)
    GROUP BY band"""
