"""Train a classifier on labeled page files and classify new pages."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.intake import LINE_KEY, ingest_pages
from shoptrail.ml.families import MODEL_FAMILIES
from shoptrail.ml.training import score
from shoptrail.sources.store import Commit, Store

PREDICTIONS = "predictions"


def train_and_classify(
    spark: SparkSession, training_path: str, input_path: str, output: str
) -> Store:
    """Fit a random forest on labeled page files, then classify new pages as ephemeral or evergreen.

    Writes the outputs of both ``train_on_files`` and ``classify_files``.
    """
    store = Store(spark, output)
    with store.commit() as commit:
        _classify(commit, input_path, _train(commit, training_path, "forest"))
    return store


def train_on_files(
    spark: SparkSession, training_path: str, output: str, family: str = "forest"
) -> Store:
    """Fit a tree, forest or logistic model on all pages in the labeled files.

    Writes the ``model`` (including its feature pipeline) and ``training_quarantine``.
    """
    store = Store(spark, output)
    with store.commit() as commit:
        _train(commit, training_path, family)
    return store


def classify_files(
    spark: SparkSession, input_path: str, model_folder: str, output: str
) -> Store:
    """Classify the pages in new files using the model saved in ``model_folder``.

    Writes ``predictions`` and ``quarantine``.
    """
    store = Store(spark, output)
    with store.commit() as commit:
        _classify(commit, input_path, Store(spark, model_folder).load_model())
    return store


def predict(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """Return each page's file name, line number, URL, probability and predicted class."""
    return score(model, pages).select(
        *LINE_KEY, "url", "probability", "prediction", "class_name"
    )


def _train(commit: Commit, training_path: str, family: str) -> PipelineModel:
    examples = ingest_pages(
        commit, training_path, labeled=True, quarantine="training_quarantine"
    )
    model = MODEL_FAMILIES[family].fit(examples, examples, LINE_KEY)
    commit.save_model(model)
    return model


def _classify(commit: Commit, input_path: str, model: PipelineModel) -> None:
    commit.replace(
        PREDICTIONS, predict(model, ingest_pages(commit, input_path, labeled=False))
    )
