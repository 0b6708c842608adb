"""Split a pages table, then fit and compare classifiers on it."""

from pyspark.sql import DataFrame

from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.ml.families import MODEL_FAMILIES, compare_model_families
from shoptrail.ml.features import judged
from shoptrail.ml.training import score
from shoptrail.operators.splits import TRAIN, only, split_examples
from shoptrail.sources.store import Store

PAGE_KEY = ("page_id",)


def split_pages(pages: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the labeled pages with a ``split`` column. Assignments are stable as the table grows."""
    return split_examples(judged(pages), PAGE_KEY, seed)


def write_splits(pages: DataFrame, output: str, seed: int = DEFAULT_SEED) -> Store:
    """Assign labeled pages to train, test and validation sets. Writes ``splits``, partitioned by split."""
    store = Store(pages.sparkSession, output)
    with store.commit() as commit:
        commit.replace(
            "splits",
            split_pages(pages, seed).select(*PAGE_KEY, "label", "split"),
            ["split"],
        )
    return store


def fit_page_model(
    pages: DataFrame, output: str, family: str = "forest", seed: int = DEFAULT_SEED
) -> Store:
    """Fit a tree, forest or logistic model on the training split and score all labeled pages.

    Writes the ``model`` (including its feature pipeline) and ``scores``.
    """
    store = Store(pages.sparkSession, output)
    examples = split_pages(pages, seed)
    model = MODEL_FAMILIES[family].fit(examples, only(examples, TRAIN), PAGE_KEY)
    with store.commit() as commit:
        commit.save_model(model)
        scores = score(model, examples).select(
            *PAGE_KEY, "label", "split", "probability", "prediction"
        )
        commit.replace("scores", scores)
    return store


def compare_page_models(
    pages: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> Store:
    """Fit tree, forest and logistic models on the same split. Writes ``comparison`` and the best ``model``."""
    store = Store(pages.sparkSession, output)
    comparison, best_model = compare_model_families(split_pages(pages, seed), PAGE_KEY)
    with store.commit() as commit:
        commit.replace("comparison", comparison)
        commit.save_model(best_model)
    return store
