"""Standard page classifiers, their feature preparation, and model selection."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.ml.evaluation import hard_auc, outcome_counts
from shoptrail.ml.features import fit_preparation
from shoptrail.ml.linear import fit_converged
from shoptrail.ml.training import complete_model, fit_concurrently, score, training_rows
from shoptrail.ml.trees import decision_tree, random_forest
from shoptrail.operators.ordering import top_overall
from shoptrail.operators.splits import TEST, TRAIN, VALIDATION, only, split_sizes
from shoptrail.workspace import materialize


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type with fixed hyperparameters."""

    fit_prepared: Callable[[DataFrame], Transformer]
    standardize: bool = False

    def fit(
        self, pages: DataFrame, train: DataFrame, key_columns: Sequence[str]
    ) -> PipelineModel:
        """Fit the feature pipeline, which does not use labels, on ``pages`` and the classifier on ``train``."""
        feature_pipeline = fit_preparation(pages, standardize=self.standardize)
        with training_rows(feature_pipeline, train, key_columns) as prepared_df:
            return complete_model(feature_pipeline, self.fit_prepared(prepared_df))


MODEL_FAMILIES = {
    "tree": ModelFamily(
        lambda df: decision_tree("entropy", max_depth=5, max_bins=5).fit(df)
    ),
    "forest": ModelFamily(
        lambda df: random_forest("gini", max_depth=10, max_bins=50, num_trees=100).fit(
            df
        )
    ),
    "logistic": ModelFamily(fit_converged, standardize=True),
}


def compare_model_families(
    examples: DataFrame,
    key_columns: Sequence[str],
    families: Mapping[str, ModelFamily] = MODEL_FAMILIES,
) -> tuple[DataFrame, PipelineModel]:
    """Fit each family on the training split of ``examples`` and return a report and the best model.

    The best model has the highest validation ROC AUC, computed from 0/1 predictions, with ties going to
    the earlier family. Test AUC is not used for selection, so it serves as an independent check.
    """
    train = only(examples, TRAIN)
    held_out = examples.filter(F.col("split") != TRAIN)
    models = fit_concurrently(
        examples.sparkSession,
        lambda family: family.fit(examples, train, key_columns),
        families.values(),
    )
    sizes = split_sizes(examples).first().asDict()

    def evaluate_model(position: int, name: str) -> DataFrame:
        confusion_counts = (
            score(models[position], held_out).groupBy("split").agg(*outcome_counts())
        )
        return confusion_counts.agg(
            F.lit(position).alias("position"),
            F.lit(name).alias("model"),
            *(F.lit(size).cast("long").alias(column) for column, size in sizes.items()),
            *(
                F.max(F.when(F.col("split") == s, hard_auc())).alias(f"{s}_auc")
                for s in (VALIDATION, TEST)
            ),
        )

    results = reduce(
        DataFrame.unionByName,
        (evaluate_model(*family) for family in enumerate(families)),
    )
    ranked = top_overall(results, [F.desc("validation_auc"), "position"], len(families))
    report = materialize(ranked.withColumn("is_best", F.col("rank") == 1))
    return (
        report.drop("position", "rank"),
        models[report.filter("is_best").first()["position"]],
    )
