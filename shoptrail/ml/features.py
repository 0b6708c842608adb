"""Page features: the one-hot encoded category, followed by the numeric measures.

The feature pipeline is a standard ``PipelineModel``. It is saved as the first stages of every page
model, so new pages are always encoded with the category index and scaler fitted during training.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ordering import scan_in_order
from shoptrail.schemas import MEASURES, UNKNOWN

_CATEGORY_EXPR = f"coalesce(category, '{UNKNOWN}')"
_INDICATOR_EXPR = f"concat('category=', {_CATEGORY_EXPR})"


def judged(pages: DataFrame) -> DataFrame:
    """Return the pages labeled 0 or 1."""
    return pages.filter(F.col("label").isin(0, 1))


def build_category_index(pages: DataFrame) -> DataFrame:
    """Return each category with its one-hot index, assigned in code point order, and its page count."""
    counts = pages.groupBy(F.expr(_CATEGORY_EXPR).alias("category")).agg(
        F.count("*").alias("page_count")
    )
    indexed = scan_in_order(counts, [], ["category"], totals={"nth": F.lit(1)})
    return indexed.select(
        "category", (F.col("nth") - 1).cast("int").alias("category_index"), "page_count"
    )


def fit_preparation(pages: DataFrame, *, standardize: bool = False) -> PipelineModel:
    """Fit the feature pipeline that adds a ``features`` vector to pages.

    Null categories map to ``UNKNOWN``, and unseen categories are encoded as all zeros. Null or
    non-finite measures are imputed with 0. With ``standardize``, each feature is centered and divided
    by its sample standard deviation; constant features become 0.
    """
    imputed_exprs = {
        f"{name}_or_zero": f"if(abs({name}) < double('inf'), {name}, 0)"
        for name in MEASURES
    }
    projection = ", ".join(
        f"{expr} AS {name}"
        for name, expr in {"indicator": _INDICATOR_EXPR, **imputed_exprs}.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        StringIndexerModel.from_labels(
            _indicators(pages), "indicator", "indicator_slot", "keep"
        ),
        # dropLast removes the extra index that the indexer adds for unseen categories.
        OneHotEncoder(inputCol="indicator_slot", outputCol="indicators", dropLast=True),
        VectorAssembler(
            inputCols=["indicators", *imputed_exprs],
            outputCol="unscaled" if standardize else "features",
        ),
    ]
    if standardize:
        stages.append(
            StandardScaler(
                inputCol="unscaled", outputCol="features", withMean=True, withStd=True
            )
        )
    return Pipeline(stages=stages).fit(pages)


def feature_names(model: PipelineModel) -> list[str]:
    """Return the feature names, in vector order, of a feature pipeline or a model that starts with one."""
    indexer = next(
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    return [*indexer.labels, *MEASURES]


def list_features(
    feature_pipeline: PipelineModel, pages: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one ``(*keep_columns, slot, value, feature)`` row per page and feature, including zeros."""
    exploded = F.posexplode(vector_to_array(F.col("features"))).alias("slot", "value")
    feature_name = F.get(F.lit(feature_names(feature_pipeline)), "slot")
    return (
        feature_pipeline.transform(pages)
        .select(*keep_columns, exploded)
        .withColumn("feature", feature_name)
    )


def _indicators(pages: DataFrame) -> list[str]:
    indicator_rows = pages.selectExpr(_INDICATOR_EXPR).distinct().collect()
    if not indicator_rows:
        raise ValueError("there are no pages to fit features on")
    return sorted(row[0] for row in indicator_rows)
