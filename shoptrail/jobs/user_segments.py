"""Cluster users into segments with similar shopping behavior."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behavior import COUNT_COLUMNS
from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.functions.numbers import sum_columns
from shoptrail.operators.sessions import session_features
from shoptrail.sources.store import Store
from shoptrail.workspace import materialize, create_local_df

FEATURE_COLUMNS = ("session_count", "total_duration_s", *COUNT_COLUMNS)
USERS = "users"

# K-means can converge to a poor local optimum, so keep the lowest-cost model of several runs.
_NUM_INITIALIZATIONS = 3


def segment_users(
    events: DataFrame, output: str, segments: int = 8, seed: int = DEFAULT_SEED
) -> Store:
    """Cluster users with k-means on their log-transformed, standardized session totals.

    Writes ``users`` (segment and distance to its centroid), ``segments`` (size and centroid),
    ``scaling`` (per-feature scaler statistics) and the ``model`` for assigning new users to segments.
    """
    spark = events.sparkSession
    agg_exprs = [
        F.count("*").alias("session_count"),
        F.sum("duration_s").alias("total_duration_s"),
        *sum_columns(COUNT_COLUMNS),
    ]
    users = materialize(session_features(events).groupBy("user_id").agg(*agg_exprs))
    model = _fit(users, segments, seed)
    scaler = model.stages[-2]
    predictions = model.transform(users).withColumn(
        "point", vector_to_array(F.col("features"))
    )
    centroid = F.array(*(F.avg(F.col("point")[i]) for i in range(len(FEATURE_COLUMNS))))
    squared_diffs = F.zip_with(
        "point", "mean", lambda value, center: (value - center) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    store = Store(spark, output)
    with store.commit() as commit:
        commit.save_model(model)
        scaling = zip(FEATURE_COLUMNS, scaler.mean.toArray(), scaler.std.toArray())
        commit.replace(
            "scaling",
            create_local_df(
                spark, scaling, "habit string, log_mean double, log_deviation double"
            ),
        )
        commit.replace(
            "segments",
            predictions.groupBy("segment").agg(
                F.count("*").alias("size"), centroid.alias("mean")
            ),
        )
        with_centroids = predictions.join(
            F.broadcast(commit.read_back("segments")), "segment"
        )
        commit.replace(
            USERS,
            with_centroids.select(
                *users.columns, "segment", distance.alias("distance")
            ),
        )
    return store


def _fit(users: DataFrame, segments: int, seed: int) -> PipelineModel:
    if users.isEmpty():
        raise ValueError("there are no sessions to segment users by")
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in FEATURE_COLUMNS)
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in FEATURE_COLUMNS],
            outputCol="logarithms",
        ),
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
    ]
    preprocessor = Pipeline(stages=stages).fit(users)
    features = preprocessor.transform(users)
    models = (
        KMeans(k=segments, predictionCol="segment", seed=seed + i).fit(features)
        for i in range(_NUM_INITIALIZATIONS)
    )
    return PipelineModel(
        [
            *preprocessor.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )
