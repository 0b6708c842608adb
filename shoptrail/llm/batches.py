"""Size limit for the Arrow batches that carry text to Python workers."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from shoptrail import settings


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size within a ``with`` block, since a task needs several times that much memory."""
    return settings.overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    )
