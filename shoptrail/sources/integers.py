"""A generated table of random integers."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.draws import DEFAULT_SEED, uniform_int


def uniform_integers(
    spark: SparkSession,
    bound: int,
    other_bound: int,
    num_rows: int | None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``(id, x)`` rows with ids starting at 0 and ``x`` sampled uniformly between inclusive bounds.

    The bounds may be given in either order. The sign of ``num_rows`` is ignored, and ``None`` returns an
    empty DataFrame.
    """
    low, high = sorted((bound, other_bound))
    return spark.range(abs(num_rows or 0)).withColumn(
        "x", uniform_int(["id"], low, high, seed)
    )
