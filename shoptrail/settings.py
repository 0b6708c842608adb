"""Session settings for parallelism and skew handling. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.shoptrail.hotKeyRows"
TILE_ITEMS = "spark.shoptrail.tileItems"
CONCURRENT_FITS = "spark.shoptrail.concurrentFits"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a hot key across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def tile_items(spark: SparkSession) -> int:
    """Return the item count threshold for splitting a user's item pairs across tasks."""
    return int(spark.conf.get(TILE_ITEMS, "1024"))


def concurrent_fits(spark: SparkSession, bytes_per_fit: int = 1) -> int:
    """Return the number of models to fit concurrently. By default, they may use up to half of the driver heap."""
    max_fits_in_heap = spark._jvm.Runtime.getRuntime().maxMemory() // (
        2 * bytes_per_fit
    )
    return int(spark.conf.get(CONCURRENT_FITS, str(min(8, max(1, max_fits_in_heap)))))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used by steps whose output is much larger than their input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """The most that may be broadcast, ``spark.sql.autoBroadcastJoinThreshold``, in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
