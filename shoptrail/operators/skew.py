"""Skew-aware joins and row expansion.

A price-scraping bot, a voucher or a very large file can account for a third of a table. Adaptive
query execution (AQE) only splits a skewed key when both join inputs come directly from a shuffle.
That does not hold when one side is an aggregate of the other, which is the usual case here.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.workspace import materialize

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1 / MAX_HOT_KEYS of the rows
# and is treated as a regular key.
MAX_HOT_KEYS = 10_000

_SAMPLE_ROWS_PER_HOT_KEY = 100
_SALT_BUCKETS_AT_THRESHOLD = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys that are too frequent for one task, each with its number of salt buckets (``_parts``)."""

    keys: list[str]
    table: DataFrame | None

    def __bool__(self) -> bool:
        return self.table is not None

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows."""
        table = F.broadcast(self.table)
        return df.join(table, self.keys, "left_semi"), df.join(
            table, self.keys, "left_anti"
        )

    @property
    def dealt_keys(self) -> list[str]:
        """The join keys for the results of ``deal`` and ``copy``, including the salt column if any key is hot."""
        return [*self.keys, "_part"] if self else self.keys

    def deal(self, df: DataFrame) -> DataFrame:
        """Salt ``df``, distributing each hot key's rows across its salt buckets."""
        # The partition id distinguishes duplicate rows and, unlike a random salt, is stable across task retries.
        return self._with_part(
            df,
            lambda num_buckets: F.pmod(
                F.hash(F.spark_partition_id(), *df.columns), num_buckets
            ),
        )

    def deal_by(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Salt like ``deal``, but keep a key's rows with equal values in ``columns`` in the same bucket."""
        return self._with_part(
            df, lambda num_buckets: F.pmod(F.hash(*columns), num_buckets)
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows to all of its salt buckets."""
        return self._with_part(lookup, each_below)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Salt ``df`` and join it to the replicated lookup, using ``tasks`` partitions if given."""
        salted = self.deal(df)
        replicated = self.copy(lookup)
        join_keys = self.dealt_keys
        if tasks:
            salted = salted.repartition(tasks, *join_keys)
            replicated = replicated.repartition(tasks, *join_keys)
        return salted.join(replicated, join_keys, how).drop("_part")

    def _with_part(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if not self:
            return df
        salt = salt_fn(F.coalesce("_parts", F.lit(1))).alias("_part")
        return df.join(F.broadcast(self.table), self.keys, "left").select(
            *df.columns, salt
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate the hot keys from a sample. The estimate only affects the plan; every row is still processed."""
    spark = df.sparkSession
    threshold = settings.hot_key_rows(spark)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    skew_ratio = F.col("count") / (fraction * threshold)
    num_buckets = F.least(
        F.ceil(skew_ratio * _SALT_BUCKETS_AT_THRESHOLD),
        F.lit(4 * settings.shuffle_partitions(spark)),
    )
    hot_key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .filter(skew_ratio >= 1)
        .select(*keys, "count", num_buckets.cast("int").alias("_parts"))
    )
    table = largest(hot_key_counts, "count", MAX_HOT_KEYS)
    return HotKeys(list(keys), None if table is None else table.drop("count"))


def largest(df: DataFrame, order_by: Column | str, limit: int) -> DataFrame | None:
    """Collect the top ``limit`` rows into a DataFrame that is safe to broadcast, or return None if there are none."""
    top_rows = df.orderBy(F.desc(order_by)).limit(limit).toArrow()
    return df.sparkSession.createDataFrame(top_rows) if top_rows.num_rows else None


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is broadcast if it is
    within the session's broadcast threshold; otherwise hot keys are salted. ``df`` may be read twice,
    so it should be a scan or cheap to compute, unless its ``hot`` keys are given. ``tasks`` is the
    number of partitions for a shuffle join.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return (find_hot_keys(df, keys) if hot is None else hot).join(
        df, lookup, how, tasks
    )


def semi_join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``. Either side may be skewed."""
    return join_skewed(
        left, materialize_if_large(right.select(*keys).distinct()), keys, "left_semi"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= settings.broadcast_threshold_bytes(
        df.sparkSession
    )


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup estimated to be too large to broadcast, so its actual size determines the join strategy.

    The optimizer assumes that an aggregate or a filter is as large as its input.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies as ``copy_no``.

    A row's copies are generated in chunks of bounded size that are distributed across tasks.
    """
    spark = df.sparkSession
    chunk_size = max(1, settings.hot_key_rows(spark) // _SALT_BUCKETS_AT_THRESHOLD)
    chunk_start = F.col("_first")
    total = F.col(count_col)
    chunks = df.filter(total > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), total, F.lit(chunk_size)))
    )
    return (
        chunks.repartition(settings.shuffle_partitions(spark), *chunks.columns)
        .withColumn(
            "copy_no",
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + (chunk_size - 1), total))
            ),
        )
        .drop("_first")
    )


def each_below(count: Column) -> Column:
    """Explode into one row per integer from 0 to ``count - 1``. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0), count - 1))
