"""Map, filter, split, group and rank an integer dataset with columns ``(id, x)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.draws import DEFAULT_SEED
from shoptrail.operators.ordering import scan_in_order, top_overall
from shoptrail.operators.skew import repeat_rows
from shoptrail.operators.splits import weighted_split

# The batch job splits the data three ways, unions the first and last splits, and ranks the union's extreme values.
SPLIT_WEIGHTS = (0.2, 0.6, 0.2)
UNION_SPLITS = (0, 2)
NUM_SMALLEST = 1_500
NUM_LARGEST = 3_000


def annotate_values(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Annotate each row with derived values, filter flags, its group, its split and a union membership flag."""
    x = F.col("x")
    annotated = df.select(
        "id",
        x,
        (x * 2).alias("doubled"),
        (x + 100).alias("shifted"),
        (x < 50).alias("below_50"),
        (x.between(20, 69) | (x > 90)).alias("in_band"),
        _remainder_group(),
    )
    with_split = weighted_split(annotated, SPLIT_WEIGHTS, ["id"], seed)
    return with_split.withColumn("in_union", F.col("split_no").isin(*UNION_SPLITS))


def rank_union(
    annotated: DataFrame,
    num_smallest: int = NUM_SMALLEST,
    num_largest: int = NUM_LARGEST,
) -> DataFrame:
    """Add ``low_rank`` and ``high_rank`` for the union's smallest and largest values, breaking ties by lowest id."""
    union = annotated.filter("in_union").select("id", "x")
    low_ranks = top_overall(union, ["x", "id"], num_smallest).select(
        "id", F.col("rank").alias("low_rank")
    )
    high_ranks = top_overall(union, [F.desc("x"), "id"], num_largest).select(
        "id", F.col("rank").alias("high_rank")
    )
    return annotated.join(F.broadcast(low_ranks), "id", "left").join(
        F.broadcast(high_ranks), "id", "left"
    )


def count_values(annotated: DataFrame) -> DataFrame:
    """Return one row with the total count and the counts for values below 50, each split and the union."""
    return annotated.agg(
        F.count("*").alias("total"),
        F.count_if("below_50").alias("below_50"),
        *(
            F.count_if(F.col("split_no") == split_no).alias(f"split_{split_no}")
            for split_no in range(len(SPLIT_WEIGHTS))
        ),
        F.count_if("in_union").alias("in_union"),
    )


def sort_within_groups(df: DataFrame) -> DataFrame:
    """Return ``(group_name, position, x)``, numbering each group's values from 1 in ascending order.

    Uses a counting sort: only distinct values are sorted, then each is repeated by its count.
    """
    histogram = (
        df.groupBy("x")
        .agg(F.count("*").alias("copies"))
        .select(_remainder_group(), "*")
    )
    cumulative_counts = scan_in_order(
        histogram, ["group_name"], ["x"], totals={"through": F.col("copies")}
    )
    position = F.col("through") - F.col("copies") + F.col("copy_no")
    return repeat_rows(cumulative_counts, "copies").select(
        "group_name", position.alias("position"), "x"
    )


def find_extreme_values(
    df: DataFrame, num_smallest: int = NUM_SMALLEST, num_largest: int = NUM_LARGEST
) -> DataFrame:
    """Return ``(side, rank, x)`` for the smallest and largest values, including duplicates."""
    values = df.select("x")
    smallest = top_overall(values, ["x"], num_smallest).withColumn(
        "side", F.lit("smallest")
    )
    largest = top_overall(values, [F.desc("x")], num_largest).withColumn(
        "side", F.lit("largest")
    )
    return smallest.unionByName(largest).select("side", "rank", "x")


def _remainder_group() -> Column:
    return F.when(F.pmod("x", 3) == 1, "group1").otherwise("group2").alias("group_name")
