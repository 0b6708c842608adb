"""Read input files as one row per line of text.

Two input formats are supported:

* a folder of text files, where a file's modification time is its delivery time;
* a line archive: a Parquet table ``(file_name, line_no, delivered_at, line)`` at a path that ends
  in ``.parquet``.

Both are scanned as ``(file_name, place, delivered_at, line)``. Text files are identified by their path
relative to the input folder, so identical names in different subfolders do not collide. ``place`` is the
sort key within a file. Large text files are read in parallel splits, so line numbers are only available
after ``assign_line_numbers`` has counted the rows in each split.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shoptrail import files
from shoptrail.operators.ordering import top_per_group
from shoptrail.operators.skew import join_skewed
from shoptrail.schemas import LINE_SCHEMA
from shoptrail.workspace import materialize

_FILE_PATH_COLUMN = "_metadata.file_path"
_MOST_NAMED_FILES = 10_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files currently at ``path`` as a batch."""
    return scan_lines(spark.read, path)


def read_new_files(spark: SparkSession, path: str, known: DataFrame) -> DataFrame:
    """Read the lines of files at ``path`` whose ``file_name`` is not in ``known``.

    If there are few enough new text files for an ``isin`` filter, known files are pruned from the scan, so
    processed files can stay in the input folder.
    """
    if not _is_archive(path):
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        all_files = listing.select(
            _file_name_column(spark, path), F.col(_FILE_PATH_COLUMN).alias("uri")
        )
        new_uris = [
            row.uri
            for row in all_files.join(known, "file_name", "left_anti").take(
                _MOST_NAMED_FILES + 1
            )
        ]
        if len(new_uris) <= _MOST_NAMED_FILES:
            return _read_text_lines(
                spark.read, path, F.col(_FILE_PATH_COLUMN).isin(new_uris)
            )
    return join_skewed(
        read_lines(spark, path), known.select("file_name"), ["file_name"], "left_anti"
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines at ``path`` with a batch or streaming reader."""
    if _is_archive(path):
        return (
            reader.schema(LINE_SCHEMA)
            .parquet(path)
            .withColumnRenamed("line_no", "place")
        )
    return _read_text_lines(reader, path, F.lit(True))


def add_split_order(lines: DataFrame) -> DataFrame:
    """Add the row order within each split to ``place``. For streams, this must be called per micro-batch."""
    if _has_line_numbers(lines):
        return lines
    return lines.withColumn(
        "place", F.col("place").withField("row", F.monotonically_increasing_id())
    )


def assign_line_numbers(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` (one per input line) and convert ``place`` to ``line_no``."""
    materialized = materialize(rows)
    if _has_line_numbers(materialized):
        return materialized.withColumnRenamed("place", "line_no")
    with_positions = materialized.withColumns(
        {"_split": F.col("place.split"), "_row": F.col("place.row")}
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_split")
    )
    offsets = (
        with_positions.groupBy("file_name", "_split")
        .agg(F.count("*").alias("_lines"), F.max("_row").alias("_last_row"))
        .select(
            "file_name",
            "_split",
            (cumulative_lines - F.col("_last_row")).alias("_offset"),
        )
    )
    return (
        with_positions.join(offsets, ["file_name", "_split"], "left")
        .withColumn("line_no", F.col("_row") + F.col("_offset"))
        .drop("place", "_split", "_row", "_offset")
    )


def first_lines(lines: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` lines of each file as ``(file_name, position, line)``."""
    top_lines = top_per_group(lines, ["file_name"], ["place"], count)
    return top_lines.select("file_name", F.col("rank").alias("position"), "line")


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _file_name_column(spark: SparkSession, path: str) -> Column:
    prefix_pattern = (
        rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{files.folder_depth(spark, path)}}}/"
    )
    relative_path = F.regexp_replace(_FILE_PATH_COLUMN, prefix_pattern, "")
    # Escape plus signs: they are literal in a URI, but url_decode would convert them to spaces.
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, path: str, file_filter: Column
) -> DataFrame:
    raw_lines = reader.text(path, recursiveFileLookup=True).filter(file_filter)
    # Clear the column metadata so Spark's hidden file metadata fields can be stored as regular columns.
    lines = raw_lines.select(
        _file_name_column(raw_lines.sparkSession, path),
        F.struct(F.col("_metadata.file_block_start").alias("split", metadata={})).alias(
            "place"
        ),
        F.col("_metadata.file_modification_time").alias("delivered_at", metadata={}),
        F.col("value").alias("line"),
    )
    return lines if lines.isStreaming else add_split_order(lines)


def _has_line_numbers(lines: DataFrame) -> bool:
    return not isinstance(lines.schema["place"].dataType, StructType)
