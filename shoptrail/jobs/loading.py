"""Load raw files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.intake import LINE_KEY, QUARANTINE, ingest_events, ingest_pages
from shoptrail.operators.skew import join_skewed
from shoptrail.sources.behavior_csv import read_behavior_files
from shoptrail.sources.page_tsv import HEADER, read_page_files
from shoptrail.sources.store import Store


class TooManyRejectsError(ValueError):
    """Raised when a load has more than ``max_rejects`` malformed lines. Nothing is committed."""


def load_behavior(
    spark: SparkSession, input_path: str, output: str, max_rejects: int | None = None
) -> Store:
    """Load behavior files, quarantining malformed lines.

    Writes every line, with its file name, to either ``events`` or ``quarantine``. The whole load fails
    if more than ``max_rejects`` lines are malformed.
    """
    store = Store(spark, output)
    parsed = read_behavior_files(spark, input_path)
    _check_reject_limit(parsed.rejects, max_rejects)
    with store.commit() as commit:
        commit.replace("events", parsed.events)
        commit.replace(QUARANTINE, parsed.rejects)
    return store


def load_behavior_strictly(spark: SparkSession, input_path: str, output: str) -> Store:
    """Load behavior files, rejecting any file that contains a malformed line.

    Writes ``events`` (from valid files only), ``quarantine`` (the malformed lines) and a ``manifest``
    with the load status of each file.
    """
    store = Store(spark, output)
    parsed = read_behavior_files(spark, input_path)
    with store.commit() as commit:
        commit.replace(QUARANTINE, parsed.rejects)
        reject_stats = (
            commit.read_back(QUARANTINE)
            .groupBy("file_name")
            .agg(
                F.count("*").alias("bad_lines"),
                F.min("line_no").alias("first_bad_line_no"),
            )
        )
        commit.replace(
            "events",
            join_skewed(parsed.events, reject_stats, ["file_name"], "left_anti"),
        )
        loaded_counts = (
            commit.read_back("events")
            .groupBy("file_name")
            .agg(F.count("*").alias("loaded_rows"))
        )
        manifest = (
            parsed.files.join(reject_stats, "file_name", "left")
            .join(loaded_counts, "file_name", "left")
            .fillna(0, ["bad_lines", "loaded_rows"])
            .withColumn(
                "status", F.when(F.col("bad_lines") == 0, "loaded").otherwise("refused")
            )
            .select(
                "file_name",
                "line_count",
                "bad_lines",
                "first_bad_line_no",
                "status",
                "loaded_rows",
            )
        )
        commit.replace("manifest", manifest)
    return store


def load_pages(
    spark: SparkSession,
    input_path: str,
    output: str,
    labeled: bool = True,
    max_rejects: int | None = None,
) -> Store:
    """Load page files, quarantining headers and malformed lines.

    Writes every line to either ``pages`` or ``quarantine``. The whole load fails if more than
    ``max_rejects`` lines are malformed, excluding headers.
    """
    store = Store(spark, output)
    parsed = read_page_files(spark, input_path, labeled=labeled)
    _check_reject_limit(parsed.rejects.filter(F.col("reason") != HEADER), max_rejects)
    with store.commit() as commit:
        commit.replace("pages", parsed.pages)
        commit.replace(QUARANTINE, parsed.rejects)
    return store


def audit_behavior(spark: SparkSession, input_path: str, output: str) -> Store:
    """Validate behavior files without loading them. Writes only ``quarantine``."""
    store = Store(spark, output)
    with store.commit() as commit:
        ingest_events(commit, input_path)
    return store


def audit_pages(
    spark: SparkSession, input_path: str, output: str, labeled: bool = True
) -> Store:
    """Validate page files without loading them. Writes only ``quarantine``."""
    store = Store(spark, output)
    with store.commit() as commit:
        ingest_pages(commit, input_path, labeled=labeled)
    return store


def _check_reject_limit(rejects: DataFrame, max_rejects: int | None) -> None:
    if max_rejects is not None and (count := rejects.count()) > max_rejects:
        first = rejects.orderBy(*LINE_KEY).first()
        raise TooManyRejectsError(
            f"{count} malformed, first {first.file_name} line {first.line_no}: {first.reason}"
        )
