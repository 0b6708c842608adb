"""Raw file ingestion helpers. Malformed lines are quarantined as part of the calling job's commit."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.behavior_csv import parse_and_materialize, read_behavior_files
from shoptrail.sources.lines import read_lines, read_new_files
from shoptrail.sources.page_tsv import read_page_files
from shoptrail.sources.store import Commit, Store

QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"

# Unique key of a page read from a file.
LINE_KEY = ("file_name", "line_no")


def ingest_events(commit: Commit, input_path: str) -> DataFrame:
    """Parse behavior files, quarantine malformed lines and return the valid events."""
    parsed = read_behavior_files(commit.store.spark, input_path)
    commit.replace(QUARANTINE, parsed.rejects)
    return parsed.events.select(*EVENT_SCHEMA.names)


def ingest_pages(
    commit: Commit, input_path: str, *, labeled: bool, quarantine: str = QUARANTINE
) -> DataFrame:
    """Parse page files and return the valid pages. Headers are also quarantined, so every line is accounted for."""
    parsed = read_page_files(commit.store.spark, input_path, labeled=labeled)
    commit.replace(quarantine, parsed.rejects)
    return parsed.pages


def merge_new_files(
    store: Store,
    input_path: str,
    table: str,
    merge_fn: Callable[[DataFrame, Commit], None],
) -> None:
    """Merge events from unprocessed behavior files into a table exactly once, using ``merge_fn``.

    File names are recorded in the same commit as the merged data, which makes the load idempotent:
    resubmitting a file, whether by mistake or after an interrupted run, is a no-op.
    """
    if not store.has_table(table):
        raise FileNotFoundError(
            f"create the table {table!r} in {store.root} before merging files into it"
        )
    if store.has_table(LOADED_FILES):
        lines = read_new_files(store.spark, input_path, store.read(LOADED_FILES))
    else:
        lines = read_lines(store.spark, input_path)
    parsed = parse_and_materialize(lines)
    if parsed.lines.isEmpty():
        return
    with store.commit("merge") as commit:
        commit.append(LOADED_FILES, parsed.files)
        commit.append(QUARANTINE, parsed.rejects)
        merge_fn(parsed.events, commit)
