"""Test helpers for building small inputs and comparing results."""

import os
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shoptrail import files, settings
from shoptrail.schemas import EVENT_SCHEMA, MEASURES, PAGE_SCHEMA
from shoptrail.workspace import create_local_df

# Monday 2024-01-01, 00:00 UTC.
BASE_EPOCH_S = 1_704_067_200
SECONDS_PER_DAY = 86_400

# Force small inputs through the code paths for large, skewed data: salted joins, sharding and tiling.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    settings.HOT_KEY_ROWS: "16",
    settings.TILE_ITEMS: "6",
}

PAGE_HEADER = "\t".join(
    f'"{name}"'
    for name in ("url", "page_id", "snippet", "category", *MEASURES, "label")
)


def make_events_df(spark, events):
    """Build an events DataFrame from ``(user, item, behavior, seconds after BASE_EPOCH_S)`` tuples.

    Each item's category is ``item // 10``.
    """
    rows = [
        (user, item, item // 10, behavior, BASE_EPOCH_S + offset)
        for user, item, behavior, offset in events
    ]
    return create_local_df(spark, rows, EVENT_SCHEMA.toDDL())


def make_event_csv_lines(events):
    """Format the event tuples accepted by ``make_events_df`` as CSV lines."""
    return [
        f"{user},{item},{item // 10},{behavior},{BASE_EPOCH_S + offset}"
        for user, item, behavior, offset in events
    ]


def make_pages_df(spark, pages):
    """Build a pages DataFrame from ``(category, {measure: value}, label)`` tuples.

    Page IDs start at 0, and unspecified measures are null.
    """
    rows = [
        (
            page_id,
            f"https://shop.example/{page_id}",
            None,
            category,
            *map(measures.get, MEASURES),
            label,
        )
        for page_id, (category, measures, label) in enumerate(pages)
    ]
    return create_local_df(spark, rows, PAGE_SCHEMA.toDDL())


def make_page_line(
    category="cooking",
    label="1",
    snippet="text",
    url="https://shop.example/a",
    **measures,
):
    """Build a quoted TSV line for a page file. Pass ``label=None`` for an unlabeled page to classify."""
    fields = [
        url,
        "7",
        snippet,
        category,
        *(measures.get(name, "1") for name in MEASURES),
    ]
    return "\t".join(
        f'"{field}"' for field in (fields if label is None else [*fields, label])
    )


def write_input_file(directory, name, lines, at=None):
    """Write a text file and return ``directory``. If ``at`` is given, set the mtime to ``BASE_EPOCH_S + at``."""
    path = Path(directory) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    if at is not None:
        os.utime(path, (BASE_EPOCH_S + at, BASE_EPOCH_S + at))
    return str(directory)


def collect_row_counts(df, *columns):
    """Collect rows into a Counter of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows(df, expected, *columns):
    assert collect_row_counts(df, *columns) == Counter(expected)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df, query, data_dir):
    actual, expected = (
        df.toArrow(),
        connect_duckdb(data_dir).sql(query).to_arrow_table(),
    )
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows > 0
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-8, atol=1e-11, err_msg=name
        )


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at_commit(*, after=False):
    """Inject a failure just before (or ``after``) the first commit marker is written, and expect the block to raise."""
    write_text = files.write_text

    def fail_on_commit_marker(spark, path, text):
        is_marker = "/_commits/" in path
        if after or not is_marker:
            write_text(spark, path, text)
        if is_marker:
            raise OSError("stopped on purpose")

    with mock.patch.object(files, "write_text", fail_on_commit_marker), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def task_totals(spark):
    """Yield a Counter that is populated with the block's Spark task metrics on exit.

    The keys are ``shuffled`` (shuffle write bytes), ``returned`` (result bytes), ``read`` (input records) and
    ``rows_per_task`` (the highest per-stage average of shuffle records read per task).
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            totals.update(
                shuffled=attempt.shuffleWriteBytes(), returned=attempt.resultSize()
            )
            totals.update(read=attempt.inputRecords())
            rows_per_task = attempt.shuffleReadRecords() / max(attempt.numTasks(), 1)
            totals["rows_per_task"] = max(totals["rows_per_task"], rows_per_task)
