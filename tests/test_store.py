from unittest import mock

import pytest

from shoptrail.sources import store as store_module
from shoptrail.sources.store import Store
from shoptrail.workspace import create_local_df
from tests.support import assert_rows, stopped_at_commit


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key long, value long")


def test_replace_supersedes_earlier_appends(store, pairs):
    for operation, row in [
        ("append", (1, 1)),
        ("replace", (2, 2)),
        ("append", (3, 3)),
        ("append", (3, 3)),
    ]:
        with store.commit() as commit:
            getattr(commit, operation)("table", pairs(row))
    assert_rows(store.read("table"), [(2, 2), (3, 3), (3, 3)])
    assert len(store.obsolete_folders()) == 1


def test_interrupted_commit_leaves_all_tables_unchanged(store, pairs):
    with store.commit("first") as commit:
        commit.replace("old", pairs((1, 1)))
    with stopped_at_commit(), store.commit("second") as commit:
        commit.replace("old", pairs((2, 2)))
        commit.append("new", pairs((2, 2)))
    with store.commit("third") as commit:
        commit.append("old", pairs((3, 3)))

    assert_rows(store.read("old"), [(1, 1), (3, 3)])
    assert store.has_commit("first") and not store.has_commit("second")
    assert len(store.obsolete_folders()) == 2
    with pytest.raises(FileNotFoundError):
        store.read("new")


def test_upsert_applies_latest_change_per_key(store, pairs):
    with store.commit() as commit:
        commit.replace("table", pairs((1, 10), (2, 20), (3, 30), (4, 40)))
    with store.commit() as commit:
        commit.upsert(
            "table", pairs((1, 11), (5, 50)), ["key"], deleted=pairs((2, 0), (3, 0))
        )
    assert_rows(store.read("table"), [(1, 11), (4, 40), (5, 50)])
    with store.commit() as commit:
        commit.upsert(
            "table", pairs((1, None), (2, 22)), ["key"], deleted=pairs((5, 0))
        )
    assert_rows(store.read("table"), [(1, None), (2, 22), (4, 40)])


def test_view_returns_latest_upsert_and_protects_its_files_from_cleanup(store, pairs):
    with store.commit() as commit:
        commit.replace("table", pairs((1, 10), (2, 20)))
    for row in [(1, 11), (3, 30)]:
        updates = pairs(row).selectExpr("*", "'new value' AS note")
        with store.commit() as commit:
            commit.upsert("table", updates, ["key"], notes=["note"])
            commit.view("latest", "table", updates.schema)
    assert_rows(store.read("table"), [(1, 11), (2, 20), (3, 30)])

    store.compact("table")
    assert_rows(store.read("latest"), [(3, 30, "new value")])
    obsolete = store.obsolete_folders()
    assert len(obsolete) == 3
    assert not any(
        folder in path
        for folder in obsolete
        for path in store.read("latest").inputFiles()
    )


def test_counters_accumulate_across_compaction(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "CHANGES_PER_REVIEW", 2)
    for key in range(4):
        with store.commit() as commit:
            commit.increment("table", pairs((key, 1), (9, 5)), ["key"])
    assert store.has_commit("compact")
    assert_rows(store.read("table"), [(0, 1), (1, 1), (2, 1), (3, 1), (9, 20)])


def test_small_increments_do_not_scan_or_rewrite_large_table(
    spark, store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "CHANGES_PER_REVIEW", 2)
    with store.commit() as commit:
        commit.increment(
            "table", spark.range(50_000).selectExpr("id AS key", "id AS value"), ["key"]
        )
    with mock.patch.object(
        store_module, "_scan", side_effect=AssertionError("the table was read")
    ):
        for _ in range(4):
            with store.commit() as commit:
                commit.increment("table", pairs((9, 5)), ["key"])
    assert_rows(store.read("table").filter("key IN (8, 9)"), [(8, 8), (9, 29)])


@pytest.mark.parametrize("rows", [[], [(-1, 5), (2, None)]])
def test_partitioned_table_preserves_schema(store, pairs, rows):
    with store.commit() as commit:
        commit.replace("table", pairs(*rows), partition_by=["key"], file_format="json")
    assert store.read("table").dtypes == [("key", "bigint"), ("value", "bigint")]
    assert_rows(store.read("table"), rows)
