from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shoptrail import settings, workspace
from tests.support import collect_row_counts


def test_materialize_writes_results_to_checkpoint_dir(spark):
    materialized = workspace.materialize(spark.range(5).select(F.uuid().alias("drawn")))
    assert collect_row_counts(materialized) == collect_row_counts(materialized)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_scratch_block_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(5))
    with workspace.scratch_block(spark):
        scratch_file = Path(
            workspace.materialize(outer_df).inputFiles()[0].removeprefix("file:")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert workspace.materialize(outer_df).count() == 5


def make_unconfigured_session(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_unconfigured_session("yarn"))


def test_local_session_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_unconfigured_session("local[2]")
    workspace.shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_cached_dataframe_is_unpersisted_on_exit(spark):
    with workspace.cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_overridden_settings_are_restored_on_exit(spark):
    original = settings.hot_key_rows(spark), settings.shuffle_partitions(spark)
    with settings.overridden(
        spark, {settings.HOT_KEY_ROWS: "3", "spark.sql.shuffle.partitions": "2"}
    ):
        assert (settings.hot_key_rows(spark), settings.shuffle_partitions(spark)) == (
            3,
            2,
        )
    assert (
        settings.hot_key_rows(spark),
        settings.shuffle_partitions(spark),
    ) == original
