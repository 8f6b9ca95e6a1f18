"""Tests that intermediate results use the shared directory and each run deletes only its own files."""

from unittest.mock import Mock

import pytest

from reelcare.plans import scratch
from reelcare.plans.parallel import run_concurrently
from reelcare.sources import files


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    assert scratch.new_scratch_path(
        make_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/reelcare-x-")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_session("yarn", None))


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    existing_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        scoped_dfs = [
            scratch.materialize(existing_df),
            *run_concurrently(spark, lambda: scratch.materialize(existing_df)),
        ]
        paths = [df.inputFiles()[0] for df in scoped_dfs]
        assert all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert existing_df.count() == 2


def test_only_materialized_tables_can_be_released(spark):
    materialized_df = scratch.materialize(spark.range(2))
    path = materialized_df.inputFiles()[0]
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(path))
    assert files.exists(spark, path)
    scratch.release(materialized_df)
    assert not files.exists(spark, path)
