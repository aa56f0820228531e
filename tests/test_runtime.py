"""Tests for the shared checkpoint directory, size limits and caching."""

from types import SimpleNamespace

import pytest

from pedalcast import runtime
from pedalcast.errors import SizeLimitError


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoints_and_outputs_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    assert runtime.materialise(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert runtime.new_run_dir(spark, "job").startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    assert runtime.get_shared_dir(mock_session_without_checkpoint_dir("local[2]"))
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(mock_session_without_checkpoint_dir(master))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "the table")) == 3
    with pytest.raises(SizeLimitError):
        runtime.collect_bounded(spark.range(4), 3, "the table")


def test_cached_does_not_unpersist_already_cached_dataframe(spark):
    df = spark.range(3)
    with runtime.cached(df):
        with runtime.cached(df):
            assert df.storageLevel.useMemory
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
