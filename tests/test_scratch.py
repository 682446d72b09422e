"""Tests for the checkpoint and scratch directories that hold intermediate results."""

from unittest.mock import Mock

import pytest

from tillhouse.scratch import brief_stash, create_scratch_dir, get_checkpoint_dir
from tillhouse.sources.filesystem import FileSystem


def mock_session(master: str, conf: dict[str, str]) -> Mock:
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return Mock(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    spark = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077", "k8s://https://head"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session(master, {}))


def test_local_session_gets_default_checkpoint_dir():
    spark = mock_session("local[2]", {})
    checkpoint_dir = get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    scratch_dirs = {create_scratch_dir(spark) for _ in range(2)}
    assert len(scratch_dirs) == 2
    assert all(path.startswith(get_checkpoint_dir(spark)) for path in scratch_dirs)


def test_brief_stash_deletes_only_its_own_files(spark):
    other_dir = create_scratch_dir(spark)
    with brief_stash(spark.range(3)) as df:
        assert df.count() == 3
        file = df.inputFiles()[0]
    fs = FileSystem(spark, other_dir)
    assert fs.exists(other_dir) and not fs.exists(file)
