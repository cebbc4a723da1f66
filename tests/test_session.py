"""Tests for resolving the checkpoint and scratch directories that hold intermediate results."""

from unittest.mock import Mock

import pytest

from linkledger.session import new_scratch_path, get_shared_dir


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_shared_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and first.startswith("hdfs:///shared/linkledger/trial-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(make_mock_session("yarn", None))


def test_local_session_sets_default_checkpoint_dir():
    spark = make_mock_session("local[2]", None)
    shared_dir = get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
