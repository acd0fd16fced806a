"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from tablewright.runtime import materialize, get_checkpoint_dir, stash, stashed


def make_mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master."""
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def uri_to_local_path(uri):
    return Path(urlsplit(uri).path)


def get_input_files(df):
    return [uri_to_local_path(file) for file in df.inputFiles()]


def test_checkpoint_dir_is_read_from_cluster_config():
    assert (
        get_checkpoint_dir(
            make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    checkpoint_dir = uri_to_local_path(spark.sparkContext.getCheckpointDir())
    assert checkpoint_dir.is_relative_to(uri_to_local_path(get_checkpoint_dir(spark)))
    assert list(checkpoint_dir.glob("rdd-*")) and df.count() == 5


def test_stashed_cleans_up_only_its_own_files_on_error(spark):
    retained_files = get_input_files(stash(spark.range(3)))
    with pytest.raises(ZeroDivisionError), stashed(spark.range(3)) as df:
        temp_files = get_input_files(df)
        raise ZeroDivisionError
    assert temp_files and not any(file.exists() for file in temp_files)
    assert retained_files and all(file.exists() for file in retained_files)
