"""Tests for the storage location and cleanup of temporary materialized tables."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tillcast.workspace import exists, materialize, materialized, get_shared_dir


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [path, *_] = materialize(spark.range(3)).inputFiles()
    assert Path(path.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_local_session_creates_checkpoint_dir_when_unset():
    local_session = MagicMock()
    local_session.conf.get.return_value = (
        local_session.sparkContext.getCheckpointDir.return_value
    ) = None
    local_session.sparkContext.master = "local[2]"
    get_shared_dir(local_session)
    [checkpoint_dir] = local_session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        [path, *_] = df.inputFiles()
        assert df.count() == 3
    assert not exists(spark, path)
    assert exists(spark, get_shared_dir(spark))
