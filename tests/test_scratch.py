from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from quartercast.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_as_table,
    materialize_result,
    new_scratch_path,
    get_checkpoint_dir,
    temporary_tables,
)


def mock_unconfigured_session(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get(CHECKPOINT_SETTING, None) or get_checkpoint_dir(spark)
    )


def test_intermediate_results_are_written_to_reliable_storage(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(10)).rdd.toDebugString()
    paths = materialize_as_table(spark.range(10)).inputFiles()
    assert paths
    assert all(
        urlparse(path).path.startswith(urlparse(get_checkpoint_dir(spark)).path)
        for path in paths
    )


def is_on_disk(df) -> bool:
    return all(Path(urlparse(path).path).exists() for path in df.inputFiles())


def test_temporary_tables_cleans_up_only_its_own_tables_on_error(spark):
    outer_df = materialize_as_table(spark.range(3))
    with pytest.raises(KeyError), temporary_tables(spark):
        inner_df = materialize_as_table(outer_df)
        raise KeyError
    assert is_on_disk(outer_df)
    assert not is_on_disk(inner_df)


def test_materialize_result_deletes_intermediates_and_keeps_result_until_scope_exits(
    spark,
):
    intermediate_dfs = []

    def build(num_rows: int):
        intermediate_dfs.append(materialize_as_table(spark.range(num_rows)))
        return intermediate_dfs[0]

    with temporary_tables(spark):
        result = materialize_result(spark, build, 3)
        assert not is_on_disk(intermediate_dfs[0])
        assert result.count() == 3
    assert not is_on_disk(result)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.test:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_unconfigured_session(master))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    session = mock_unconfigured_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
