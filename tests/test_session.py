import subprocess
import sys
from unittest import mock

import pytest
from pyspark import cloudpickle

from shelfmark.mining import tallies
from shelfmark.operators import meetings, sums
from shelfmark.operators.frames import (
    run_concurrently,
    materialize,
    settled,
    temporary_tables,
)
from shelfmark.session import get_shared_folder
from tests.support import list_scratch_tables


def mock_cluster_session(configured_dir, current=None):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = current
    session.conf.get.return_value = configured_dir
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_config_overrides_existing_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/", current="file:/tmp/earlier")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_temporary_tables_cleans_up_only_its_own_tables_on_failure(spark):
    existing_df = materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with pytest.raises(ZeroDivisionError), temporary_tables():
        run_concurrently(
            spark, lambda num_rows: materialize(spark.range(num_rows)), [1, 2]
        )
        assert len(list_scratch_tables(spark) - tables_before) == 2
        raise ZeroDivisionError
    assert list_scratch_tables(spark) == tables_before and existing_df.count() == 3


def test_settled_removes_intermediate_tables_and_keeps_result(spark):
    tables_before = list_scratch_tables(spark)
    result_df = settled(lambda df: materialize(materialize(df).where("id > 0")))(
        spark.range(3)
    )
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1 and result_df.count() == 2
    )


def test_task_functions_unpickle_without_package_installed():
    payload = cloudpickle.dumps(
        [meetings.count_meetings, sums._pack_by_block, tallies._serialize_blocks]
    )
    script = "import pickle, sys; sys.modules['shelfmark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)
