"""Tests for the shared directory, temporary session settings and concurrent jobs."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from pitwall import session


def mock_cluster_session(shared_dir: str | None) -> Mock:
    mock_spark = Mock(**{"conf.get.return_value": shared_dir})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    return mock_spark


def test_intermediate_data_is_written_to_configured_shared_dir(spark):
    cluster_work_dir = session.new_work_dir(mock_cluster_session("hdfs:///shared/"))
    assert cluster_work_dir.startswith("hdfs:///shared/pitwall-")
    df = session.materialize(spark.range(3))
    shared_dir = session.get_shared_dir(spark).removeprefix("file:")
    assert df.count() == 3 and all(shared_dir in file for file in df.inputFiles())


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=session.SHARED_DIR_SETTING):
        session.get_shared_dir(mock_cluster_session(None))


def test_settings_are_restored_after_a_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.pitwall.made.up": "1"}
    with pytest.raises(KeyError), session.session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


@pytest.mark.parametrize("at_once, finished", [(1, [1]), (3, [1, 3])])
def test_run_concurrently_propagates_job_exception(spark, at_once, finished):
    completed_jobs = []

    def run_job(job_id: int) -> None:
        if job_id == 2:
            raise KeyError(job_id)
        completed_jobs.append(job_id)

    with pytest.raises(KeyError):
        session.run_concurrently(spark, run_job, [1, 2, 3], at_once)
    assert sorted(completed_jobs) == finished
