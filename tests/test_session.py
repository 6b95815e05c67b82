"""Tests for job work folders, iteration state and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from tagtrail.iteration import IterationState
from tagtrail.session import run_concurrently, get_shared_folder, new_work_folder_path
from tests.support import collect_sorted_tuples


@pytest.fixture
def cluster():
    """Return a mock cluster session with no checkpoint directory configured."""
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


def test_each_job_gets_unique_work_folder_under_checkpoint_dir(spark):
    first_path = new_work_folder_path(spark)
    second_path = new_work_folder_path(spark)
    assert first_path != second_path
    assert Path(first_path).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_session_does_not_fall_back_to_local_folder(cluster):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state, df = IterationState(spark), spark.range(2)
    for _ in range(3):
        df = state.advance(df.selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(df) == [(3,), (4,)]
    latest_dir = Path(urlsplit(df.inputFiles()[0]).path).parent
    assert list(latest_dir.parent.iterdir()) == [latest_dir]


def test_run_concurrently_raises_only_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
