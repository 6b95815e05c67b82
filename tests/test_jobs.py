"""Test that jobs expressible in SQL return exactly the expected rows on typical, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tagtrail.operators.slicing import MIN_HOT_ROWS_SETTING
from tagtrail.plans import discover_jobs
from tagtrail.plans.sql import list_sql_jobs
from tests.awkward_data import write_edge_case_data, write_tables
from tests.support import collect_records, session_conf

JOBS = discover_jobs()

# Force small tables through the large-data code paths: hot keys, many slices and no broadcast joins.
LARGE_DATA_CONF = {
    MIN_HOT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def start_selected_jobs(request, spark, input_dir: str) -> Iterator[dict[str, Future]]:
    """Run the jobs for a class's selected tests concurrently, since each mostly waits on tiny Spark stages."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(
            lambda job: collect_records(job(spark, input_dir)), JOBS[name]
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def typical(request, spark, data_dir):
    yield from start_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="class")
def awkward_dir(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="class")
def awkward(request, spark, awkward_dir):
    with session_conf(spark, LARGE_DATA_CONF):
        yield from start_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="class")
def empty(request, spark, tmp_path_factory):
    yield from start_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


class TestEmptyData:
    # learn_smoothing_weights is excluded because it returns one row per band even on empty input.
    @pytest.mark.parametrize("name", sorted(set(JOBS) - {"learn_smoothing_weights"}))
    def test_job_returns_no_rows(self, empty, name):
        assert empty[name].result() == []
