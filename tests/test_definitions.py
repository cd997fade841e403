"""Tests that every job with an exact result matches its SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    assert_matches_definition,
    documented_columns,
    force_large_table_paths,
)
from tillbook.definitions import list_definition_names
from tillbook.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if name in list_definition_names()]


@pytest.fixture(scope="module", params=["sample_bank", "awkward_bank", "empty_bank"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently on one dataset, each in its own Spark session."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params.get("comparisons") == request.param
    ]
    sessions = {name: spark.newSession() for name in job_names}

    def check_job(name: str) -> None:
        result = JOBS[name](sessions[name], data_dir)
        assert result.dtypes == documented_columns()[name]
        assert_matches_definition(result, name, data_dir)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        if request.param == "awkward_bank":
            for session in sessions.values():
                force_large_table_paths(session, monkeypatch)
        yield {name: pool.submit(check_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def test_every_job_is_documented():
    assert documented_columns().keys() == JOBS.keys()
