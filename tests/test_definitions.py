"""Tests that every job with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deskmetrics.definitions import list_sql_definitions
from deskmetrics.jobs import all_jobs
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_reference_sql,
    settings,
)

JOBS_WITH_REFERENCE_SQL = sorted(set(all_jobs()) & set(list_sql_definitions()))

# Run the edge-case dataset (awkward_desk) through the large-data code paths.
SETTINGS_BY_DESK = {
    "sample_desk": {},
    "awkward_desk": LARGE_DATA_SETTINGS,
    "empty_desk": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future for each selected comparison, keyed by (job name, desk).

    Comparisons run in a thread pool because a single job on so few rows leaves most cores idle.
    """

    def assert_matches_reference(name, data_dir, session_settings):
        session = spark.newSession()
        with settings(session, session_settings):
            assert_same_rows(
                all_jobs()[name](session, data_dir), run_reference_sql(name, data_dir)
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, desk): pool.submit(
            assert_matches_reference,
            name,
            request.getfixturevalue(desk),
            SETTINGS_BY_DESK[desk],
        )
        for name, desk in ((case["name"], case["desk"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("desk", SETTINGS_BY_DESK)
def test_job_matches_reference_sql(comparisons, name, desk):
    comparisons[name, desk].result()


@pytest.mark.parametrize("name", sorted(set(all_jobs()) - set(JOBS_WITH_REFERENCE_SQL)))
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_desk, name
):
    assert all_jobs()[name](spark, empty_desk).collect() == []
