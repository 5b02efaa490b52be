"""Test that every job matches its reference SQL definition, if it has one, and handles empty input."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from paysieve.operators.skew import SLICE_ROWS_SETTING
from paysieve.plans import definitions
from paysieve.plans.catalog import JOBS
from tests.comparison import assert_matches_definition

DEFINED_JOBS = [name for name in JOBS if definitions.exists(name)]


def check_jobs_concurrently(spark, data_dir, job_names) -> dict[str, Future]:
    """Run and check jobs in a thread pool, returning a future for each job name.

    Jobs on tiny tables spend most of their time waiting, so concurrency makes the suite several times faster.
    """

    def check_job(name):
        result_df = JOBS[name](spark, data_dir)
        (
            assert_matches_definition(result_df, name, data_dir)
            if name in DEFINED_JOBS
            else result_df.collect()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_job, name) for name in job_names}


@pytest.fixture(scope="module")
def sample_outcomes(spark, small_dir):
    return check_jobs_concurrently(spark, small_dir, DEFINED_JOBS)


@pytest.fixture(scope="module")
def awkward_outcomes(spark, awkward_dir):
    skew_session = spark.newSession()
    skew_session.conf.set(SLICE_ROWS_SETTING, 16)
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return check_jobs_concurrently(skew_session, awkward_dir, DEFINED_JOBS)


@pytest.fixture(scope="module")
def empty_outcomes(spark, empty_dir):
    return check_jobs_concurrently(spark, empty_dir, JOBS)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_definition_on_sample_data(sample_outcomes, name):
    sample_outcomes[name].result()


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_definition_on_edge_cases_with_sliced_groups_and_salted_joins(
    awkward_outcomes, name
):
    awkward_outcomes[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(empty_outcomes, name):
    empty_outcomes[name].result()
