from concurrent.futures import ThreadPoolExecutor

import pytest

from pagetrawl.session import build_session
from tests import tables
from tests.brute_force.wiki import Wiki


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Sample dataset of 1,000 pages with their logs and labels."""
    return Wiki(tables.get_sample_dir())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small dataset covering every edge case the library supports."""
    return Wiki(
        tables.write_input_tables(
            tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
        )
    )


@pytest.fixture(scope="module")
def run_ahead(request):
    """Precompute the selected cases of a parametrized test in a thread pool.

    On small tables each case mostly waits for Spark. Futures are keyed by the case's parameters.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_func, run_case):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        return {tuple(case.values()): pool.submit(run_case, **case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
