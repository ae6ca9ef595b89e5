"""Check that each job with a reference SQL query returns the same results as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from recordloom.catalog import all_jobs, get_job_sql
from tests.comparison import assert_matches_sql
from tests.tables import (
    REQUIRED_COLUMNS,
    get_physical_plan,
    make_edge_case_rows,
    append_to_table,
)

JOBS = {name: job for name, job in all_jobs().items() if get_job_sql(job)}


def check(session, source: str, name: str) -> int:
    result_df = JOBS[name](session, source)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    return assert_matches_sql(result_df, get_job_sql(JOBS[name]), source)


@pytest.fixture(scope="module")
def checks(request, spark, unbroadcast, data_dir, tmp_path_factory):
    """Run the selected checks in a thread pool, since one small job leaves most cores idle."""
    edge_case_dir = tmp_path_factory.mktemp("rough")
    for table in REQUIRED_COLUMNS:
        append_to_table(edge_case_dir, table, make_edge_case_rows(table))
    setups = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "rough": (unbroadcast, str(edge_case_dir)),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (p["tables"], p["name"]): pool.submit(check, *setups[p["tables"]], p["name"])
        for p in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "rough"])
def test_job_matches_reference_sql(checks, tables, name):
    row_count = checks[tables, name].result()
    assert row_count > 0 or tables == "rough"
