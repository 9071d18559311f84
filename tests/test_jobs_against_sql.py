"""Compare each job that has a reference SQL query against that query's result in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from realmlake.registry import get_all_jobs
from tests.support import assert_rows, run_sql


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), job.__name__.removesuffix("_stream").upper(), None
    )


JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, tables, sample_tables, name):
    expected = run_sql(tables, get_reference_sql(JOBS_WITH_SQL[name]))
    assert expected or tables != sample_tables
    assert_rows(JOBS_WITH_SQL[name](spark, tables), expected)
