"""Check that each job with a DuckDB reference query matches it on both dirty and empty input tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from voltscout.plans.catalog import discover_jobs

# Expected row counts for jobs that have no reference query and return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "table_profile": 29,
    "approx_distinct_counts": 1,
    "report_narrative": 10,
    "analysis_report": 1,
    "report_json_roundtrip": 1,
}


def get_reference_sql(job_name):
    module_name = f"{discover_jobs()[job_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job_name.upper(), None
    )


@pytest.mark.parametrize("tables", ["rough_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if get_reference_sql(name)]
)
def test_job_matches_reference_sql(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        discover_jobs()[name](spark, input_dir), input_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if not get_reference_sql(name)]
)
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    assert len(
        discover_jobs()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
