"""Compare each relational job with its DuckDB reference query."""

import pytest

from formlake.jobs import JOBS
from formlake.plans.sql import get_statements
from tests.support.compare import assert_rows_equal
from tests.support.dataset import records

STATEMENTS = get_statements()


def get_column_type_ids(table):
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_job_matches_reference_query(spark, data, job):
    actual = JOBS[job](spark, data.path).toArrow()
    expected = data.sql(STATEMENTS[job])
    assert get_column_type_ids(actual) == get_column_type_ids(expected)
    assert_rows_equal(records(actual), records(expected))


@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_reference_query_returns_rows_for_edge_case_data(awkward, job):
    assert awkward.sql(STATEMENTS[job]).num_rows > 0
