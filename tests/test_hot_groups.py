"""Test that splitting skewed groups across tasks does not change the results."""

import pytest

from formlake import read_table
from formlake.operators import forms, repeats
from formlake.plans.sql import get_statements
from formlake.sources.datasets import read_tables
from tests.support.compare import assert_rows_equal
from tests.support.dataset import records


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small shuffles span many partitions like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("max_group_rows", [0, 20])
def test_answer_history_with_split_groups(uncoalesced, awkward, max_group_rows):
    edits_df = read_table(uncoalesced, awkward.path, "answer_edits")
    expected = records(awkward.sql(get_statements()["answer_history"]))
    assert_rows_equal(forms.build_revision_history(edits_df, max_group_rows), expected)


@pytest.mark.parametrize("max_group_rows", [0, 20])
def test_duplicate_submissions_with_split_groups(uncoalesced, awkward, max_group_rows):
    tables = read_tables(uncoalesced, awkward.path, "submissions", "responses")
    expected = records(awkward.sql(get_statements()["repeated_submissions"]))
    assert_rows_equal(
        repeats.find_duplicate_submissions(*tables, max_group_rows=max_group_rows),
        expected,
    )
