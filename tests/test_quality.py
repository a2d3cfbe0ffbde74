"""Tests for the data quality report and for detecting duplicate keys and orphan rows in the store."""

from collections import Counter

from formlake.plans import quality
from tests.support import rules
from tests.support.compare import assert_rows_equal, drop_nulls
from tests.support.dataset import DataFolder

SHARED_COLUMNS = [
    "event_type",
    "event_time",
    "submission_id",
    "template_id",
    "respondent_id",
]


def test_data_test_report(spark, data):
    template_ids = {row.template_id for row in data["templates"]}
    submission_counts = Counter(row.submission_id for row in data["submission_facts"])
    suites = {
        "submission_facts": (
            ["channel", "answer_count"],
            (
                "event_type",
                "accepted_values",
                lambda value: value != "assessment_submitted",
            ),
            ("submission_id", "unique", lambda value: submission_counts[value] > 1),
        ),
        "response_facts": (
            ["question_key"],
            (
                "event_type",
                "accepted_values",
                lambda value: value != "response_recorded",
            ),
            (
                "submission_id",
                "relationships",
                lambda value: value not in submission_counts,
            ),
        ),
    }
    expected = []
    for table, (required_columns, *tests) in suites.items():
        rows = data[table]
        tests.append(
            ("event_time", "valid_time", lambda value: not rules.event_ts(value))
        )
        tests.append(
            ("template_id", "relationships", lambda value: value not in template_ids)
        )
        failure_counts = [
            (
                column,
                test_name,
                sum(map(is_invalid, drop_nulls(row[column] for row in rows))),
            )
            for column, test_name, is_invalid in tests
        ] + [
            (column, "not_null", sum(row[column] is None for row in rows))
            for column in SHARED_COLUMNS + required_columns
        ]
        expected += [
            (table, column, test_name, len(rows), n, n == 0)
            for column, test_name, n in failure_counts
        ]
    assert len(expected) == 21
    assert_rows_equal(
        quality.data_test_report(spark, data.path),
        expected,
        """table_name string, column_name string, test_name string, checked_rows bigint,
        failing_rows bigint, passed boolean""",
    )


def test_reports_duplicate_keys_and_orphan_rows(spark, tmp_path):
    dataset = DataFolder.create(
        tmp_path,
        templates=[{"template_id": "t"}] * 2,
        questions=[{"question_id": "q", "template_id": "gone", "question_key": "k"}]
        * 3,
        submissions=[{"submission_id": "s", "template_id": "T"}] * 4,
        responses=[{"response_id": "r", "submission_id": "lost", "question_key": "k"}]
        * 5,
    )
    assert_rows_equal(
        quality.check_unique_keys(spark, dataset.path),
        [
            ("templates", "primary", "t", None, 2),
            ("questions", "primary", "q", None, 3),
            ("questions", "composite", "gone", "k", 3),
            ("submissions", "primary", "s", None, 4),
            ("responses", "primary", "r", None, 5),
            ("responses", "composite", "lost", "k", 5),
        ],
    )
    assert_rows_equal(
        quality.find_orphan_rows(spark, dataset.path),
        [
            ("questions", "templates", "gone", 3),
            ("submissions", "templates", "T", 4),
            ("responses", "submissions", "lost", 5),
        ],
    )
