"""Test relational jobs on small boundary-case inputs against hand-calculated results."""

from datetime import date, timedelta
from math import log

import pytest

from formlake.jobs import JOBS
from tests.support.compare import assert_rows_equal
from tests.support.dataset import DataFolder, make_rows, parse_utc

NOON = parse_utc("2025-03-01T12:00")
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
QUESTIONS = make_rows(
    "question_key section_key question_type ordinal",
    ("a", "people", "rating", 1),
    ("b", "people", "rating", 2),
    ("c", "tools", "rating", 3),
    ("hours", "people", "number", 4),
    template_id="t",
)
TEMPLATE_VERSIONS = make_rows(
    "template_id name version created_at",
    ("t", "Audit", 2, NOON),
    ("u", "Audit", 1, NOON),
    ("v", "Audit", 1, NOON + DAY),
    ("w", "audit", 1, NOON),
    status="draft",
)
EDITS = make_rows(
    "edit_id form_id question_key value_json edited_at",
    (3, 1, "a", "1", NOON),
    (1, 1, "a", "2", NOON + MINUTE),
    (1, 1, "a", "2", NOON + MINUTE),
    (2, 1, "a", None, NOON + MINUTE),
    (4, 2, "a", "5", NOON),
    (5, 2, "A", "5", NOON),
    template_id="t",
    respondent_id="r",
)
PREDICTIONS = make_rows(
    "prediction_id respondent_id predicted_at churn_score",
    (1, "back on day 90", NOON, 0.5),
    (1, "back on day 90", NOON, 0.5),
    (2, "back too late", NOON, 0.5),
    (3, "active just then", NOON, 0.25),
    (4, "stranger", parse_utc("2025-10-03"), 1.0),
    (5, "stranger", parse_utc("2025-10-03") + TICK, 1.0),
    (6, "stranger", NOON, -1.0),
    model_version="v1",
)
RETURN_SUBMISSIONS = make_rows(
    "respondent_id submitted_at",
    ("back on day 90", NOON + 90 * DAY),
    ("back too late", NOON + 90 * DAY + TICK),
    ("active just then", NOON),
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, settings=None, **tables):
        return JOBS[job_name](
            spark, DataFolder.create(tmp_path, **tables).path, **(settings or {})
        )

    return run_job


def make_store_tables(*submission_specs):
    """Build store tables from (respondent, timestamp, numeric answers) tuples, with submission IDs s0, s1, ..."""
    submissions = [
        (f"s{i}", respondent_id, timestamp)
        for i, (respondent_id, timestamp, _) in enumerate(submission_specs)
    ]
    answers = [
        (f"s{i}", *answer)
        for i, (*_, numeric_answers) in enumerate(submission_specs)
        for answer in numeric_answers.items()
    ]
    return {
        "questions": QUESTIONS,
        "submissions": make_rows(
            "submission_id respondent_id submitted_at",
            *submissions,
            template_id="t",
            channel="",
        ),
        "responses": make_rows("submission_id question_key answer_numeric", *answers),
    }


def make_submissions(respondent_id, *timestamps):
    return make_rows(
        "submitted_at",
        *([parse_utc(timestamp)] for timestamp in timestamps),
        respondent_id=respondent_id,
    )


def test_drift_splits_at_midnight_and_smooths_empty_buckets(run):
    new_year = parse_utc("2025-01-01")
    tables = make_store_tables(
        ("r", new_year - TICK, {"a": 1, "b": 3}), ("r", new_year, {"a": 9, "hours": 2})
    )
    # Smoothed bucket proportions are 3/4 and 1/4 before the split, and 1/4 and 3/4 after it.
    assert_rows_equal(
        run("answer_drift", **tables),
        [("t", "a", 1, 1, 2, log(3)), ("t", "b", 1, 0, 1, None)],
    )


def test_answer_history_orders_ties_by_edit_id_and_keeps_zero_length_intervals(run):
    assert_rows_equal(
        run("answer_history", answer_edits=EDITS[:4]),
        [
            (3, 1, "a", 1, "1", None, NOON, NOON + MINUTE, False),
            (1, 1, "a", 2, "2", "1", NOON + MINUTE, NOON + MINUTE, False),
            (2, 1, "a", 3, None, "2", NOON + MINUTE, None, True),
        ],
    )


def test_latest_answers_keeps_latest_edit_with_null_value(run):
    assert_rows_equal(
        run("latest_answers", answer_edits=EDITS[:4]),
        [(1, "a", 2, "t", "r", None, NOON + MINUTE)],
    )


def test_drop_off_is_not_attributed_when_last_question_key_is_unknown(run):
    assert_rows_equal(
        run("form_drop_off", answer_edits=EDITS, questions=QUESTIONS[:2]),
        [("t", "a", 1, 2, 2, 1, 0.5), ("t", "b", 2, 2, 0, 0, None)],
    )


def test_storage_limits_count_code_points_and_allow_empty_strings(run):
    channels = [("fits", "😀" * 50), ("long", " " * 51), (None, ""), (None, "")]
    facts = make_rows(
        "submission_id channel", *channels, template_id="t" * 26, respondent_id=""
    )
    assert_rows_equal(
        run("check_storage_limits", submission_facts=facts),
        [
            ("submission_facts", "long", "channel", "too_long", 1),
            ("submission_facts", None, "submission_id", "null_value", 2),
        ],
    )


def test_cohorts_use_calendar_months_and_omit_inactive_months(run):
    submissions = make_submissions(
        "a", "2024-12-31T23:59:59", "2025-01-01", "2025-01-02", "2025-03-01"
    )
    submissions += make_submissions("", "2024-12-01")
    december = date(2024, 12, 1)
    assert_rows_equal(
        run("cohort_adoption", submissions=submissions),
        [(december, 0, 2, 2, 1.0), (december, 1, 2, 1, 0.5), (december, 3, 2, 1, 0.5)],
    )


def test_response_deduplication_keeps_latest_event_and_breaks_ties_by_highest_answer(
    run,
):
    facts = make_rows(
        "question_key event_time answer_numeric",
        ("a", "2025-03-01T13:59:59+02:00", 5),
        ("a", "2025-03-01T14:00:00+02:00", 2),
        ("a", "2025-03-01T12:00:00", None),
        ("a", "tomorrow", 4),
        ("A", "2025-03-01T12:00:00Z", 1),
        submission_id="s",
        template_id="t",
    )
    assert_rows_equal(
        run(
            "conform_response_facts",
            response_facts=facts,
            questions=[QUESTIONS[0] | {"question_id": "q"}],
        ),
        [
            ("s", "a", NOON, "t", None, None, 2, None, "q", "people", "rating"),
            ("s", "A", NOON, "t", None, None, 1, None, None, None, None),
        ],
    )


def test_template_version_is_effective_from_creation_time_inclusive(run):
    facts = make_rows(
        "submission_id event_time answer_count",
        ("early", "2025-03-01T11:59:59.999999", 1),
        ("prompt", "2025-03-01T12:00:00", 1),
        ("prompt", "2025-03-01T12:00:00", 2),
        ("prompt", "2025-03-02T12:00:00", 3),
        template_id="u",
    )
    assert_rows_equal(
        run(
            "conform_submission_facts",
            submission_facts=facts,
            templates=TEMPLATE_VERSIONS,
        ),
        [
            (
                "early",
                NOON - TICK,
                date(2025, 3, 1),
                "u",
                None,
                None,
                1,
                "Audit",
                1,
                None,
            ),
            ("prompt", NOON, date(2025, 3, 1), "u", None, None, 2, "Audit", 1, "t"),
        ],
    )


def test_latest_channel_breaks_ties_by_highest_submission_id(run):
    submissions = make_rows(
        "submission_id respondent_id template_id submitted_at channel",
        ("s3", "r", "t", NOON - DAY, "web"),
        ("s2", "r", "t", NOON, "kiosk"),
        ("s1", "r", "u", NOON, "phone"),
        ("s4", "R", "t", NOON, ""),
    )
    assert_rows_equal(
        run("dim_respondent", submissions=submissions),
        [("r", NOON - DAY, NOON, 3, 2, "kiosk"), ("R", NOON, NOON, 1, 1, "")],
    )


def test_dim_template_orders_by_creation_time_then_version(run):
    assert_rows_equal(
        run("dim_template", templates=TEMPLATE_VERSIONS),
        [
            ("u", "Audit", 1, "draft", NOON, NOON, False),
            ("t", "Audit", 2, "draft", NOON, NOON + DAY, False),
            ("v", "Audit", 1, "draft", NOON + DAY, None, True),
            ("w", "audit", 1, "draft", NOON, None, True),
        ],
    )


def test_dim_time_uses_iso_weeks_across_year_boundary(run):
    assert_rows_equal(
        run(
            "dim_time",
            submissions=make_submissions("r", "2024-12-29T23:59:59", "2025-01-01"),
        ),
        [
            (date(2024, 12, 29), 2024, 4, 12, 2024, 52, 7),
            (date(2024, 12, 30), 2024, 4, 12, 2025, 1, 1),
            (date(2024, 12, 31), 2024, 4, 12, 2025, 1, 2),
            (date(2025, 1, 1), 2025, 1, 1, 2025, 1, 3),
        ],
    )


def test_daily_metrics_use_utc_days_and_count_false_and_zero_as_answers(run):
    facts = make_rows(
        "event_time answer_numeric answer_text answer_json",
        ("2025-03-02T01:00:00+02:00", 0, None, None),
        ("2025-03-01T00:00:00", 4, None, None),
        ("2025-03-01T00:00:00", None, " \t", {"value": "[]"}),
        ("2025-02-30T00:00:00", None, None, {"value": "false"}),
        template_id="t",
    )
    assert_rows_equal(
        run("fact_question_metric", response_facts=facts),
        [
            ("t", None, date(2025, 3, 1), 3, 2, 2, 4, 0, 4),
            ("t", None, None, 1, 1, 0, None, None, None),
        ],
    )


def test_as_of_join_includes_previous_day_features_at_midnight(run):
    midnight = parse_utc("2025-03-02")
    reviews = make_rows(
        "review_id reviewed_at",
        (1, midnight),
        (2, midnight - TICK),
        (3, parse_utc("2025-02-22T23:00")),
        respondent_id="r",
    )
    assert_rows_equal(
        run(
            "feature_view_as_of",
            outcome_reviews=reviews,
            submissions=make_submissions("r", "2025-02-22", "2025-03-01"),
        ),
        [
            (1, "r", midnight, None, date(2025, 3, 1), 1, 1, 2),
            (2, "r", midnight - TICK, None, date(2025, 2, 22), 1, 1, 1),
            (3, "r", parse_utc("2025-02-22T23:00"), None, None, None, None, None),
        ],
    )


def test_churn_window_excludes_prediction_time_and_includes_day_90(run):
    assert_rows_equal(
        run(
            "model_feedback",
            served_predictions=PREDICTIONS,
            submissions=RETURN_SUBMISSIONS,
        ),
        [("v1", 2, 1, 1, 0, 2, 2 / 3, 2 / 3)],
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(run):
    assert_rows_equal(
        run(
            "model_quality_trend",
            served_predictions=PREDICTIONS,
            submissions=RETURN_SUBMISSIONS,
        ),
        [
            (
                "v1",
                date(2025, 3, 1),
                3,
                2 / 3,
                1.25 / 3,
                (0.25 + 0.25 + 0.5625) / 3,
                0.25,
            ),
            ("v1", date(2025, 10, 1), 1, 1.0, 1.0, 0.0, None),
        ],
    )


def test_label_horizon_includes_cutoff_and_excludes_day_90(run):
    cutoff = parse_utc("2025-10-01")
    tables = make_store_tables(
        ("ready", cutoff - TICK, {"a": 1}),
        ("ready", cutoff, {"a": 5, "b": 5}),
        ("ready", cutoff + 90 * DAY - TICK, {"a": 3, "b": 0}),
        ("gone", cutoff - DAY, {}),
        ("gone", cutoff + 90 * DAY, {"a": 1}),
        ("new", cutoff, {"a": 1}),
    )
    assert_rows_equal(
        run("outcome_labels", **tables),
        [
            ("ready", cutoff, 2, False, 4.0, True, False),
            ("gone", cutoff, 0, True, None, None, None),
        ],
    )


def test_counts_are_reconciled_by_distinct_keys(run):
    headers = [
        ("agrees", 1),
        ("zero", 0),
        ("short", 1),
        ("short", 2),
        ("surplus", 0),
        ("silent", None),
    ]
    answers = [
        ("agrees", "a"),
        ("agrees", "a"),
        ("short", "a"),
        ("short", None),
        ("surplus", "a"),
        ("orphan", "a"),
    ]
    assert_rows_equal(
        run(
            "reconcile_answer_counts",
            submission_facts=make_rows("submission_id answer_count", *headers),
            response_facts=make_rows("submission_id question_key", *answers),
        ),
        [
            ("short", 2, 1, "short"),
            ("surplus", 0, 1, "surplus"),
            ("silent", None, 0, "unknown_count"),
            ("orphan", None, 1, "no_header"),
        ],
    )


def test_detects_duplicate_submissions_exactly_60_seconds_apart(run):
    tables = make_store_tables(
        ("r", NOON, {"a": 1}),
        ("r", NOON + TICK, {"a": 2}),
        ("r", NOON + MINUTE, {"a": 1}),
        ("r", NOON + 2 * MINUTE + TICK, {"a": 1}),
    )
    assert_rows_equal(
        run("repeated_submissions", **tables), [("s2", "s0", "r", "t", 60.0)]
    )


def test_feature_lookback_includes_day_30_and_excludes_snapshot_time(run):
    march = date(2025, 3, 1)
    window_start = parse_utc("2025-01-30")
    tables = make_store_tables(
        ("r", window_start - TICK, {"a": 1, "b": 2}),
        ("r", window_start, {"a": 5}),
        ("r", parse_utc("2025-03-01"), {"a": 5}),
    )
    assert_rows_equal(
        run("respondent_feature_table", {"first": march, "last": march}, **tables),
        [("r", march, 2, 1, 30, date(2025, 1, 1), 3, 8 / 3)],
    )


def test_section_ranks_are_equal_for_ties_and_use_only_latest_submission(run):
    tables = make_store_tables(
        ("p", NOON, {"a": 4}),
        ("q", NOON, {"a": 3, "b": 5}),
        ("r", NOON, {"a": 1}),
        ("blank", NOON, {"a": 5}),
        ("blank", NOON, {"a": 0}),
    )
    assert_rows_equal(
        run("respondent_section_ranks", **tables),
        [
            ("t", "people", "p", "s0", 4.0, 3, 1, 1.0),
            ("t", "people", "q", "s1", 4.0, 3, 1, 1.0),
            ("t", "people", "r", "s2", 1.0, 3, 3, 1 / 3),
        ],
    )


def test_session_continues_after_gap_of_exactly_30_minutes(run):
    columns = "event_time submission_id"
    submission_facts = make_rows(
        columns, ("2025-03-01T12:00:00", "s"), ("noon", "s"), respondent_id="r"
    )
    response_facts = make_rows(
        columns,
        ("2025-03-01T12:30:00", "s"),
        ("2025-03-01T13:00:00.000001", None),
        respondent_id="r",
    )
    second_session_start = NOON + 60 * MINUTE + TICK
    assert_rows_equal(
        run(
            "respondent_sessions",
            submission_facts=submission_facts,
            response_facts=response_facts,
        ),
        [
            ("r", 1, NOON, NOON + 30 * MINUTE, 2, 1),
            ("r", 2, second_session_start, second_session_start, 1, 0),
        ],
    )


def test_section_maturity_weights_ratings_equally(run):
    tables = make_store_tables(
        ("p", NOON, {"a": 1, "b": 2, "c": 0, "hours": 5}), ("q", NOON, {"a": 5, "b": 6})
    )
    assert_rows_equal(
        run("section_maturity", **tables),
        [("t", "people", 3, 2, 8 / 3), ("t", "tools", 0, 0, None)],
    )


def test_staging_preserves_duplicates_whitespace_and_all_null_rows(run):
    row = ("t", " r", "a", " ", 0, "noon")
    facts = make_rows(
        "template_id respondent_id question_key answer_text answer_numeric event_time",
        row,
        row,
    )
    assert_rows_equal(
        run("stage_responses", response_facts=[*facts, {}]), [row, row, [None] * 6]
    )


def test_rollup_subtotals_count_distinct_respondents(run):
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    tables = make_store_tables(
        ("r", parse_utc("2025-03-01") - TICK, {}),
        ("r", NOON, {"a": 1, "b": 2}),
        ("r", NOON, {"a": 5}),
    )
    monthly_kpis = [
        (february, 1, 1, 0, None),
        (march, 2, 1, 3, 8 / 3),
        (None, 3, 1, 3, 8 / 3),
    ]
    assert_rows_equal(
        run("submission_kpi_rollup", templates=TEMPLATE_VERSIONS, **tables),
        [
            (name, channel, *kpi_row)
            for name in ("Audit", None)
            for channel in ("", None)
            for kpi_row in monthly_kpis
        ],
    )


def test_trailing_windows_count_calendar_days(run):
    submissions = make_submissions(
        "r",
        "2025-03-01",
        "2025-03-01",
        "2025-03-07",
        "2025-03-08",
        "2025-03-30",
        "2025-03-31",
    )
    expected_counts = [
        (1, 2, 2, 2),
        (7, 1, 3, 3),
        (8, 1, 2, 4),
        (30, 1, 1, 5),
        (31, 1, 2, 4),
    ]
    assert_rows_equal(
        run("submission_velocity", submissions=submissions),
        [("r", date(2025, 3, day), *counts) for day, *counts in expected_counts],
    )


def test_template_documents_order_tied_questions_by_code_point(run):
    questions = make_rows(
        "ordinal question_key", (2, "a"), (2, "B"), (1, "z"), template_id="t"
    )
    documents = run(
        "template_documents", templates=TEMPLATE_VERSIONS[:2], questions=questions
    )
    assert_rows_equal(
        documents.select(
            "template_id", "version", "question_count", "questions.question_key"
        ),
        [("t", 2, 3, ["z", "B", "a"]), ("u", 1, 0, [])],
    )
