"""Run edits for three forms through intake, ingestion and the marts, and check hand-computed results."""

import json

import pytest

from formlake import Dataset
from formlake.plans import features, forms, intake, marts, quality
from formlake.streaming import ingest
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import DataFolder, parse_utc

QUESTION_TYPES = {
    "has_plan": "boolean",
    "rhythm": "single_select",
    "level": "rating",
    "aids": "multi_select",
    "notes": "text",
}
SUBMITTED_ANSWERS = [
    (
        "org-1",
        {
            "has_plan": True,
            "rhythm": "Weekly",
            "level": 4,
            "aids": ["a", "b"],
            "notes": "ok",
        },
    ),
    ("org-2", {"has_plan": False, "level": 1, "aids": ["a"]}),
    ("org-1", {"aids": []}),
]
NOW = parse_utc("2026-01-05T10:00:00")


def make_request(request_id, route, body):
    return {"request_id": request_id, "received_at": NOW, "route": route, "body": body}


def test_pipeline_from_edits_to_marts(spark, lake, tmp_path):
    questions = [
        {
            "section_key": "all",
            "question_key": key,
            "prompt": "?",
            "question_type": question_type,
            "ordinal": 1,
        }
        for key, question_type in QUESTION_TYPES.items()
    ]
    template = json.dumps({"name": "Check-up", "questions": questions})
    dataset = DataFolder.create(
        tmp_path, api_requests=[make_request(-1, "/templates", template)]
    )
    template_id = (
        intake.intake_templates(spark, dataset.path, lake=lake).first().template_id
    )

    edits = [
        {
            "edit_id": 10 * form_id + position,
            "form_id": form_id,
            "template_id": template_id,
            "edited_at": NOW,
        }
        | {
            "respondent_id": respondent_id,
            "question_key": key,
            "value_json": json.dumps(value),
        }
        for form_id, (respondent_id, answers) in enumerate(SUBMITTED_ANSWERS)
        for position, (key, value) in enumerate(answers.items())
    ]
    dataset.add("answer_edits", edits)
    source = lake.as_source(dataset.path)
    assert_rows_equal(
        forms.form_progress(spark, source).select("completion_pct"), [[100], [60], [20]]
    )

    forms.submit_forms(spark, source, lake=lake)
    requests = collect_rows(lake.table(forms.FORM_REQUESTS).read())
    dataset.add(
        "api_requests",
        [make_request(row.form_id, "/submissions", row.body) for row in requests],
    )
    intake.intake_submissions(spark, source, lake=lake)
    ingest.ingest_event_topics(spark, source, lake=lake, topics=lake.topics())

    source = lake.as_source(dataset.path)
    summary = [
        (template_id, key, 3, 2.5 if key == "level" else None) for key in QUESTION_TYPES
    ]
    assert_rows_equal(
        marts.build_gold_question_summary(spark, source, lake=lake), summary
    )
    assert_rows_equal(
        marts.question_overview_mart(spark, source, lake=lake),
        [(*row, 2) for row in summary],
    )
    assert_rows_equal(
        features.question_completion_rates(spark, source).select(
            "question_key", "answered"
        ),
        zip(QUESTION_TYPES, [2, 1, 2, 2, 1], strict=True),
    )
    assert features.multiselect_entropy(
        spark, source
    ).first().entropy_bits == pytest.approx(0.918296)
    assert all(
        row.passed
        for row in collect_rows(quality.data_test_report(spark, source, lake=lake))
    )
    assert quality.reconcile_answer_counts(spark, source).isEmpty()
    assert quality.backfill_lost_events(spark, source, topics=lake.topics()).isEmpty()


def test_rejects_unknown_input_name():
    with pytest.raises(ValueError, match="respones"):
        Dataset("data", {"respones": "store.responses"})
