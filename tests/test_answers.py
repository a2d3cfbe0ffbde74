"""Test jobs that process stored answers and edits against row-by-row reference implementations."""

import json
import math
from collections import Counter

from formlake.plans import dimensions, features, forms, marts, quality
from tests.support import rules
from tests.support.compare import (
    assert_schema,
    assert_rows_equal,
    group_rows,
    collect_rows,
)
from tests.support.dataset import Record

NULL_RESPONSE = Record.fromkeys(["answer_text", "answer_numeric", "answer_json"])


def build_answer_sheets(data):
    """Return each submission with a (question, response or None) pair for every template question."""
    questions_by_template = group_rows(data["questions"], lambda q: q.template_id)
    responses_by_key = {
        r.pick("submission_id", "question_key"): r for r in data["responses"]
    }
    return [
        (
            s,
            [
                (q, responses_by_key.get((s.submission_id, q.question_key)))
                for q in questions_by_template[s.template_id]
            ],
        )
        for s in data["submissions"]
    ]


def is_answered(response):
    return response is not None and rules.is_answered(response)


def get_missing_required_keys(answer_sheet):
    return sorted(
        q.question_key
        for q, response in answer_sheet
        if q.required and not is_answered(response)
    )


def closed_values(answer):
    value = rules.get_json_field(answer.answer_json, "value")
    match answer.question and answer.question.question_type:
        case "rating" if answer.answer_numeric is not None:
            return {str(answer.answer_numeric)}
        case "single_select" if answer.answer_text is not None:
            return {answer.answer_text}
        case "boolean" if isinstance(value, bool):
            return {json.dumps(value)}
        case "multi_select":
            return set(rules.filter_strings(value) or [])
    return set()


def test_answer_sheet(spark, data):
    expected = [
        (
            s.submission_id,
            *q.pick(
                "question_key", "template_id", "section_key", "ordinal", "required"
            ),
        )
        + (
            response is not None,
            *(response or NULL_RESPONSE).pick(*NULL_RESPONSE),
            is_answered(response),
        )
        for s, answer_sheet in build_answer_sheets(data)
        for q, response in answer_sheet
    ]
    assert_rows_equal(
        forms.answer_sheet(spark, data.path),
        expected,
        """submission_id string, question_key string, template_id string, section_key string,
        ordinal int, required boolean, has_response boolean, answer_text string, answer_numeric int,
        answer_json string, answered boolean""",
    )


def test_completion_state(spark, data):
    expected = [
        (
            s.submission_id,
            s.template_id,
            len(answer_sheet),
            sum(is_answered(r) for _, r in answer_sheet),
        )
        + (
            get_missing_required_keys(answer_sheet),
            not get_missing_required_keys(answer_sheet),
        )
        for s, answer_sheet in build_answer_sheets(data)
    ]
    assert_rows_equal(
        forms.submission_completion_state(spark, data.path),
        expected,
        """submission_id string, template_id string, question_count bigint, answered_count bigint,
        missing_required array<string>, complete boolean""",
    )


def test_completion_rates(spark, data):
    question_responses = [
        pair for _, answer_sheet in build_answer_sheets(data) for pair in answer_sheet
    ]
    submission_counts = Counter(q.question_id for q, _ in question_responses)
    answered_counts = Counter(
        q.question_id for q, response in question_responses if is_answered(response)
    )
    expected = []
    for q in data["questions"]:
        total = submission_counts[q.question_id]
        count = answered_counts[q.question_id]
        rate = count / total if total else None
        expected.append((q.template_id, q.question_key, q.required, total, count, rate))
    assert_rows_equal(
        features.question_completion_rates(spark, data.path),
        expected,
        """template_id string, question_key string, required boolean, submissions bigint,
        answered bigint, completion_rate double""",
    )


def test_publish_lag(spark, data):
    complete = [
        s
        for s, answer_sheet in build_answer_sheets(data)
        if not get_missing_required_keys(answer_sheet)
    ]
    expected = []
    for t in data["templates"]:
        first_complete_at = min(
            (s.submitted_at for s in complete if s.template_id == t.template_id),
            default=None,
        )
        if t.status == "published":
            lag_seconds = (
                first_complete_at and (first_complete_at - t.created_at).total_seconds()
            )
            expected.append(
                (t.template_id, t.created_at, first_complete_at, lag_seconds)
            )
    assert_rows_equal(
        features.publish_lag(spark, data.path),
        expected,
        "template_id string, published_at timestamp, first_complete_at timestamp, lag_seconds double",
    )


def test_reports_out_of_domain_answers(spark, data):
    def get_violation_reason(answer):
        if not answer.question:
            return "unknown_question"
        option_labels = rules.get_option_labels(answer.question)
        selections = rules.get_json_field(answer.answer_json, "value")
        match answer.question.question_type:
            case "rating" if answer.answer_numeric not in (None, 1, 2, 3, 4, 5):
                return "rating_out_of_range"
            case "single_select" if answer.answer_text not in (None, *option_labels):
                return "unknown_option"
            case "multi_select" if type(selections) is list and any(
                value not in option_labels for value in selections
            ):
                return "unknown_option"
        return None

    expected = [
        (
            *answer.pick("response_id", "submission_id", "template_id", "question_key"),
            get_violation_reason(answer),
        )
        for answer in rules.answers(data)
        if get_violation_reason(answer)
    ]
    assert_rows_equal(
        quality.check_answer_domain(spark, data.path),
        expected,
        "response_id string, submission_id string, template_id string, question_key string, reason string",
    )


def test_answer_distribution(spark, data):
    expected = []
    for key, answers in group_rows(
        rules.answers(data), "template_id question_key"
    ).items():
        value_sets = [values for values in map(closed_values, answers) if values]
        for value, count in Counter(
            value for values in value_sets for value in values
        ).items():
            expected.append(
                (
                    *key,
                    value,
                    answers[0].question.question_type,
                    count,
                    count / len(value_sets),
                )
            )
    assert_rows_equal(
        marts.answer_distribution(spark, data.path),
        expected,
        """template_id string, question_key string, answer_value string, question_type string,
        response_count bigint, share double""",
    )


def test_multiselect_entropy(spark, data):
    answers = group_rows(rules.answers(data), "template_id question_key")
    expected = []
    for question in data["questions"]:
        if question.question_type == "multi_select":
            key = question.pick("template_id", "question_key")
            option_counts = Counter(
                option for answer in answers[key] for option in closed_values(answer)
            )
            probabilities = [
                count / option_counts.total() for count in option_counts.values()
            ]
            entropy = (
                -sum(p * math.log2(p) for p in probabilities) if option_counts else None
            )
            expected.append((*key, option_counts.total(), len(option_counts), entropy))
    assert_rows_equal(
        features.multiselect_entropy(spark, data.path),
        expected,
        """template_id string, question_key string, picks bigint, distinct_options bigint,
        entropy_bits double""",
    )


def test_question_dimension(spark, data):
    templates = {t.template_id: t for t in data["templates"]}
    expected = [
        (
            q.question_id,
            q.template_id,
            *templates[q.template_id].pick("name", "version"),
        )
        + q.pick(
            "section_key",
            "question_key",
            "prompt",
            "question_type",
            "required",
            "ordinal",
        )
        + (rules.get_option_labels(q),)
        for q in data["questions"]
    ]
    assert_rows_equal(
        dimensions.dim_question(spark, data.path),
        expected,
        """question_id string, template_id string, template_name string, template_version int,
        section_key string, question_key string, prompt string, question_type string,
        required boolean, ordinal int, option_labels array<string>""",
    )


def route_answer_value(value):
    match value:
        case bool() | list():
            return (
                "list" if isinstance(value, list) else "boolean",
                None,
                None,
                {"value": value},
            )
        case str():
            return ("text", value, None, None)
        case int() | float():
            return ("number", None, float(value), None)
    return ("none", None, None, None)


def test_converts_open_forms_to_submission_requests(spark, data, lake):
    questions_by_template, expected = (
        group_rows(data["questions"], lambda q: q.template_id),
        [],
    )
    sorted_edits = sorted(
        data["answer_edits"], key=lambda edit: edit.pick("edited_at", "edit_id")
    )
    for (form_id,), edits in group_rows(sorted_edits, "form_id").items():
        latest_values = {
            edit.question_key: rules.parse_json(edit.value_json) for edit in edits
        }
        expected += [
            (form_id, q.question_key, q.template_id, edits[-1].respondent_id)
            + route_answer_value(latest_values.get(q.question_key))
            for q in questions_by_template[edits[-1].template_id]
        ]
    result_df = forms.submit_forms(spark, data.path, lake=lake)
    assert_schema(
        result_df,
        """form_id bigint, question_key string, template_id string, respondent_id string,
        value_kind string, answer_text string, answer_numeric double, answer_json string""",
    )
    actual = [
        row | {"answer_json": json.loads(row.answer_json or "null")}
        for row in collect_rows(result_df)
    ]
    assert_rows_equal(actual, expected)

    request_answers = []
    for request in collect_rows(
        lake.table(forms.FORM_REQUESTS).read().select("form_id", "body")
    ):
        body = json.loads(request.body, object_hook=Record)
        assert body.channel == "virtual"
        request_answers += [
            (request.form_id, answer.question_key, body.template_id, body.respondent_id)
            + answer.pick(*NULL_RESPONSE)
            for answer in body.answers
        ]
    assert_rows_equal(request_answers, [row[:4] + row[5:] for row in expected])
