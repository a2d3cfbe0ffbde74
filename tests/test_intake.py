"""Test request intake against a reference validator that processes one request at a time."""

import json
import re
from collections import Counter
from datetime import timedelta

import pytest

from formlake import names
from formlake.functions.keys import ULID_ALPHABET
from formlake.plans import dimensions, flows, intake
from formlake.schemas import QUESTION_TYPES
from formlake.streaming.requests import stream_submission_intake
from tests.support.compare import (
    assert_schema,
    assert_rows_equal,
    group_rows,
    mean,
    collect_rows,
)
from tests.support.dataset import DataFolder, Record, parse_utc
from tests.support.restarts import delete_last_checkpoint_commits, reopen_lake
from tests.support.rules import is_int32, parse_json

REQUIRED = object()

# Each schema below maps a field name to (type check, default, maximum length).
STRING = lambda value: type(value) is str
OBJECT = lambda value: type(value) is dict


def is_integer(value):
    if type(value) is str:
        return bool(re.fullmatch("[+-]?[0-9]+", value))
    return type(value) in (int, float) and value == int(value)


QUESTION_SCHEMA = {
    "section_key": (STRING, REQUIRED, 120),
    "question_key": (STRING, REQUIRED, 120),
    "prompt": (STRING, REQUIRED, None),
    "question_type": (STRING, REQUIRED, None),
    "required": (lambda value: type(value) is bool, False, None),
    "options": (
        lambda value: type(value) is list and all(map(OBJECT, value)),
        None,
        None,
    ),
    "ordinal": (is_integer, REQUIRED, None),
}
ANSWER_SCHEMA = {
    "question_key": (STRING, REQUIRED, 120),
    "answer_text": (STRING, None, None),
    "answer_numeric": (is_integer, None, None),
    "answer_json": (lambda value: type(value) in (dict, list), None, None),
}
BODY_SCHEMAS = {
    "/templates": {
        "name": (STRING, REQUIRED, 255),
        "version": (is_integer, 1, None),
        "status": (STRING, "published", 32),
        "definition_json": (OBJECT, {}, None),
        "questions": (lambda value: type(value) is list, REQUIRED, None),
    },
    "/submissions": {
        "template_id": (STRING, REQUIRED, None),
        "respondent_id": (STRING, REQUIRED, 120),
        "channel": (STRING, "virtual", 50),
        "metadata_json": (OBJECT, {}, None),
        "answers": (lambda value: type(value) is list, REQUIRED, None),
    },
}
ITEM_SCHEMAS = {"questions": QUESTION_SCHEMA, "answers": ANSWER_SCHEMA}


def validate_document(document, schema, path, errors):
    """Return the document as a typed record, appending any validation errors to ``errors``."""
    if type(document) is not dict:
        errors.append((path or "$", "not_object"))
        return None
    record = Record()
    for name, (type_check, default, max_length) in schema.items():
        field_path, value = f"{path}.{name}".lstrip("."), document.get(name, default)
        if value is REQUIRED:
            errors.append((field_path, "missing"))
        elif value is None and default is None:
            pass
        elif not type_check(value):
            errors.append((field_path, "wrong_type"))
        elif name == "question_type" and value not in QUESTION_TYPES:
            errors.append((field_path, "bad_choice"))
        elif name in ITEM_SCHEMAS:
            value = [
                validate_document(v, ITEM_SCHEMAS[name], f"{name}[{i}]", errors)
                for i, v in enumerate(value)
            ]
        elif (
            type_check is is_integer
            and not is_int32(value := int(value))
            or max_length
            and len(value) > max_length
        ):
            errors.append((field_path, "over_limit"))
        record[name] = value
    return record


def classify_requests(data):
    template_ids = {template.template_id for template in data["templates"]}
    for request in {row.request_id: row for row in data["api_requests"]}.values():
        errors, body, outcome = [], None, "unknown_route"
        if request.route in BODY_SCHEMAS:
            body = validate_document(
                parse_json(request.body), BODY_SCHEMAS[request.route], "", errors
            )
            if errors:
                only_limit_errors = {reason for _, reason in errors} == {"over_limit"}
                outcome = "over_limit" if only_limit_errors else "invalid_body"
            elif len({i.question_key for i in get_body_items(body)}) < len(
                get_body_items(body)
            ):
                outcome = "repeated_key"
            elif "template_id" in body and body.template_id not in template_ids:
                outcome = "unknown_template"
            else:
                outcome = "accepted"
        yield Record(request | (body or {}), faults=errors, outcome=outcome)


def get_body_items(body):
    return body.get("questions", body.get("answers"))


def get_accepted_requests(data, route):
    return [
        request
        for request in classify_requests(data)
        if (request.route, request.outcome) == (route, "accepted")
    ]


def get_accepted_answers(data):
    return [
        Record(request | a)
        for request in get_accepted_requests(data, "/submissions")
        for a in request.answers
    ]


def assert_quarantined(lake, data, route):
    assert_rows_equal(
        lake.table(intake.REJECTED_REQUESTS)
        .read()
        .select("request_id", "body", "outcome"),
        [
            request.pick("request_id", "body", "outcome")
            for request in classify_requests(data)
            if request.outcome != "accepted" and route in (None, request.route)
        ],
    )


def assert_ulid_keys(rows, key_col, timestamp_col, *natural_key_cols):
    """Assert that non-null keys are ULIDs of the row timestamps and map one-to-one to natural keys."""
    rows = [row for row in rows if row[key_col] is not None]
    for row in rows:
        assert re.fullmatch(f"[0-7][{ULID_ALPHABET}]{{25}}", row[key_col])
        digits = map(ULID_ALPHABET.index, reversed(row[key_col][:10]))
        epoch_ms = sum(digit * 32**position for position, digit in enumerate(digits))
        assert epoch_ms == max(
            (row[timestamp_col] - parse_utc("1970-01-01")) // timedelta(milliseconds=1),
            0,
        )
    pairs = {(row[key_col], row.pick(*natural_key_cols)) for row in rows}
    assert (
        len(pairs)
        == len({ulid for ulid, _ in pairs})
        == len({natural_key for _, natural_key in pairs})
    )


def normalize_rows(rows, drop_cols, json_col):
    """Drop the given generated key columns and parse the JSON text in ``json_col``."""
    return [
        {
            k: json.loads(v) if k == json_col and v else v
            for k, v in row.items()
            if k not in drop_cols
        }
        for row in rows
    ]


@pytest.mark.parametrize(
    ("job", "route"),
    [
        (intake.validate_template_requests, "/templates"),
        (intake.validate_submission_requests, "/submissions"),
    ],
)
def test_reports_all_schema_violations(spark, data, job, route):
    expected = [
        (request.request_id, path, reason)
        for request in classify_requests(data)
        for path, reason in request.faults
        if request.route == route and reason != "over_limit"
    ]
    assert_rows_equal(
        job(spark, data.path), expected, "request_id bigint, path string, reason string"
    )


def test_edge_case_requests_cover_all_outcomes(awkward):
    assert len({request.outcome for request in classify_requests(awkward)}) == 6


def test_assigns_one_outcome_per_request(spark, data, lake):
    assert_rows_equal(
        intake.decide_requests(spark, data.path, lake=lake),
        [
            request.pick("request_id", "route", "outcome")
            for request in classify_requests(data)
        ],
        "request_id bigint, route string, outcome string",
    )
    assert_quarantined(lake, data, None)


def test_templates_are_stored_with_their_questions(spark, data, lake):
    result = intake.intake_templates(spark, data.path, lake=lake)
    assert_schema(
        result,
        """request_id bigint, question_key string, template_id string, name string, version int,
        status string, created_at timestamp, question_id string, section_key string, prompt string,
        question_type string, required boolean, ordinal int, options_json string, option_count int""",
    )
    requests = get_accepted_requests(data, "/templates")
    expected = [
        (
            request.request_id,
            q.question_key,
            *request.pick("name", "version", "status", "received_at"),
        )
        + q.pick("section_key", "prompt", "question_type", "required", "ordinal")
        + (({"options": q.options}, len(q.options)) if q.options else (None, None))
        for request in requests
        for q in request.questions or [Record.fromkeys(QUESTION_SCHEMA)]
    ]
    rows = collect_rows(result)
    assert_rows_equal(
        normalize_rows(rows, ["template_id", "question_id"], "options_json"), expected
    )
    assert_ulid_keys(rows, "template_id", "created_at", "request_id")
    assert_ulid_keys(rows, "question_id", "created_at", "request_id", "question_key")
    stored_templates = collect_rows(
        lake.table(names.TEMPLATES).read().select("request_id", "definition_json")
    )
    assert_rows_equal(
        normalize_rows(stored_templates, [], "definition_json"),
        [request.pick("request_id", "definition_json") for request in requests],
    )
    assert_quarantined(lake, data, "/templates")


def test_submissions_are_stored_and_published(spark, data, lake):
    result = intake.intake_submissions(spark, data.path, lake=lake)
    assert_schema(
        result,
        """request_id bigint, submission_id string, template_id string, respondent_id string,
        status string, submitted_at timestamp, channel string, metadata_json string,
        response_count bigint""",
    )
    expected = [
        (*request.pick("request_id", "template_id", "respondent_id"), "submitted")
        + (
            *request.pick("received_at", "channel", "metadata_json"),
            len(request.answers),
        )
        for request in get_accepted_requests(data, "/submissions")
    ]
    rows = collect_rows(result)
    assert_rows_equal(
        normalize_rows(rows, ["submission_id"], "metadata_json"), expected
    )
    assert_ulid_keys(rows, "submission_id", "submitted_at", "request_id")
    assert_quarantined(lake, data, "/submissions")
    message_counts = Counter(
        (message.topic, message.message_key.decode())
        for message in collect_rows(lake.topics().read_both(spark))
    )
    assert message_counts == Counter(
        {("submissions", row.submission_id): 1 for row in rows}
        | {("responses", row.submission_id): row.response_count for row in rows}
    )


def test_answers_are_stored_as_responses(spark, data):
    result = intake.intake_responses(spark, data.path)
    assert_schema(
        result,
        """request_id bigint, question_key string, response_id string, submission_id string,
        answer_text string, answer_numeric int, answer_json string, wrapped boolean,
        updated_at timestamp""",
    )
    expected = [
        answer.pick("request_id", "question_key", "answer_text", "answer_numeric")
        + (
            (answer.answer_json, False, answer.received_at)
            if OBJECT(answer.answer_json)
            else ({"value": answer.answer_json}, True, answer.received_at)
        )
        for answer in get_accepted_answers(data)
    ]
    rows = collect_rows(result)
    assert_rows_equal(
        normalize_rows(rows, ["response_id", "submission_id"], "answer_json"), expected
    )
    assert_ulid_keys(rows, "submission_id", "updated_at", "request_id")
    assert_ulid_keys(rows, "response_id", "updated_at", "request_id", "question_key")


def make_event(request, event_type, submission_ids):
    return Record(
        event_type=event_type,
        event_time=request.received_at.replace(tzinfo=None).isoformat(),
        submission_id=submission_ids[request.request_id],
        template_id=request.template_id,
        respondent_id=request.respondent_id,
    )


def test_submission_events_round_trip(spark, data):
    result = intake.publish_submission_events(spark, data.path)
    assert_schema(
        result,
        """request_id bigint, message_key string, payload string, event_type string,
        event_time string, template_id string, respondent_id string, channel string,
        answer_count int""",
    )
    rows, expected = collect_rows(result), []
    submission_ids = {row.request_id: row.message_key for row in rows}
    for request in get_accepted_requests(data, "/submissions"):
        event = make_event(request, "assessment_submitted", submission_ids)
        event.update(
            channel=request.channel,
            answer_count=len(request.answers),
            metadata=request.metadata_json,
        )
        expected.append(
            (
                request.request_id,
                event.submission_id,
                event,
                *event.pick(*result.columns[3:]),
            )
        )
    assert_rows_equal(normalize_rows(rows, [], "payload"), expected)
    assert len(set(submission_ids.values())) == len(submission_ids)


def test_response_events_round_trip(spark, data):
    result = intake.publish_response_events(spark, data.path)
    assert_schema(
        result,
        """request_id bigint, question_key string, message_key string, payload string,
        event_type string, event_time string, template_id string, respondent_id string,
        answer_text string, answer_numeric int, json_kind string""",
    )
    rows, expected = collect_rows(result), []
    submission_ids = {row.request_id: row.message_key for row in rows}
    for answer in get_accepted_answers(data):
        event = make_event(answer, "response_recorded", submission_ids)
        event.update({name: answer[name] for name in ANSWER_SCHEMA})
        json_type = {dict: "object", list: "list"}.get(type(answer.answer_json), "none")
        expected.append(
            (answer.request_id, answer.question_key, event.submission_id, event)
            + (*event.pick(*result.columns[4:-1]), json_type)
        )
    assert_rows_equal(normalize_rows(rows, [], "payload"), expected)


def expected_overview(data):
    return [
        (
            *key,
            len(rows),
            mean(r.answer_numeric for r in rows),
            len({r.respondent_id for r in rows}),
        )
        for key, rows in group_rows(
            get_accepted_answers(data), "template_id question_key"
        ).items()
    ]


def test_requests_to_overview_end_to_end(spark, data, lake):
    assert_rows_equal(
        flows.requests_to_overview(spark, data.path, lake=lake),
        expected_overview(data),
        """template_id string, question_key string, responses bigint, avg_score double,
        unique_respondents bigint""",
    )
    declared_count = sum(
        row.answer_count
        for row in collect_rows(lake.table(names.SILVER_SUBMISSIONS).read())
    )
    assert (
        declared_count
        == lake.table(names.RESPONSES).count()
        == len(get_accepted_answers(data))
    )


def expected_dimension(data):
    existing = [
        Record(t, source_id=t.template_id, tie=(0, t.template_id))
        for t in data["templates"]
    ]
    incoming = [
        Record(
            r,
            source_id=str(r.request_id),
            created_at=r.received_at,
            tie=(1, r.request_id),
        )
        for r in get_accepted_requests(data, "/templates")
    ]

    def compute_valid_to(versions):
        valid_to_by_id = {}
        for history in group_rows(versions, "name").values():
            history.sort(key=lambda row: row.pick("created_at", "version", "tie"))
            for version, next_version in zip(
                history, [*history[1:], None], strict=True
            ):
                valid_to_by_id[version.source_id] = (
                    next_version and next_version.created_at
                )
        return valid_to_by_id

    valid_to_before = compute_valid_to(existing)
    valid_to_after = compute_valid_to(existing + incoming)
    for template in existing + incoming:
        valid_to = valid_to_after[template.source_id]
        outcome = "inserted"
        if template.source_id in valid_to_before:
            outcome = (
                "kept" if valid_to_before[template.source_id] == valid_to else "updated"
            )
        yield (
            *template.pick("source_id", "name", "version", "status", "created_at"),
            valid_to,
            not valid_to,
            outcome,
        )


def test_requested_templates_are_merged_into_the_dimension(spark, data):
    assert_rows_equal(
        dimensions.merge_dim_template(spark, data.path),
        expected_dimension(data),
        """source_id string, name string, version int, status string, valid_from timestamp,
        valid_to timestamp, is_current boolean, outcome string""",
    )


def test_incremental_intake_deduplicates_overlapping_batches(
    spark, awkward, lake, tmp_path
):
    request_log = awkward["api_requests"]
    dataset = DataFolder.create(tmp_path, templates=awkward["templates"])
    for batch in (request_log[:400], request_log[300:]):
        dataset.add("api_requests", batch)
        overview_df = flows.requests_to_overview(spark, dataset.path, lake=lake)
        templates_df = intake.intake_templates(spark, dataset.path, lake=lake)
        outcomes_df = intake.decide_requests(spark, dataset.path, lake=lake)
        dimension_df = dimensions.merge_dim_template(spark, dataset.path, lake=lake)
    assert_rows_equal(overview_df, expected_overview(awkward))
    assert_rows_equal(templates_df, intake.intake_templates(spark, awkward.path))
    assert_rows_equal(dimension_df, expected_dimension(awkward))
    assert outcomes_df.count() == len({request.request_id for request in request_log})
    assert lake.table(names.RESPONSES).count() == len(get_accepted_answers(awkward))


def test_rerun_completes_intake_interrupted_after_write(spark, awkward, lake):
    stored_count = intake.intake_responses(spark, awkward.path, lake=lake).count()
    intake.intake_submissions(spark, awkward.path, lake=lake)
    assert lake.table(names.RESPONSES).count() == stored_count
    assert lake.topics().responses.read(spark).count() == stored_count


def test_streaming_intake_matches_batch_intake(spark, awkward, lake, tmp_path):
    request_log = awkward["api_requests"]
    dataset = DataFolder.create(
        tmp_path, templates=awkward["templates"], api_requests=request_log[:400]
    )
    stream_submission_intake(spark, dataset.path, lake=lake)
    dataset.add("api_requests", request_log[300:])
    delete_last_checkpoint_commits(lake)
    submissions_df = stream_submission_intake(
        spark, dataset.path, lake=reopen_lake(lake)
    )
    assert_rows_equal(submissions_df, intake.intake_submissions(spark, awkward.path))
    assert lake.topics().submissions.read(spark).count() == submissions_df.count()
    assert lake.topics().responses.read(spark).count() == len(
        get_accepted_answers(awkward)
    )
