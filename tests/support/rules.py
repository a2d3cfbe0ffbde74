"""Row-level rules in plain Python, used by the reference implementations of the jobs."""

import json
import re
from datetime import UTC, datetime

from formlake.schemas import RESPONSE_EVENT_FIELDS, SUBMISSION_EVENT_FIELDS
from tests.support.dataset import Record

INVALID_JSON = object()
WHITESPACE = " \t\n\v\f\r"
TOPIC_TABLES = {"submissions": "submission_messages", "responses": "response_messages"}

_ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)


def parse_json(text):
    """Return the parsed JSON value, or INVALID_JSON if parsing fails."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(decode_text(text), parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def decode_text(value):
    return value.decode() if isinstance(value, bytes) else value


def get_json_field(text, name):
    document = parse_json(text)
    return document.get(name) if isinstance(document, dict) else None


def filter_strings(value):
    return (
        [item for item in value if isinstance(item, str)]
        if isinstance(value, list)
        else None
    )


def is_int32(value):
    return type(value) is int and -(2**31) <= value < 2**31


def event_ts(text):
    if text is None or not _ISO_TIMESTAMP_PATTERN.fullmatch(text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _to_json_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def decode(payload, field_types):
    document = parse_json(payload)
    document = document if isinstance(document, dict) else {}

    def cast_value(value, data_type):
        if data_type == "string":
            return _to_json_text(value)
        if data_type == "int":
            return value if is_int32(value) else None
        return (
            {k: _to_json_text(v) for k, v in value.items()}
            if isinstance(value, dict)
            else None
        )

    return Record(
        {
            name: cast_value(document.get(name), data_type)
            for name, data_type in field_types.items()
        }
    )


def submission_events(data):
    return [
        decode(row.message_value, SUBMISSION_EVENT_FIELDS)
        for row in data["submission_messages"]
    ]


def response_events(data):
    return [
        decode(row.message_value, RESPONSE_EVENT_FIELDS)
        for row in data["response_messages"]
    ]


def parse_timestamped_events(events, *required_keys):
    """Add ``event_ts`` and drop events with an invalid timestamp or a null required key."""
    timestamped = [
        Record(event, event_ts=event_ts(event.event_time)) for event in events
    ]
    return [
        event
        for event in timestamped
        if None not in event.pick("event_ts", *required_keys)
    ]


def union_topic_messages(data):
    return [
        Record(row, topic=topic)
        for topic, table in TOPIC_TABLES.items()
        for row in data[table]
    ]


def violations(message):
    document = parse_json(message.message_value)
    if not isinstance(document, dict):
        return [("$", "not_object")]
    required = [
        "event_type",
        "event_time",
        "submission_id",
        "template_id",
        "respondent_id",
    ]
    optional = []
    if message.topic == "submissions":
        required += ["channel", "answer_count"]
    else:
        required += ["question_key"]
        optional += ["answer_text", "answer_numeric"]
    errors = [(name, "missing") for name in required if document.get(name) is None]
    for name in required + optional:
        value = document.get(name)
        has_valid_type = (
            is_int32(value)
            if name in ("answer_count", "answer_numeric")
            else type(value) is str
        )
        if value is not None and not has_valid_type:
            errors.append((name, "wrong_type"))
    return errors


def is_answered(response):
    if response.answer_numeric is not None or (response.answer_text or "").strip(
        WHITESPACE
    ):
        return True
    value = parse_json(response.answer_json)
    if isinstance(value, dict):
        value = value.get("value", value)
    return value is not INVALID_JSON and value not in (None, "", [], {})


def get_option_labels(question):
    options = get_json_field(question.options_json, "options")
    options = options if isinstance(options, list) else []
    return filter_strings(
        [option.get("label") for option in options if isinstance(option, dict)]
    )


def answers(data):
    """Join each stored response to its submission and attach its ``question`` (None if unmatched)."""
    submissions = {row.submission_id: row for row in data["submissions"]}
    questions = {
        row.pick("template_id", "question_key"): row for row in data["questions"]
    }
    joined = [Record(submissions[row.submission_id] | row) for row in data["responses"]]
    return [
        Record(row, question=questions.get(row.pick("template_id", "question_key")))
        for row in joined
    ]


def ratings(data):
    return [
        answer
        for answer in answers(data)
        if answer.question
        and answer.question.question_type == "rating"
        and answer.answer_numeric in range(1, 6)
    ]
