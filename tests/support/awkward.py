"""Generate small tables dense in edge cases: ties, nulls, boundary values and malformed JSON.

All IDs, contacts and payloads are synthetic, and much of the JSON is deliberately corrupted.
The tables satisfy their primary and foreign key constraints, but no others are guaranteed.
"""

import json
import random
from datetime import timedelta

from formlake.schemas import (
    QUESTION_TYPES,
    RESPONSE_EVENT_FIELDS,
    SUBMISSION_EVENT_FIELDS,
)
from tests.support.dataset import parse_utc
from tests.support.rules import decode

TEMPLATE_IDS = [f"T{i}" for i in range(8)]
QUESTION_KEYS = [
    "level",
    "Level",
    "level ",
    "tools",
    "owner",
    "note",
    "été",
    "",
    "😀",
    "ｚ",
]
RESPONDENT_IDS = [
    *["hot"] * 8,
    *[
        "org-1",
        "ORG-1",
        " org-1 ",
        "org-1\t",
        "Société",
        "SOCIÉTÉ",
        "",
        " ",
        "😀" * 120,
    ],
    *(f"org-{i}" for i in range(2, 9)),
]
TEXTS = [
    None,
    None,
    "",
    " \t\v",
    "\u00a0",
    "A",
    "a",
    "B ",
    "é😀",
    '{"a": 1}',
    "null",
    "3",
]
NUMBERS = [None, None, 0, 1, 2, 3, 4, 5, 5, 6, -1, 2**31 - 1, -(2**31)]

BASE_TIMESTAMPS = [
    "1969-12-31T23:30:00",
    "2023-12-31T00:00:00",
    "2024-01-31T00:00:00",
    "2024-03-10T02:30:00",
    "2025-01-01T00:00:00",
    "2025-01-30T00:00:00",
    "2025-07-01T00:00:00",
    "2025-10-01T00:00:00",
    "2025-10-03T00:00:00",
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    1e-6,
    -1e-6,
    0.25,
    60,
    60.000001,
    1800,
    1800.000001,
    3600,
    5400,
    86400 * 7,
    86400 * 90,
]
EDGE_CASE_TIMESTAMPS = [
    "unknown",
    "",
    "2025-02-30T10:00:00",
    "2025-03-01 10:00:00",
    "2025-03-01T10:00",
    "2025-03-01T24:00:00",
    "2025-03-01T10:00:60",
    "2025-03-01T10:00:00.1234567",
    "2025-03-01T10:00:00\n",
    "2025-03-01T10:00:00z",
    "2025-03-01T10:00:00+0200",
    "2025-03-01T10:00:00+02:60",
    "2025-03-01T00:30:00.5+02:00",
    "2025-03-01T23:30:00-03:30",
    "2025-03-01T10:00:00-00:30",
    "2025-03-01T10:00:00Z",
]

# Serialized JSON values that can be substituted for any field's value.
EDGE_CASE_JSON_VALUES = [
    *[
        "null",
        "true",
        "7",
        "-0",
        "3.0",
        "3.5",
        "1e2",
        "2147483648",
        "-2147483648",
        "1" + "0" * 45,
    ],
    *[
        '"3"',
        '"+3"',
        '"-007"',
        '" 3"',
        '"3\\n"',
        '"3.0"',
        '"٣"',
        '"99999999999"',
        '""',
        '"Rating"',
    ],
    *[
        '"{\\"a\\": 1}"',
        '"[\\"\\\\uD83D\\\\uDE00\\"]"',
        "[]",
        "{}",
        '["A", 1, null]',
        "[{}, 2]",
    ],
    '{"z": 1, "a": [true, "\\u00e9😀\\\\uD83D \\"\\n"], "z": {"b": null}}',
    '{"value": ["😀", "A", "A"], "value": ["B", null]}',
    *(json.dumps("😀" * length) for length in (32, 33, 50, 51, 120, 121, 255, 256)),
]
EDGE_CASE_JSON_DOCUMENTS = [
    *[
        None,
        "",
        " \t\v",
        "\u00a0",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        " {}\n",
        "not json",
        "1 2",
    ],
    *[
        "{'question_key': 'a'}",
        '{"answer_numeric": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        "\ufeff{}",
    ],
    *[
        '{"question_key": "a", "answer_text": "open\n}',
        '{"question_key": "a"}, "seal": 1',
    ],
]
STORED_JSON = [
    *[
        None,
        None,
        "null",
        "{}",
        "[]",
        '""',
        "0",
        '["A"]',
        '{"other": null}',
        '{"Value": 1}',
    ],
    *(
        f'{{"value": {value}}}'
        for value in ["null", "true", "false", '"true"', '""', '" "', "0"]
    ),
    *(
        f'{{"value": {value}}}'
        for value in ["[ ]", "{ }", '"[]"', "[null]", '["3", 3]', '["A"]']
    ),
    '{"value": ["A", "B", "A", "\\u00e9"]}',
    '{"value": ["A"], "value": null}',
    '{"value": null, "value": ["B", "é"]}',
]
OPTIONS = [
    *[None, "[]", '{"options": {"label": "A"}}', '{"options": []}'],
    '{"options": [{"label": "A"}, {"label": "B"}, {"label": "\\u00e9"}, {"label": "A"}]}',
    '{"options": [{"label": 3}, "A", null, {"id": 1}, {"label": "B "}, {"label": "3"}]}',
]
CONTACTS = [
    '"a@x.example"',
    '" A@X.example "',
    '"é@x.example"',
    '"É@x.example"',
    '" "',
    "7",
    "null",
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    templates, questions = _generate_templates_and_questions(rng)
    submissions, responses = _generate_submissions_and_responses(rng)
    submission_payloads, response_payloads = _generate_payloads(rng)
    return {
        "templates": templates,
        "questions": questions,
        "submissions": submissions,
        "responses": responses,
        "submission_facts": [
            decode(payload, SUBMISSION_EVENT_FIELDS)
            for payload in rng.choices(submission_payloads, k=200)
        ],
        "response_facts": [
            decode(payload, RESPONSE_EVENT_FIELDS)
            for payload in rng.choices(response_payloads, k=700)
        ],
        "submission_messages": _generate_messages(rng, submission_payloads),
        "response_messages": _generate_messages(rng, response_payloads),
        "api_requests": _add_duplicates(rng, _generate_requests(rng)),
        "answer_edits": _add_duplicates(rng, _generate_edits(rng)),
        "outcome_reviews": [
            {
                "review_id": review_id,
                "respondent_id": rng.choice([*RESPONDENT_IDS, "stranger"]),
                "reviewed_at": _random_timestamp(rng),
                "verdict": rng.choice(
                    ["ready", "developing", "at_risk", "Ready", None]
                ),
            }
            for review_id in range(120)
        ],
        "served_predictions": _add_duplicates(rng, _generate_predictions(rng)),
        "scoring_rules": _generate_scoring_rules(rng, questions),
    }


def _random_timestamp(rng):
    return parse_utc(rng.choice(BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(TIME_OFFSETS_SECONDS)
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _build_json_object(fields):
    """Build a JSON object string from (field name, serialized value) pairs."""
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"


def _serialize_fields(document):
    return [(name, json.dumps(value)) for name, value in document.items()]


def _generate_mutated_documents(rng, make_document):
    """Generate JSON strings with each field in turn missing, renamed, duplicated or set to each edge-case value."""
    documents = list(EDGE_CASE_JSON_DOCUMENTS)
    for name in make_document():
        for edge_case_value in EDGE_CASE_JSON_VALUES:
            other_fields = [
                field
                for field in _serialize_fields(make_document())
                if field[0] != name
            ]
            documents.append(
                _build_json_object([*other_fields, (name, edge_case_value)])
            )
        fields = _serialize_fields(make_document())
        documents.append(
            _build_json_object(
                (key.upper() if key == name else key, value) for key, value in fields
            )
        )
        documents.append(
            _build_json_object([*fields, (name, rng.choice(EDGE_CASE_JSON_VALUES))])
        )
        documents.append(
            _build_json_object([(name, rng.choice(EDGE_CASE_JSON_VALUES)), *fields])
        )
    valid_json = json.dumps(make_document())
    documents += [
        valid_json + suffix
        for suffix in ("}", "]", " x", "\r\n", "\f", "{}", ', "a": {}')
    ]
    return [
        *documents,
        valid_json[:-1],
        valid_json[:-1] + "]",
        valid_json[:40],
        valid_json[:40] + "}",
        f"[{valid_json}]",
    ]


def _generate_templates_and_questions(rng):
    templates = [
        {
            "template_id": template_id,
            "name": rng.choice(["Audit", "Audit", "Audit", "audit", "Audit "]),
            "version": rng.choice([1, 1, 2]),
            "status": rng.choice(
                ["published", "published", "published", "draft", "Published"]
            ),
            "definition_json": rng.choice(["{}", "[]", '{"intro": "é"}']),
            "created_at": parse_utc(rng.choice(BASE_TIMESTAMPS[2:5])),
        }
        for template_id in TEMPLATE_IDS
    ]
    questions = [
        {
            "question_id": f"{template_id}/{key}",
            "template_id": template_id,
            "section_key": rng.choice(["people", "People", "😀", "ｚ"]),
            "question_key": key,
            "prompt": "How?",
            "question_type": rng.choice(
                [*QUESTION_TYPES, "rating", "rating", "multi_select"]
            ),
            "required": rng.random() < 0.25 and template_id != "T1",
            "options_json": rng.choice(OPTIONS + OPTIONS[-2:]),
            "ordinal": rng.choice([-1, 1, 1, 5]),
        }
        for template_id in TEMPLATE_IDS[1:]
        for key in rng.sample(QUESTION_KEYS, 8)
    ]
    return templates, questions


def _generate_submissions_and_responses(rng):
    def generate_answers():
        return [
            {
                "question_key": key,
                "answer_text": rng.choice(TEXTS + [None] * 8),
                "answer_numeric": rng.choice(NUMBERS + [None] * 8),
                "answer_json": rng.choice(STORED_JSON),
            }
            for key in rng.sample([*QUESTION_KEYS, "unasked"], rng.randint(0, 10))
        ]

    resubmitted_answers = [
        [],
        [{"question_key": "note", "answer_text": ""}],
        [{"question_key": "note"}],
    ]
    submissions, responses = [], []
    for i in range(300):
        is_resubmission = i >= 220
        metadata_choices = [
            None,
            "{}",
            "[]",
            "{}",
            "{}",
            _build_json_object([("contact", rng.choice(CONTACTS))]),
        ]
        submissions.append(
            {
                "submission_id": f"S{i}",
                "template_id": (
                    "T1" if is_resubmission else rng.choice(TEMPLATE_IDS[:-1])
                ),
                "respondent_id": (
                    "hot" if is_resubmission else rng.choice(RESPONDENT_IDS)
                ),
                "status": "submitted",
                "submitted_at": _random_timestamp(rng),
                "channel": rng.choice(["virtual", "Virtual", ""]),
                "metadata_json": rng.choice(metadata_choices) if i < 60 else None,
            }
        )
        responses += [
            {"response_id": f"R{i}.{answer_index}", "submission_id": f"S{i}", **answer}
            | {"updated_at": _random_timestamp(rng)}
            for answer_index, answer in enumerate(
                rng.choice(resubmitted_answers)
                if is_resubmission
                else generate_answers()
            )
        ]
    return submissions, responses


def _generate_payloads(rng):
    def make_event(event_type, id_range):
        valid_timestamp = _random_timestamp(rng).replace(tzinfo=None).isoformat()
        return {
            "event_type": event_type,
            "event_time": (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.2
                else valid_timestamp
            ),
            "submission_id": f"S{rng.choice([0, 1, rng.choice(id_range), rng.choice(id_range)])}",
            "template_id": rng.choice([*TEMPLATE_IDS[:4], "unknown"]),
            "respondent_id": rng.choice(RESPONDENT_IDS),
        }

    def make_submission_event():
        return make_event("assessment_submitted", range(20, 200)) | {
            "channel": rng.choice(["virtual", "phone", ""]),
            "answer_count": rng.choice([0, 1, 2, 3, 2**31 - 1]),
            "metadata": {"source": "web", "tries": 2},
        }

    def make_response_event():
        return make_event("response_recorded", range(150)) | {
            "question_key": rng.choice(QUESTION_KEYS),
            "answer_text": rng.choice(TEXTS),
            "answer_numeric": rng.choice(NUMBERS),
            "answer_json": json.loads(rng.choice(STORED_JSON) or "null"),
        }

    return _generate_mutated_documents(rng, make_submission_event), [
        *_generate_mutated_documents(rng, make_response_event),
        *(json.dumps(make_response_event(), ensure_ascii=False) for _ in range(500)),
    ]


def _generate_messages(rng, payloads):
    return [
        {
            "message_key": rng.choice([None, b"", "é ".encode(), b"S1", b"S2"]),
            "message_value": None if payload is None else payload.encode(),
            "topic_partition": i % 2,
            "topic_offset": i // 2,
            "broker_time": _random_timestamp(rng),
        }
        for i, payload in enumerate(_add_duplicates(rng, payloads))
    ]


def _generate_requests(rng):
    def make_question(key="level"):
        return {
            "section_key": "people",
            "question_key": key,
            "prompt": "How?",
            "question_type": rng.choice(QUESTION_TYPES),
            "required": True,
            "options": rng.choice([None, [], [{"label": "é"}, {}]]),
            "ordinal": 3,
        }

    def make_answer(key="level"):
        return {
            "question_key": key,
            "answer_text": rng.choice(TEXTS),
            "answer_numeric": rng.choice(NUMBERS),
            "answer_json": rng.choice([None, ["A", None], {"value": True}, {}, []]),
        }

    def make_template():
        return {
            "name": rng.choice(["Audit", "Audit", "New"]),
            "version": rng.choice([1, 2]),
            "status": "draft",
            "definition_json": {"intro": None},
            "questions": [
                make_question(key)
                for key in rng.choices(QUESTION_KEYS, k=rng.randint(0, 3))
            ],
        }

    def make_submission():
        return {
            "template_id": rng.choice([*TEMPLATE_IDS, "t1"]),
            "respondent_id": rng.choice(RESPONDENT_IDS),
            "channel": "phone",
            "metadata_json": {"contact": None, "nested": {"a": [1.5]}},
            "answers": [
                make_answer(key)
                for key in rng.choices(QUESTION_KEYS, k=rng.randint(0, 3))
            ],
        }

    def generate_bodies(make_body, array_field, make_item):
        bodies = _generate_mutated_documents(rng, make_body)
        for item in _generate_mutated_documents(rng, make_item):
            fields = [
                field
                for field in _serialize_fields(make_body())
                if field[0] != array_field
            ]
            items_json = f"[{json.dumps(make_item('first'))}, {item}]"
            bodies.append(
                _build_json_object(
                    [*fields[rng.random() < 0.1 :], (array_field, items_json)]
                )
            )
        return bodies

    requests = [
        ("/templates", body)
        for body in generate_bodies(make_template, "questions", make_question)
    ]
    requests += [
        ("/submissions", body)
        for body in generate_bodies(make_submission, "answers", make_answer)
    ]
    requests += [
        (route, json.dumps(make_submission()))
        for route in ("/Submissions", "", "/templates")
    ]
    return [
        {
            "request_id": i - 5,
            "received_at": _random_timestamp(rng),
            "route": route,
            "body": body,
        }
        for i, (route, body) in enumerate(requests)
    ]


def _generate_edits(rng):
    values = [
        *EDGE_CASE_JSON_VALUES,
        *EDGE_CASE_JSON_DOCUMENTS,
        '"Weekly"',
        "4",
        "false",
        '["unfinished',
    ]
    return [
        {
            "edit_id": edit_id,
            "form_id": rng.choice([0, rng.randrange(-40, 40) * 5000]),
            "template_id": rng.choice([*TEMPLATE_IDS, "unknown"]),
            "respondent_id": rng.choice([*RESPONDENT_IDS, None]),
            "question_key": rng.choice([*QUESTION_KEYS, "level", "level", "unasked"]),
            "value_json": rng.choice(values),
            "edited_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
        }
        for edit_id in range(700)
    ]


def _generate_predictions(rng):
    scores = [
        None,
        -1.0,
        float("nan"),
        0.0,
        1.0,
        1.5,
        0.5,
        0.5,
        0.500001,
        0.499999,
        1e-12,
    ]
    return [
        {
            "prediction_id": prediction_id,
            "model_version": rng.choice(["v1", "V1"]),
            "respondent_id": rng.choice([*RESPONDENT_IDS, "stranger"]),
            "predicted_at": _random_timestamp(rng),
            "churn_score": rng.choice([*scores, rng.random(), rng.random()]),
        }
        for prediction_id in range(500)
    ]


def _generate_scoring_rules(rng, questions):
    targets = [
        (question["template_id"], question["question_key"]) for question in questions
    ] + [("unknown", "level")]
    return [
        {
            "rule_id": rule_id,
            "template_id": template_id,
            "score_name": rng.choice(["risk", "Risk", ""]),
            "question_key": key,
            "kind": rng.choice(
                ["range", "scale", "choice", "picks", "yes", "no", "Scale"]
            ),
            "points": rng.choice([None, 0, 1, 7, -1000, 1000]),
            "low": rng.choice(NUMBERS),
            "high": rng.choice(NUMBERS),
            "choices": rng.choice(
                [None, [], [None], ["A", "A", None, "é"], ["B", "3", ""]]
            ),
        }
        for rule_id, (template_id, key) in enumerate(rng.choices(targets, k=300))
    ]
