"""Schemas for the events and for the tables in a dataset folder."""

from collections.abc import Mapping

STRING_MAP = "map<string,string>"

# Fields of the two event types, which are also the columns of the silver fact tables.
SUBMISSION_EVENT_FIELDS = {
    "event_type": "string",
    "event_time": "string",
    "submission_id": "string",
    "template_id": "string",
    "respondent_id": "string",
    "channel": "string",
    "answer_count": "int",
    "metadata": STRING_MAP,
}
RESPONSE_EVENT_FIELDS = {
    "event_type": "string",
    "event_time": "string",
    "submission_id": "string",
    "template_id": "string",
    "respondent_id": "string",
    "question_key": "string",
    "answer_text": "string",
    "answer_numeric": "int",
    "answer_json": STRING_MAP,
}

# Question types allowed in a template.
QUESTION_TYPES = (
    "text",
    "number",
    "single_select",
    "multi_select",
    "boolean",
    "rating",
)

# Maximum lengths, in code points, that the operational store accepts.
MAX_LENGTHS = {
    "template_id": 26,
    "submission_id": 26,
    "name": 255,
    "status": 32,
    "section_key": 120,
    "question_key": 120,
    "respondent_id": 120,
    "channel": 50,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


MESSAGE_SCHEMA = (
    "message_key binary, message_value binary, topic_partition int, topic_offset bigint, "
    "broker_time timestamp"
)

TABLE_SCHEMAS = {
    "templates": (
        "template_id string, name string, version int, status string, definition_json string, "
        "created_at timestamp"
    ),
    "questions": (
        "question_id string, template_id string, section_key string, question_key string, "
        "prompt string, question_type string, required boolean, options_json string, ordinal int"
    ),
    "submissions": (
        "submission_id string, template_id string, respondent_id string, status string, "
        "submitted_at timestamp, channel string, metadata_json string"
    ),
    "responses": (
        "response_id string, submission_id string, question_key string, answer_text string, "
        "answer_numeric int, answer_json string, updated_at timestamp"
    ),
    "submission_messages": MESSAGE_SCHEMA,
    "response_messages": MESSAGE_SCHEMA,
    "submission_facts": to_ddl(SUBMISSION_EVENT_FIELDS),
    "response_facts": to_ddl(RESPONSE_EVENT_FIELDS),
    "api_requests": "request_id bigint, received_at timestamp, route string, body string",
    "answer_edits": (
        "edit_id bigint, form_id bigint, template_id string, respondent_id string, "
        "question_key string, value_json string, edited_at timestamp, received_at timestamp"
    ),
    "outcome_reviews": (
        "review_id bigint, respondent_id string, reviewed_at timestamp, verdict string"
    ),
    "served_predictions": (
        "prediction_id bigint, model_version string, respondent_id string, "
        "predicted_at timestamp, churn_score double"
    ),
    "scoring_rules": (
        "rule_id bigint, template_id string, score_name string, question_key string, kind string, "
        "points int, low int, high int, choices array<string>"
    ),
}
