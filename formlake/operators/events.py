"""Encode events as keyed JSON messages, and convert messages to raw bronze or typed silver rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    parse_json,
    struct,
    to_json,
    when,
)

from formlake import names
from formlake.functions import variants
from formlake.functions.columns import let, evaluate_once
from formlake.functions.times import format_event_time, parse_event_time
from formlake.operators.payloads import with_event
from formlake.schemas import RESPONSE_EVENT_FIELDS, SUBMISSION_EVENT_FIELDS

_EVENT_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def encode_submissions(submissions: DataFrame) -> DataFrame:
    """Encode each stored submission as a message. The input must include ``answer_count``."""
    events = submissions.withColumns(
        {
            "event_type": lit(names.SUBMISSION_EVENT_TYPE),
            "event_time": format_event_time("submitted_at"),
            "metadata": expr("parse_json(coalesce(metadata_json, '{}'))"),
        }
    )
    return encode(events.select(*SUBMISSION_EVENT_FIELDS))


def encode_responses(answers: DataFrame) -> DataFrame:
    """Encode each answer as a message.

    The input must include the submission's ``template_id`` and ``respondent_id``.
    """
    events = answers.withColumns(
        {
            "event_type": lit(names.RESPONSE_EVENT_TYPE),
            "event_time": format_event_time("updated_at"),
            "answer_json": parse_json("answer_json"),
        }
    )
    return encode(events.select(*RESPONSE_EVENT_FIELDS))


def encode(df: DataFrame, key: str = "submission_id") -> DataFrame:
    """Encode each row as a message holding a UTF-8 JSON object of all columns, including nulls.

    The broker preserves the order of messages with the same ``key``.
    """
    payload = to_json(struct(*df.columns), _EVENT_JSON_OPTIONS)
    return df.select(
        expr(f"binary({key}) AS message_key"),
        payload.cast("binary").alias("message_value"),
    )


def raw_messages(messages: DataFrame) -> DataFrame:
    """Return bronze rows: the key and payload as unvalidated strings, plus the ingestion time."""
    return messages.selectExpr(
        "string(message_key) AS message_key",
        "string(message_value) AS raw_payload",
        "current_timestamp() AS ingested_at",
    )


def decode_submissions(
    messages: DataFrame, only: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Decode silver submission rows, limited to the ``only`` columns if given; see :func:`decode`."""
    return decode(
        messages,
        {
            name: SUBMISSION_EVENT_FIELDS[name]
            for name in only or SUBMISSION_EVENT_FIELDS
        },
        keep,
    )


def decode_responses(
    messages: DataFrame, only: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Decode silver response rows, limited to the ``only`` columns if given; see :func:`decode`."""
    return decode(
        messages,
        {name: RESPONSE_EVENT_FIELDS[name] for name in only or RESPONSE_EVENT_FIELDS},
        keep,
    )


def decode(
    messages: DataFrame, field_types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into a typed row, passing through the message columns in ``keep``.

    No message is dropped. A payload that is not a JSON object yields a row of nulls, and a type
    mismatch in an int or map field nulls only that column. String columns and map values hold
    non-string JSON values as compact text.
    """
    return with_event(messages, field_types).selectExpr(*keep, "inline(array(event))")


def with_event_ts(events: DataFrame) -> DataFrame:
    """Add ``event_ts``, the event time as a timestamp, or null if it cannot be parsed."""
    return events.withColumn("event_ts", evaluate_once(parse_event_time()))


def decode_responses_losslessly(messages: DataFrame) -> DataFrame:
    """Decode responses, keeping ``answer_json`` as JSON text to preserve top-level arrays.

    ``picks`` holds the string elements of an array, whether top-level or wrapped in ``value``.
    Messages whose payload is not a JSON object are dropped.
    """
    events = (
        with_event(messages, RESPONSE_EVENT_FIELDS | {"answer_json": "variant"})
        .withColumn("event", evaluate_once(col("event")))
        .filter("event IS NOT NULL")
        .select("topic_partition", "topic_offset", "event.*")
    )
    answer = col("answer_json")
    return events.select(
        "topic_partition",
        "topic_offset",
        "submission_id",
        "question_key",
        parse_event_time().alias("event_ts"),
        "answer_text",
        "answer_numeric",
        variants.json_text(answer).alias("answer_json"),
        classify_json_type(answer).alias("json_kind"),
        variants.string_elements(
            coalesce(variants.get_field(answer, "value"), answer)
        ).alias("picks"),
    )


def classify_json_type(answer: Column) -> Column:
    """Classify an event's ``answer_json`` as object, list, scalar or none."""
    return let(
        variants.kind(answer),
        lambda kind: (
            when(kind.isin("object", "list"), kind)
            .when(kind != "null", "scalar")
            .otherwise("none")
        ),
    )
