"""Test batch jobs that read the topics against per-message reference implementations."""

import json
from collections import Counter

from formlake import Topics
from formlake.plans import flows, quality
from formlake.schemas import RESPONSE_EVENT_FIELDS, SUBMISSION_EVENT_FIELDS
from tests.support import rules
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_schema,
    assert_rows_equal,
    group_rows,
    drop_nulls,
    collect_rows,
)
from tests.support.dataset import DataFolder


def test_contract_violations(spark, data):
    expected = [
        (*message.pick("topic", "topic_partition", "topic_offset"), *violation)
        for message in rules.union_topic_messages(data)
        for violation in rules.violations(message)
    ]
    assert_rows_equal(
        quality.check_event_contracts(spark, data.path),
        expected,
        "topic string, topic_partition int, topic_offset bigint, field string, reason string",
    )


def test_delivery_lag(spark, data):
    def get_lag_seconds(message):
        event_ts = rules.event_ts(
            rules.decode(message.message_value, RESPONSE_EVENT_FIELDS).event_time
        )
        return event_ts and (message.broker_time - event_ts).total_seconds()

    result = quality.delivery_lag_report(spark, data.path)
    assert_schema(
        result,
        """topic string, arrival_date date, messages bigint, untimed bigint, late bigint,
        max_lag_seconds double, p95_lag_seconds double""",
    )
    daily_messages = group_rows(
        rules.union_topic_messages(data),
        lambda msg: (msg.topic, msg.broker_time.date()),
    )
    for row in collect_rows(result):
        messages = daily_messages.pop(row.pick("topic", "arrival_date"))
        lags = drop_nulls(map(get_lag_seconds, messages))
        assert (row.messages, row.untimed) == (len(messages), len(messages) - len(lags))
        assert row.late == sum(lag > 3600 for lag in lags)
        assert row.max_lag_seconds == max(lags, default=None)
        assert sum(lag <= row.p95_lag_seconds for lag in lags) >= 0.94 * len(lags)
        assert sum(lag >= row.p95_lag_seconds for lag in lags) >= 0.04 * len(lags)
    assert not daily_messages


def test_replay_recovers_unwrapped_json_arrays(spark, data):
    expected = []
    for message in data["response_messages"]:
        if isinstance(document := rules.parse_json(message.message_value), dict):
            event = rules.decode(message.message_value, RESPONSE_EVENT_FIELDS)
            answer = document.get("answer_json")
            json_type = {dict: "object", list: "list", type(None): "none"}.get(
                type(answer), "scalar"
            )
            expected.append(
                message.pick("topic_partition", "topic_offset")
                + (
                    event.submission_id,
                    event.question_key,
                    rules.event_ts(event.event_time),
                )
                + (event.answer_text, event.answer_numeric, answer, json_type)
                + (
                    rules.filter_strings(
                        answer.get("value") if json_type == "object" else answer
                    ),
                )
            )
    result = flows.replay_raw_responses(spark, data.path)
    assert_schema(
        result,
        """topic_partition int, topic_offset bigint, submission_id string, question_key string,
        event_ts timestamp, answer_text string, answer_numeric int, answer_json string,
        json_kind string, picks array<string>""",
    )
    rows = collect_rows(result)
    assert "null" not in {row.answer_json for row in rows}
    assert_rows_equal(
        [row | {"answer_json": json.loads(row.answer_json or "null")} for row in rows],
        expected,
    )


def test_replay_is_idempotent(spark, awkward, lake):
    initial_count = flows.replay_raw_responses(spark, awkward.path, lake=lake).count()
    assert (
        flows.replay_raw_responses(spark, awkward.path, lake=lake).count()
        == initial_count
    )


def test_backfill_detects_and_publishes_missing_events(spark, data, lake):
    existing_submission_ids = {
        row.submission_id
        for row in data["submission_facts"] + rules.submission_events(data)
    }
    existing_response_keys = set(
        group_rows(
            data["response_facts"] + rules.response_events(data),
            "submission_id question_key",
        )
    )
    response_counts = Counter(response.submission_id for response in data["responses"])
    expected = [
        ("assessment_submitted", s.submission_id, None, s.template_id, s.respondent_id)
        + (s.submitted_at, response_counts[s.submission_id], None, None)
        for s in data["submissions"]
        if s.submission_id not in existing_submission_ids
    ] + [
        (
            "response_recorded",
            r.submission_id,
            r.question_key,
            r.template_id,
            r.respondent_id,
        )
        + (r.updated_at, None, r.answer_text, r.answer_numeric)
        for r in rules.answers(data)
        if (r.submission_id, r.question_key) not in existing_response_keys
    ]
    result = quality.backfill_lost_events(spark, data.path, lake=lake)
    assert_rows_equal(
        result,
        expected,
        """event_type string, submission_id string, question_key string, template_id string,
        respondent_id string, event_ts timestamp, answer_count int, answer_text string,
        answer_numeric int""",
    )
    published_events = []
    for message in collect_rows(lake.topics().read_both(spark)):
        event = json.loads(message.message_value)
        assert list(event) == list(
            RESPONSE_EVENT_FIELDS
            if message.topic == "responses"
            else SUBMISSION_EVENT_FIELDS
        )
        assert message.message_key.decode() == event["submission_id"]
        event["event_ts"] = rules.event_ts(event["event_time"])
        published_events.append([event.get(column) for column in result.columns])
    assert_rows_equal(published_events, expected)


def test_backfill_is_idempotent(spark, tmp_path):
    dataset = DataFolder.create(tmp_path, **generate_edge_case_tables())
    topics = Topics.in_folder(dataset.path)
    assert quality.backfill_lost_events(spark, dataset.path, topics=topics).count() > 0
    assert quality.backfill_lost_events(spark, dataset.path, topics=topics).count() == 0
    messages_by_offset = group_rows(
        rules.union_topic_messages(dataset), "topic topic_partition topic_offset"
    )
    assert max(map(len, messages_by_offset.values())) == 1
