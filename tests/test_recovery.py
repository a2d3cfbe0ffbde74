"""Tests for reruns after a failure or input change: intake, refreshes, rebuilds and quality-gated publishing."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, raise_error

from formlake import Topics, names
from formlake.operators import events
from formlake.plans import flows, intake, releases
from formlake.sources.topics import FolderTopic
from formlake.streaming import ingest
from formlake.streaming.requests import stream_submission_intake
from tests.support import rules
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import DataFolder, make_rows, parse_utc
from tests.support.restarts import (
    delete_last_checkpoint_commits,
    get_local_root,
    reopen_lake,
)

TEMPLATES = [{"template_id": "t"}]


def make_request(request_id):
    body = {
        "template_id": "t",
        "respondent_id": "r",
        "answers": [{"question_key": key} for key in "abc"],
    }
    received_at = parse_utc(f"2026-01-{request_id:02}")
    return {
        "request_id": request_id,
        "received_at": received_at,
        "route": "/submissions",
        "body": json.dumps(body),
    }


def get_published_question_keys(lake):
    messages = collect_rows(lake.topics().responses.read(lake.spark))
    return sorted(
        json.loads(message.message_value)["question_key"] for message in messages
    )


@pytest.mark.parametrize(
    "job",
    [
        intake.intake_submissions,
        intake.intake_responses,
        intake.publish_response_events,
        stream_submission_intake,
    ],
)
def test_request_stays_rejected_after_template_is_added(spark, lake, tmp_path, job):
    dataset = DataFolder.create(tmp_path, api_requests=[make_request(1)])
    assert job(spark, dataset.path, lake=lake).isEmpty()
    dataset.add("templates", TEMPLATES)
    dataset.add("api_requests", [make_request(1), make_request(2)])
    assert {
        row.request_id for row in collect_rows(job(spark, dataset.path, lake=lake))
    } == {2}
    assert_rows_equal(
        intake.decide_requests(spark, dataset.path, lake=lake).drop("route"),
        [(1, "unknown_template"), (2, "accepted")],
    )


def test_stored_request_is_not_quarantined_after_template_is_removed(
    spark, lake, tmp_path
):
    for folder, templates in (("before", TEMPLATES), ("after", [])):
        dataset = DataFolder.create(
            tmp_path / folder, api_requests=[make_request(1)], templates=templates
        )
        assert intake.intake_submissions(spark, dataset.path, lake=lake).count() == 1
    assert lake.table(intake.REJECTED_REQUESTS).count() == 0


@pytest.mark.parametrize("events_sent", [1, 3])
def test_rerun_completes_interrupted_publish(
    spark, lake, tmp_path, monkeypatch, events_sent
):
    def publish_then_fail(topic, messages_df, original_publish=FolderTopic.publish):
        original_publish(topic, messages_df.limit(events_sent))
        raise ConnectionError

    dataset = DataFolder.create(
        tmp_path, api_requests=[make_request(1)], templates=TEMPLATES
    )
    intake.intake_submissions(spark, dataset.path, lake=lake)
    dataset.add("api_requests", [make_request(2)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FolderTopic, "publish", publish_then_fail)
        intake.intake_submissions(spark, dataset.path, lake=lake)
    intake.intake_submissions(spark, dataset.path, lake=reopen_lake(lake))
    assert get_published_question_keys(lake) == [*"aabbcc"]
    assert lake.topics().submissions.read(spark).count() == 2


def test_new_lakehouse_publishes_only_events_missing_from_topic(spark, lake, tmp_path):
    dataset = DataFolder.create(
        tmp_path, api_requests=[make_request(1)], templates=TEMPLATES
    )
    other_topics = Topics.in_folder(f"{tmp_path}/elsewhere")
    intake.publish_response_events(spark, dataset.path, topics=other_topics)
    lake.topics().responses.publish(other_topics.responses.read(spark).limit(1))
    intake.publish_response_events(spark, dataset.path, lake=lake)
    assert get_published_question_keys(lake) == [*"abc"]


def test_uninterrupted_intake_does_not_read_topics(spark, lake, tmp_path, monkeypatch):
    dataset = DataFolder.create(
        tmp_path, api_requests=[make_request(1)], templates=TEMPLATES
    )
    dataset.add("api_requests", [make_request(1), make_request(2)])
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        stream_submission_intake(spark, dataset.path, lake=lake, files_per_batch=1)
    assert get_published_question_keys(lake) == [*"aabbcc"]


def test_refresh_after_ingest_backfills_history_once(spark, awkward, lake, tmp_path):
    messages = awkward["response_messages"][:1]
    dataset = DataFolder.create(
        tmp_path,
        response_facts=awkward["response_facts"][:5],
        response_messages=messages,
    )
    ingest.ingest_silver_responses(spark, dataset.path, lake=lake)
    for expected in (6, 7):
        lake = reopen_lake(lake)
        assert (
            flows.refresh_lakehouse(spark, dataset.path, lake=lake)
            .agg(F.sum("responses"))
            .first()[0]
            == expected
        )
        dataset.add("response_messages", messages)


def test_refresh_does_not_backfill_lakehouse_from_itself(spark, awkward, lake):
    ingested_count = ingest.ingest_silver_responses(
        spark, awkward.path, lake=lake
    ).count()
    overview_df = flows.refresh_lakehouse(
        spark, lake.as_source(awkward.path), lake=lake
    )
    assert overview_df.agg(F.sum("responses")).first()[0] == ingested_count


def test_rebuilt_silver_matches_decoded_topics(spark, data):
    rebuilt_df = flows.rebuild_silver_from_bronze(spark, data.path)
    decoded_events = [
        event | {"topic": "submissions"} for event in rules.submission_events(data)
    ]
    decoded_events += [
        event | {"topic": "responses"} for event in rules.response_events(data)
    ]
    assert_rows_equal(
        rebuilt_df,
        [
            [event.get(column) for column in rebuilt_df.columns]
            for event in decoded_events
        ],
        """topic string, event_type string, event_time string, submission_id string, template_id string,
        respondent_id string, channel string, answer_count int, metadata map<string,string>,
        question_key string, answer_text string, answer_numeric int, answer_json map<string,string>""",
    )


def test_stale_corrupt_silver_is_rebuilt_offline_and_ingest_resumes(
    spark, awkward, lake, tmp_path
):
    messages = awkward["response_messages"]
    dataset = DataFolder.create(tmp_path, response_messages=messages[:10])
    ingest.ingest_event_topics(spark, dataset.path, lake=lake)
    dataset.add("response_messages", messages[10:20])
    ingest.ingest_bronze_messages(spark, dataset.path, lake=lake)
    for file in get_local_root(lake).glob("silver/*/part-*"):
        file.write_text("made-up damage")
    for _ in range(2):
        assert (
            flows.rebuild_silver_from_bronze(
                spark, "/no/topics", lake=reopen_lake(lake), offline=True
            ).count()
            == 20
        )
    dataset.add("response_messages", messages[20:30])
    silver_df = ingest.ingest_silver_responses(
        spark, dataset.path, lake=reopen_lake(lake)
    )
    assert_rows_equal(silver_df, rules.response_events(dataset))


def test_failed_rebuild_leaves_silver_unchanged(
    spark, awkward, lake, tmp_path, monkeypatch
):
    def decode_and_fail(messages_df):
        return events.decode_responses(messages_df).withColumn(
            "event_type", raise_error("lost").cast("string")
        )

    dataset = DataFolder.create(
        tmp_path, response_messages=awkward["response_messages"][:10]
    )
    ingest.ingest_event_topics(spark, dataset.path, lake=lake)
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setitem(
            ingest.SINKS,
            "silver_responses",
            ingest.Sink(names.SILVER_RESPONSES, "responses", decode_and_fail, ""),
        )
        ingest.rebuild_silver(lake, "responses")
    delete_last_checkpoint_commits(lake)
    with pytest.raises(RuntimeError, match="Resume it first"):
        ingest.rebuild_silver(lake, "responses")
    silver_df = ingest.ingest_silver_responses(
        spark, dataset.path, lake=reopen_lake(lake)
    )
    assert_rows_equal(silver_df, rules.response_events(dataset))


def test_mart_is_published_only_within_failure_threshold(spark, lake, tmp_path):
    def make_answers(*keys):
        return make_rows(
            "question_key",
            *zip(keys),
            template_id="t",
            respondent_id="r",
            answer_numeric=2,
        )

    def publish(tolerated_percent, blocking="not_null:question_key"):
        quality_options = {
            "blocking": [blocking],
            "tolerated_percent": tolerated_percent,
        }
        return releases.publish_tested_mart(
            spark, dataset.path, lake=lake, **quality_options
        )

    dataset = DataFolder.create(
        tmp_path, response_facts=make_answers("a", "a", "a", None)
    )
    assert_rows_equal(publish(24.9), [])
    assert_rows_equal(
        publish(25), [(2, "t", "a", 3, 2.0, 1, 2, 1), (2, "t", None, 1, 2.0, 1, 2, 1)]
    )
    dataset.add("response_facts", make_answers(None))
    with pytest.raises(ValueError, match="no data test named notnull"):
        publish(100, blocking="notnull")
    assert_rows_equal(
        publish(25), [(4, "t", "a", 3, 2.0, 1, 2, 2), (4, "t", None, 1, 2.0, 1, 2, 2)]
    )
    assert_rows_equal(
        lake.table(releases.MART_RUNS)
        .read()
        .select("run_number", "decision", array_size("tests")),
        [
            (1, "blocked", 21),
            (2, "published", 21),
            (3, "failed", None),
            (4, "blocked", 21),
        ],
    )


def test_rows_arriving_mid_run_are_not_tested_or_published(
    spark, awkward, lake, monkeypatch
):
    def ingest_then_run_tests(*tables, run_tests=releases.run_silver_tests):
        ingest.ingest_silver_responses(spark, awkward.path, lake=lake)
        return run_tests(*tables)

    ingest.backfill_history(
        lake, awkward.path, Topics.in_folder(awkward.path), "silver_responses"
    )
    monkeypatch.setattr(releases, "run_silver_tests", ingest_then_run_tests)
    mart_df = releases.publish_tested_mart(
        spark, lake.as_source(awkward.path), lake=lake, blocking=[]
    )
    assert mart_df.agg(F.sum("responses")).first()[0] == len(awkward["response_facts"])
