"""Batch ingestion of logged requests: validate, accept or reject, store, and publish events.

There are no cross-table transactions. Instead, writes are idempotent: every key is derived from its
request and every write inserts only missing keys, so rerunning a job completes an interrupted run.
A quarantined request stays quarantined, even if its missing template is added later.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from formlake import names
from formlake.bodies import SUBMISSION_BODY, TEMPLATE_BODY
from formlake.functions.answers import json_member
from formlake.functions.keys import ulid_time
from formlake.operators import events, intake, payloads, requests
from formlake.session import cached, materialize, run_together
from formlake.sources.bucketed import BucketedTable
from formlake.sources.datasets import Source, read_table, read_tables
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.outbox import SubmissionIds, publish_once, get_submission_ids
from formlake.sources.topics import Topic, Topics

ACCEPTED_REQUESTS = "store.accepted_requests"
REJECTED_REQUESTS = "quarantine.rejected_requests"

type Accept = Callable[[DataFrame, SubmissionIds], None]


def validate_template_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return every schema error in the template requests, with its location in the body."""
    return requests.find_schema_errors(
        read_table(spark, source, "api_requests"), TEMPLATE_BODY
    )


def validate_submission_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return every schema error in the submission requests, with its location in the body."""
    return requests.find_schema_errors(
        read_table(spark, source, "api_requests"), SUBMISSION_BODY
    )


def decide_requests(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Split the request log into accepted and quarantined requests, skipping those already processed."""
    lake = lake or Lakehouse.scratch(spark)
    request_log, templates = read_tables(spark, source, "api_requests", "templates")
    accepted_table = lake.table(ACCEPTED_REQUESTS)
    rejected_table = _get_quarantine_table(lake)
    for table in (accepted_table, rejected_table):
        if table.exists():
            request_log = request_log.join(table.read(), "request_id", "left_anti")
    with cached(requests.validate_all_requests(request_log, templates)) as validated:
        run_together(
            spark,
            lambda: accepted_table.append(validated.filter(requests.IS_ACCEPTED)),
            lambda: rejected_table.append_new(_filter_rejected_requests(validated)),
        )
    return (
        accepted_table.read()
        .unionByName(rejected_table.read())
        .select("request_id", "route", "outcome")
    )


def intake_templates(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Store the accepted templates and their questions, and return the stored rows."""
    lake = lake or Lakehouse.scratch(spark)
    templates = lake.table(names.TEMPLATES)
    questions = lake.table(names.QUESTIONS)
    request_log = read_table(spark, source, "api_requests")
    with cached(
        _drop_accepted_bodies(requests.decide(request_log, TEMPLATE_BODY))
    ) as validated:
        accepted = intake.extract_accepted_templates(validated)
        run_together(
            spark,
            lambda: templates.append_new(accepted.drop("questions"), ["template_id"]),
            lambda: questions.append_new(
                intake.explode_questions(accepted), ["question_id"]
            ),
            lambda: _get_quarantine_table(lake).append_new(
                _filter_rejected_requests(validated)
            ),
        )
    return (
        templates.read()
        .join(questions.read(), "template_id", "left")
        .selectExpr(
            "request_id",
            "question_key",
            "template_id",
            "name",
            "version",
            "status",
            "created_at",
            "question_id",
            "section_key",
            "prompt",
            "question_type",
            "required",
            "ordinal",
            "options_json",
            "json_array_length(get_json_object(options_json, '$.options')) AS option_count",
        )
    )


def store_and_publish(
    request_log: DataFrame,
    source: Source,
    lake: Lakehouse,
    topics: Topics,
    *,
    keep_tally: bool = False,
) -> DataFrame | None:
    """Store the request log's accepted submissions and their responses, then publish their events.

    If ``keep_tally`` is set, return the ``submission_id`` and ``answer_count`` of each accepted request.
    """

    def process_accepted(accepted: DataFrame, ids: SubmissionIds) -> None:
        run_together(
            lake.spark,
            lambda: _get_submissions_table(lake).append_new(
                intake.build_submission_rows(accepted)
            ),
            lambda: _store_responses(lake, accepted),
        )
        run_together(
            lake.spark,
            lambda: _publish_submissions(lake, topics, accepted, ids),
            lambda: _publish_responses(lake, topics, accepted, ids),
        )

    return _process_submission_requests(
        request_log, source, lake, process_accepted, keep_tally
    )


def intake_submissions(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Store and publish the accepted submission requests, and return the stored submissions."""
    lake = lake or Lakehouse.scratch(spark)
    request_log = read_table(spark, source, "api_requests")
    is_initial_load = not (
        _get_submissions_table(lake).exists() or _get_responses_table(lake).exists()
    )
    answer_counts = store_and_publish(
        request_log, source, lake, topics or lake.topics(), keep_tally=is_initial_load
    )
    return read_stored_submissions(lake, answer_counts)


def read_stored_submissions(
    lake: Lakehouse, answer_counts: DataFrame | None = None
) -> DataFrame:
    """Return the stored submissions with their response counts.

    Pass the ``answer_counts`` of an initial load to return that load without scanning the responses table.
    """
    if answer_counts is None:
        counts = lake.table(names.RESPONSES).read().groupBy("submission_id").count()
        join_type = "left"
    else:
        # Use a sort-merge join: both sides grow with the load, so neither should be broadcast.
        counts = intake.count_responses(answer_counts).hint("merge")
        join_type = "inner"
    return (
        lake.table(names.SUBMISSIONS)
        .read()
        .join(counts, "submission_id", join_type)
        .selectExpr(
            "request_id",
            "submission_id",
            "template_id",
            "respondent_id",
            "status",
            "submitted_at",
            "channel",
            "metadata_json",
            "zeroifnull(count) AS response_count",
        )
    )


def intake_responses(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Store one response per answer in the accepted submission requests."""
    lake = lake or Lakehouse.scratch(spark)
    _process_submission_requests(
        read_table(spark, source, "api_requests"),
        source,
        lake,
        lambda df, _ids: _store_responses(lake, df),
    )
    return _get_responses_table(lake).read()


def publish_submission_events(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Publish one event per accepted submission request, and read the messages back."""
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or lake.topics()
    _process_submission_requests(
        read_table(spark, source, "api_requests"),
        source,
        lake,
        partial(_publish_submissions, lake, topics),
    )
    return events.decode_submissions(
        _read_published_messages(spark, source, topics.submissions),
        only=[
            "event_type",
            "event_time",
            "template_id",
            "respondent_id",
            "channel",
            "answer_count",
        ],
        keep=["request_id", "message_key", "payload"],
    )


def publish_response_events(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Publish one event per answer in the accepted submission requests, and read the messages back."""
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or lake.topics()
    _process_submission_requests(
        read_table(spark, source, "api_requests"),
        source,
        lake,
        partial(_publish_responses, lake, topics),
    )
    value_columns = [
        "event_type",
        "event_time",
        "template_id",
        "respondent_id",
        "answer_text",
        "answer_numeric",
    ]
    decoded = events.decode_responses(
        _read_published_messages(spark, source, topics.responses),
        only=["question_key", *value_columns],
        keep=["request_id", "message_key", "payload"],
    )
    json_type = events.classify_json_type(json_member("payload", "answer_json")).alias(
        "json_kind"
    )
    return decoded.select(
        "request_id",
        "question_key",
        "message_key",
        "payload",
        *value_columns,
        json_type,
    )


def _process_submission_requests(
    request_log: DataFrame,
    source: Source,
    lake: Lakehouse,
    process_accepted: Accept,
    keep_tally: bool = False,
) -> DataFrame | None:
    """Validate non-quarantined submission requests and pass the accepted ones to ``process_accepted``.

    Rejected requests are quarantined concurrently, unless an earlier run already stored them.
    """
    quarantine = _get_quarantine_table(lake)
    templates = read_table(request_log.sparkSession, source, "templates")
    validated = requests.decide(
        quarantine.lacking(request_log), SUBMISSION_BODY, templates
    )
    with cached(_drop_accepted_bodies(validated)) as validated:
        accepted = intake.extract_accepted_submissions(validated)
        # The first action populates the cache. With a cold cache, each concurrent writer would validate the log.
        answer_counts = (
            materialize(accepted.select("submission_id", "answer_count"))
            if keep_tally
            else None
        )
        ids = get_submission_ids(answer_counts if keep_tally else accepted)
        rejected = _filter_rejected_requests(validated).withColumn(
            "submission_id", intake.derive_submission_key()
        )
        to_quarantine = _get_submissions_table(lake).lacking(rejected)
        run_together(
            lake.spark,
            lambda: process_accepted(accepted, ids),
            lambda: quarantine.append_new(to_quarantine.drop("submission_id")),
        )
    return answer_counts


def _drop_accepted_bodies(validated: DataFrame) -> DataFrame:
    """Keep the raw body only for rejected requests, which halves the cache size."""
    return validated.withColumn("body", expr(f"if({requests.IS_REJECTED}, body, NULL)"))


def _filter_rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(requests.IS_REJECTED).select(*requests.DECISION_COLUMNS)


def _get_quarantine_table(lake: Lakehouse) -> BucketedTable:
    return lake.by_period(REJECTED_REQUESTS, ["request_id"], col("received_at"))


def _get_submissions_table(lake: Lakehouse) -> BucketedTable:
    return lake.by_period(
        names.SUBMISSIONS, ["submission_id"], ulid_time("submission_id")
    )


def _get_responses_table(lake: Lakehouse) -> BucketedTable:
    return lake.by_period(names.RESPONSES, ["response_id"], ulid_time("response_id"))


def _store_responses(lake: Lakehouse, accepted: DataFrame) -> None:
    _get_responses_table(lake).append_new(intake.build_response_rows(accepted))


def _publish_submissions(
    lake: Lakehouse, topics: Topics, accepted: DataFrame, ids: SubmissionIds
) -> None:
    publish_once(lake, topics.submissions, accepted, events.encode_submissions, ids)


def _publish_responses(
    lake: Lakehouse, topics: Topics, accepted: DataFrame, ids: SubmissionIds
) -> None:
    publish_once(
        lake,
        topics.responses,
        accepted,
        lambda df: events.encode_responses(intake.explode_answers(df)),
        ids,
    )


def _read_published_messages(
    spark: SparkSession, source: Source, topic: Topic
) -> DataFrame:
    """Return the topic's messages that originate from the logged requests, joined on message key."""
    request_keys = (
        requests.filter_by_route(
            read_table(spark, source, "api_requests"), SUBMISSION_BODY
        )
        .select("request_id", "received_at")
        .distinct()
        .select("request_id", intake.derive_submission_key().alias("message_key"))
    )
    messages = topic.read(spark).withColumns(
        {
            "message_key": expr("string(message_key)"),
            "payload": expr(payloads.PAYLOAD_EXPR),
        }
    )
    return messages.join(request_keys, "message_key")
