"""Check that each streaming job's final table matches a batch computation over the same input.

Results must match for a single micro-batch, multiple batches across restarts, replayed batches,
and late-arriving files that are much older than those already processed.
"""

import json
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pytest

from formlake import Topics
from formlake.plans import flows
from formlake.sources.topics import FolderTopic
from formlake.streaming import cleaning, edits, ingest, submissions, summaries
from tests.support import rules
from tests.support.compare import (
    assert_rows_equal,
    group_rows,
    mean,
    nulls_first_key,
    drop_nulls,
    collect_rows,
)
from tests.support.dataset import DataFolder, Record, parse_utc
from tests.support.restarts import delete_last_checkpoint_commits, reopen_lake

EXPECTED_RESULTS = {}
STREAMED_TABLES = ("submission_messages", "response_messages", "answer_edits")


def register_expected_result(job, schema):
    def register(compute_expected):
        EXPECTED_RESULTS[job] = (compute_expected, schema)
        return compute_expected

    return register


def deduplicate_edits(data):
    edits_by_id = {edit.edit_id: edit for edit in data["answer_edits"]}
    return sorted(
        edits_by_id.values(), key=lambda edit: edit.pick("edited_at", "edit_id")
    )


@register_expected_result(
    ingest.ingest_event_topics, "sink string, record_key string, row_count bigint"
)
def rows_per_sink(data):
    counts = Counter(
        [
            (f"bronze_{m.topic}", rules.decode_text(m.message_key))
            for m in rules.union_topic_messages(data)
        ]
        + [
            ("silver_submissions", event.submission_id)
            for event in rules.submission_events(data)
        ]
        + [
            ("silver_responses", event.submission_id)
            for event in rules.response_events(data)
        ]
    )
    return [(*key, count) for key, count in counts.items()]


register_expected_result(
    ingest.ingest_silver_submissions,
    """event_type string, event_time string, submission_id string, template_id string,
    respondent_id string, channel string, answer_count int, metadata map<string,string>""",
)(rules.submission_events)

register_expected_result(
    ingest.ingest_silver_responses,
    """event_type string, event_time string, submission_id string, template_id string,
    respondent_id string, question_key string, answer_text string, answer_numeric int,
    answer_json map<string,string>""",
)(rules.response_events)


@register_expected_result(
    cleaning.route_dead_letters,
    """topic string, topic_partition int, topic_offset bigint, message_key string,
    raw_payload string, reason string""",
)
def dead_letters(data):
    for message in filter(rules.violations, rules.union_topic_messages(data)):
        payload = rules.decode_text(message.message_value)
        if not (payload or "").strip(rules.WHITESPACE):
            reason = "empty"
        elif rules.parse_json(payload) is rules.INVALID_JSON:
            reason = "unparseable"
        else:
            reason = (
                "contract"
                if isinstance(rules.parse_json(payload), dict)
                else "not_object"
            )
        position = message.pick("topic", "topic_partition", "topic_offset")
        yield (*position, rules.decode_text(message.message_key), payload, reason)


@register_expected_result(
    cleaning.stream_drop_resent_events,
    """submission_id string, question_key string, event_time string, template_id string,
    respondent_id string, answer_text string, answer_numeric int, answer_value string""",
)
def distinct_events(data):
    return {
        event.pick(
            "submission_id",
            "question_key",
            "event_time",
            "template_id",
            "respondent_id",
        )
        + (
            event.answer_text,
            event.answer_numeric,
            (event.answer_json or {}).get("value"),
        )
        for event in rules.response_events(data)
        if None not in (event.submission_id, event.question_key)
    }


@register_expected_result(
    summaries.stream_question_summary,
    "template_id string, question_key string, response_count bigint, avg_numeric_answer double",
)
def question_summary(data):
    for key, events in group_rows(
        rules.response_events(data), "template_id question_key"
    ).items():
        yield (*key, len(events), mean(event.answer_numeric for event in events))


@register_expected_result(
    flows.refresh_lakehouse,
    """template_id string, question_key string, responses bigint, avg_score double,
    unique_respondents bigint""",
)
def refreshed_overview(data):
    return compute_exact_overview(data["response_facts"] + rules.response_events(data))


def compute_exact_overview(silver_rows):
    for key, events in group_rows(silver_rows, "template_id question_key").items():
        respondent_ids = set(drop_nulls(event.respondent_id for event in events))
        yield (
            *key,
            len(events),
            mean(event.answer_numeric for event in events),
            len(respondent_ids),
        )


@register_expected_result(
    summaries.stream_submission_metrics,
    """template_id string, channel string, window_start timestamp, window_end timestamp,
    submissions bigint, total_answers bigint""",
)
def hourly_metrics(data):
    def get_window_key(event):
        start = event.event_ts.replace(minute=0, second=0, microsecond=0)
        return (event.template_id, event.channel, start, start + timedelta(hours=1))

    for key, events in group_rows(
        rules.parse_timestamped_events(rules.submission_events(data)), get_window_key
    ).items():
        yield (
            *key,
            len(events),
            sum(drop_nulls(event.answer_count for event in events)),
        )


@register_expected_result(
    summaries.merge_question_metrics,
    """template_id string, question_key string, event_date date, response_count bigint,
    numeric_count bigint, numeric_sum bigint, numeric_min int, numeric_max int, outcome string""",
)
def merged_metrics(data):
    def get_merge_key(event):
        event_ts = rules.event_ts(event.event_time)
        return (event.template_id, event.question_key, event_ts and event_ts.date())

    existing = group_rows(data["response_facts"], get_merge_key)
    incoming = group_rows(rules.response_events(data), get_merge_key)
    for key in {*existing, *incoming}:
        events = existing[key] + incoming[key]
        numeric_answers = drop_nulls(event.answer_numeric for event in events)
        aggregates = [
            agg_fn(numeric_answers) if numeric_answers else None
            for agg_fn in (sum, min, max)
        ]
        outcome = (
            "inserted" if not existing[key] else "updated" if incoming[key] else "kept"
        )
        yield (*key, len(events), len(numeric_answers), *aggregates, outcome)


@register_expected_result(
    submissions.merge_response_events,
    """submission_id string, question_key string, event_ts timestamp, answer_numeric int,
    answer_text string, outcome string""",
)
def merged_answers(data):
    def get_latest_answers(events):
        events_by_key = group_rows(
            rules.parse_timestamped_events(events, "submission_id", "question_key"),
            "submission_id question_key",
        )
        return {
            key: max(
                (
                    event.pick("event_ts", "answer_numeric", "answer_text")
                    for event in versions
                ),
                key=lambda values: nulls_first_key(*values),
            )
            for key, versions in events_by_key.items()
        }

    existing = get_latest_answers(data["response_facts"])
    for key, values in get_latest_answers(
        data["response_facts"] + rules.response_events(data)
    ).items():
        outcome = (
            "inserted"
            if key not in existing
            else "kept" if existing[key] == values else "updated"
        )
        yield (*key, *values, outcome)


@register_expected_result(
    submissions.stream_assemble_submissions,
    """submission_id string, declared_answers int, received_answers bigint, state string,
    assembled_at timestamp""",
)
def assembly_states(data):
    def add_broker_time(events, table):
        pairs = zip(events, data[table], strict=True)
        return [Record(event, at=message.broker_time) for event, message in pairs]

    headers = group_rows(
        add_broker_time(rules.submission_events(data), "submission_messages"),
        "submission_id",
    )
    answers = add_broker_time(rules.response_events(data), "response_messages")
    answers = group_rows(
        [answer for answer in answers if answer.question_key is not None],
        "submission_id",
    )
    for key in {*headers, *answers} - {(None,)}:
        declared_count = max(
            drop_nulls(header.answer_count for header in headers[key]), default=None
        )
        answer_groups = list(group_rows(answers[key], "question_key").values())
        if declared_count is not None and len(answer_groups) >= declared_count:
            assembled_at = max(
                min(event.at for event in group)
                for group in [headers[key], *answer_groups]
            )
            yield (*key, declared_count, len(answer_groups), "assembled", assembled_at)
        else:
            yield (
                *key,
                declared_count,
                len(answer_groups),
                "waiting" if headers[key] else "no_header",
                None,
            )


@register_expected_result(
    submissions.stream_scoring_events,
    """submission_id string, template_id string, scored_answers bigint, score double,
    scored_at timestamp""",
)
def latest_scores(data):
    question_types = {
        q.pick("template_id", "question_key"): q.question_type
        for q in data["questions"]
    }
    rating_events = [
        event
        for event in rules.parse_timestamped_events(
            rules.response_events(data), "submission_id"
        )
        if event.answer_numeric in range(1, 6)
        and question_types.get(event.pick("template_id", "question_key")) == "rating"
    ]
    for key, events in group_rows(rating_events, "submission_id template_id").items():
        latest_ratings = [
            max(event.pick("event_ts", "answer_numeric") for event in versions)
            for versions in group_rows(events, "question_key").values()
        ]
        yield (
            *key,
            len(latest_ratings),
            mean(rating for _, rating in latest_ratings),
            max(latest_ratings)[0],
        )


@register_expected_result(
    submissions.stream_dim_respondent,
    """respondent_id string, first_seen timestamp, last_seen timestamp, submission_count bigint,
    latest_channel string""",
)
def respondents(data):
    events = data["submission_facts"] + rules.submission_events(data)
    valid_events = rules.parse_timestamped_events(
        events, "respondent_id", "submission_id"
    )
    valid_events.sort(
        key=lambda event: nulls_first_key(
            event.event_ts, event.submission_id, event.channel
        )
    )
    for key, history in group_rows(valid_events, "respondent_id").items():
        submission_count = len({event.submission_id for event in history})
        yield (
            *key,
            history[0].event_ts,
            history[-1].event_ts,
            submission_count,
            history[-1].channel,
        )


@register_expected_result(
    edits.stream_answer_snapshot,
    """form_id bigint, question_key string, edit_id bigint, value_json string, edited_at timestamp,
    revisions bigint""",
)
def answer_snapshot(data):
    for key, history in group_rows(
        deduplicate_edits(data), "form_id question_key"
    ).items():
        yield (
            *key,
            *history[-1].pick("edit_id", "value_json", "edited_at"),
            len(history),
        )


@register_expected_result(
    edits.stream_respondent_sessions,
    """respondent_id string, session_start timestamp, session_end timestamp, edit_count bigint,
    form_count bigint""",
)
def form_sessions(data):
    edits_with_respondent = [
        edit for edit in deduplicate_edits(data) if edit.respondent_id is not None
    ]
    for key, history in group_rows(edits_with_respondent, "respondent_id").items():
        sessions = [[history[0]]]
        for previous_edit, edit in pairwise(history):
            if edit.edited_at - previous_edit.edited_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(edit)
        for session in sessions:
            form_ids = {row.form_id for row in session}
            yield (
                *key,
                session[0].edited_at,
                session[-1].edited_at,
                len(session),
                len(form_ids),
            )


parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", EXPECTED_RESULTS, ids=lambda job: job.__name__
)


@parametrize_streaming_jobs
def test_single_batch_matches_reference(spark, data, job):
    compute_expected, schema = EXPECTED_RESULTS[job]
    assert_rows_equal(job(spark, data.path), compute_expected(data), schema)


@parametrize_streaming_jobs
def test_handles_restarts_late_files_and_replayed_batches(
    spark, awkward, lake, tmp_path, job
):
    static_tables = ("questions", "submission_facts", "response_facts")
    dataset = DataFolder.create(
        tmp_path, **{name: awkward[name] for name in static_tables}
    )
    for batch_index in range(3):
        for name in STREAMED_TABLES:
            dataset.add(name, awkward[name][batch_index::3], days_old=30 * batch_index)
        delete_last_checkpoint_commits(lake)
        lake = reopen_lake(lake)
        assert_rows_equal(
            job(spark, dataset.path, lake=lake), EXPECTED_RESULTS[job][0](dataset)
        )


@parametrize_streaming_jobs
def test_stream_starts_without_input_files(spark, awkward, lake, tmp_path, job):
    tables_without_files = dict.fromkeys(STREAMED_TABLES)
    dataset = DataFolder.create(
        tmp_path, questions=awkward["questions"], **tables_without_files
    )
    job(spark, dataset.path, lake=lake)
    for name in STREAMED_TABLES:
        dataset.add(name, awkward[name][:200])
    assert_rows_equal(
        job(spark, dataset.path, lake=reopen_lake(lake)),
        EXPECTED_RESULTS[job][0](dataset),
    )


def make_message(offset, **event):
    payload = json.dumps(event).encode()
    position = {"topic_partition": 0, "topic_offset": offset}
    return {
        "message_value": payload,
        "broker_time": parse_utc("2025-05-01"),
        **position,
    }


def test_scoring_event_is_appended_only_when_score_changes(spark, lake, tmp_path):
    question = {"template_id": "t", "question_key": "k"}
    dataset = DataFolder.create(
        tmp_path, questions=[question | {"question_type": "rating"}]
    )
    for offset, (day, rating) in enumerate([(2, 3), (2, 3), (1, 1), (3, 5)]):
        event_time = f"2025-05-0{day}T00:00:00"
        message = make_message(
            offset,
            **question,
            submission_id="s",
            event_time=event_time,
            answer_numeric=rating,
        )
        dataset.add("response_messages", [message])
    topics = Topics.in_folder(dataset.path, files_per_batch=1)
    submissions.stream_scoring_events(spark, dataset.path, lake=lake, topics=topics)
    assert_rows_equal(
        lake.table(submissions.LIVE_SCORING_EVENTS).read().select("score"),
        [[3.0], [5.0]],
    )


@pytest.mark.parametrize(
    ("day", "next_day"), [("2025-05-01", "2025-05-02"), ("2024-12-31", "2025-01-01")]
)
def test_late_edit_merges_two_sessions_across_midnight(
    spark, lake, tmp_path, day, next_day
):
    dataset = DataFolder.create(tmp_path)
    session_sizes = []
    for edit_id, edited_at in enumerate(
        [f"{day}T23:45", f"{next_day}T00:45", f"{next_day}T00:15"]
    ):
        edit = {
            "edit_id": edit_id,
            "form_id": 1,
            "respondent_id": "a",
            "edited_at": parse_utc(edited_at),
        }
        dataset.add("answer_edits", [edit])
        sessions_df = edits.stream_respondent_sessions(spark, dataset.path, lake=lake)
        session_sizes.append([row.edit_count for row in collect_rows(sessions_df)])
    assert session_sizes == [[1], [1, 1], [3]]


def test_routes_every_message_once_and_forwards_dead_letters(
    spark, awkward, lake, tmp_path
):
    topics = replace(
        Topics.in_folder(awkward.path), dead_letters=FolderTopic(f"{tmp_path}/dead")
    )
    dead_letter_rows = collect_rows(
        cleaning.route_dead_letters(spark, awkward.path, lake=lake, topics=topics)
    )
    valid_rows = collect_rows(lake.table(cleaning.VALID_MESSAGES).read())
    position_columns = ("topic", "topic_partition", "topic_offset")
    assert_rows_equal(
        [row.pick(*position_columns) for row in dead_letter_rows + valid_rows],
        [
            message.pick(*position_columns)
            for message in rules.union_topic_messages(awkward)
        ],
    )
    forwarded_messages = collect_rows(topics.dead_letters.read(spark))
    assert_rows_equal(
        [json.loads(message.message_value) for message in forwarded_messages],
        dead_letter_rows,
    )


def test_window_updates_are_published_to_metrics_topic(spark, lake, tmp_path):
    dataset = DataFolder.create(tmp_path)
    topics = replace(
        Topics.in_folder(dataset.path), metrics=FolderTopic(f"{tmp_path}/metrics")
    )
    for offset in range(2):
        dataset.add(
            "submission_messages",
            [make_message(offset, event_time="2025-01-01T09:59:59")],
        )
        summaries.stream_submission_metrics(
            spark, dataset.path, lake=lake, topics=topics
        )
    published_metrics = [
        json.loads(message.message_value)
        for message in collect_rows(topics.metrics.read(spark))
    ]
    assert_rows_equal(
        [
            (metric["window_start"], metric["submissions"])
            for metric in published_metrics
        ],
        [("2025-01-01T09:00:00.000Z", 1), ("2025-01-01T09:00:00.000Z", 2)],
    )


def test_compaction_and_replay_preserve_respondent_dimension(
    spark, awkward, lake, tmp_path
):
    dataset = DataFolder.create(tmp_path, submission_facts=awkward["submission_facts"])
    for batch_index in range(4):
        dataset.add(
            "submission_messages", awkward["submission_messages"][batch_index::4]
        )
        delete_last_checkpoint_commits(lake)
        lake = reopen_lake(lake)
        dimension_df = submissions.stream_dim_respondent(
            spark, dataset.path, lake=lake, batches_per_compaction=2
        )
        assert_rows_equal(dimension_df, respondents(dataset))
    assert (
        lake.table(submissions.RESPONDENT_TOTALS)
        .read()
        .selectExpr("max(load_id)")
        .first()[0]
        == 2
    )


def test_skipped_events_are_reported_once(spark, awkward, lake):
    submissions.merge_response_events(spark, awkward.path, lake=lake)
    delete_last_checkpoint_commits(lake)
    submissions.merge_response_events(spark, awkward.path, lake=lake)
    skipped_counts = [
        [
            len(events)
            - len(
                rules.parse_timestamped_events(events, "submission_id", "question_key")
            )
        ]
        for events in (awkward["response_facts"], rules.response_events(awkward))
    ]
    assert_rows_equal(
        lake.table(submissions.SKIPPED_EVENTS).read().select("failing_rows"),
        skipped_counts,
    )
