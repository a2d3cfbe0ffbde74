"""Test that the rows read and written by a small micro-batch do not grow with history size."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from formlake import Lakehouse
from formlake.functions.keys import ULID_ALPHABET
from formlake.sources.bucketed import BucketedTable
from formlake.streaming import cleaning, edits, submissions, summaries
from tests.support.compare import assert_rows_equal
from tests.support.dataset import DataFolder, parse_utc
from tests.support.restarts import get_local_root

NOW = parse_utc("2025-06-01T12:00")
QUESTION = {"template_id": "t", "question_key": "k"}


def add_activity(dataset, days_ago):
    """Add one submission, answer and edit per given day, each day with a new respondent and form."""
    messages, edit_rows = [], []
    for days in days_ago:
        event_time = NOW - timedelta(days=days)
        ulid_prefix = "".join(
            ULID_ALPHABET[int(event_time.timestamp() * 1000) >> shift & 31]
            for shift in range(45, -1, -5)
        )
        event = {
            "submission_id": ulid_prefix + "0" * 16,
            "respondent_id": str(days),
            "event_time": event_time.isoformat(),
        }
        messages.append(
            {
                "message_value": json.dumps(
                    QUESTION | event | {"answer_numeric": 3}
                ).encode()
            }
        )
        edit_rows.append(
            QUESTION
            | {"edit_id": days, "form_id": 10**7 - 500 * days, "edited_at": event_time}
            | event
        )
    for table, rows in (
        ("submission_messages", messages),
        ("response_messages", messages),
        ("answer_edits", edit_rows),
    ):
        dataset.add(table, rows)


def measure_run_cost(run, lake, monkeypatch, read_method="_read_buckets"):
    """Run a job and return the number of rows read from buckets and written to new part files."""
    read_counts = []
    existing_files = set(get_local_root(lake).rglob("part-*"))
    original_read = getattr(BucketedTable, read_method)

    def read_and_count(table, where):
        read_counts.append(original_read(table, where).count())
        return original_read(table, where)

    with monkeypatch.context() as patch:
        patch.setattr(BucketedTable, read_method, read_and_count)
        patch.delattr(type(lake.spark.catalog), "recoverPartitions")
        run()
    new_files = set(get_local_root(lake).rglob("part-*")) - existing_files
    return sum(read_counts), sum(pq.read_metadata(file).num_rows for file in new_files)


@pytest.mark.parametrize(
    "job",
    [
        submissions.merge_response_events,
        submissions.stream_assemble_submissions,
        submissions.stream_scoring_events,
        submissions.stream_dim_respondent,
        cleaning.stream_drop_resent_events,
        cleaning.route_dead_letters,
        summaries.stream_submission_metrics,
        edits.stream_answer_snapshot,
        edits.stream_respondent_sessions,
    ],
)
def test_micro_batch_cost_is_unchanged_when_history_doubles(
    spark, tmp_path, monkeypatch, job
):
    def measure_incremental_cost(history_days):
        lake = Lakehouse.scratch(spark)
        dataset = DataFolder.create(
            tmp_path / str(history_days),
            questions=[QUESTION | {"question_type": "rating"}],
        )
        add_activity(dataset, range(1, history_days))
        job(spark, dataset.path, lake=lake)
        add_activity(dataset, [0])
        return measure_run_cost(
            lambda: job(spark, dataset.path, lake=lake), lake, monkeypatch
        )

    rows_read, rows_written = measure_incremental_cost(100)
    assert rows_written > 0 and measure_incremental_cost(200) == (
        rows_read,
        rows_written,
    )


def test_new_edit_does_not_rescan_entire_session(spark, lake, tmp_path, monkeypatch):
    def make_edit(edit_id):
        edited_at = NOW + edit_id * timedelta(minutes=10)
        return {
            "edit_id": edit_id,
            "form_id": edit_id // 7,
            "respondent_id": "kiosk",
            "edited_at": edited_at,
        }

    def run():
        return edits.stream_respondent_sessions(spark, dataset.path, lake=lake)

    dataset = DataFolder.create(
        tmp_path, answer_edits=list(map(make_edit, range(5000)))
    )
    run()
    dataset.add("answer_edits", [make_edit(5000)])
    rows_read, rows_written = measure_run_cost(run, lake, monkeypatch, "_read_within")
    assert rows_read <= 30 and rows_written <= 3
    assert_rows_equal(run().select("edit_count", "form_count"), [(5001, 715)])
